"""Helpers for building small test corpora. All text is synthetic."""

import random

from nutriq.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key text_key anchor start size rank row document tokens set_id terms label pool draw ids spans copies "
    "target source_key random first weight"
).split()


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_local_df(spark, rows, schema)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS], "1 AS `odd.name`"
    )


def words(count, seed, vocab_size=5000):
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocab_size)}" + rng.choice(["", "", "é", "ß", "語"])
        for _ in range(count)
    ]


def make_text(count, seed, vocab_size=5000):
    return " ".join(words(count, seed, vocab_size))


def replace_words(text, num_edits, seed):
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    rng, parts = random.Random(seed), text.split(" ")
    for i, position in enumerate(rng.sample(range(len(parts)), num_edits)):
        parts[position] = f"edit{seed}x{i}"
    return " ".join(parts)


def edge_case_rows(long_words=30_000):
    """Return rows covering null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_text = make_text(60, "twice")
    return [
        (-5, make_text(50, "negative")),
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (904, "😀 no\u00a0break \u2028 zero\x00byte \x1c Ünï"),
        (905, make_text(long_words, "long")),
        (906, duplicate_text),
        (906, duplicate_text),
        (907, make_text(45, "first under one id")),
        (907, make_text(45, "second under one id")),
        (None, make_text(55, "without id")),
        (None, None),
        (2**63 - 2, make_text(40, "huge id")),
    ]


def collect_sorted(df, *columns):
    """Collect a DataFrame as tuples, sorted so that the order does not depend on partitioning."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)

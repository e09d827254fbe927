"""Finding and redacting credentials, with built-in expressions only: no shuffle and no Python.

Patterns find secrets of a known shape. Unknown ones are found by how random they look: a window slides over each long
run of characters from one class, and the run is reported if any window's Shannon entropy reaches the class's
threshold, unless an allow-list explains it.
"""

import codecs
import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from nutriq.functions.reuse import let
from nutriq.llm.documents import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A secret of a known shape: a `group` at the end of the match, with at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """A run of the ASCII `alphabet` is a secret if some `window` of it has an entropy of `min_bits` or more.

    If it lies `within` a run of a wider alphabet, that whole run is reported, unless the allow-list explains either.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    within: str | None = None


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal token.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

_BASE64 = string.ascii_letters + string.digits + "+/_-"

# A random window averages 3.6, 4.25, 4.0 and 3.6 bits in these classes.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 32, 3.0),
    EntropyRule("entropy_base64", _BASE64, 24, 4.0),
    EntropyRule(
        "entropy_base36",
        string.ascii_lowercase + string.digits,
        24,
        3.5,
        within=_BASE64,
    ),
    EntropyRule(
        "entropy_base32", string.ascii_uppercase + "234567", 16, 3.0, within=_BASE64
    ),
)

# Random-looking strings that are no secrets. A candidate is dropped if one of these is found in it.
ALLOW_LIST = (
    r"^[A-Za-z/_-]++$",  # long words and identifiers
    r"^(?=(?:[a-z0-9]*+[/_-]){3})[a-z0-9/_-]++$",  # paths, slugs and UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes of web pages and lock files
    r"(?i)example|placeholder|changeme|xxxxxx",  # documentation
    r"(?i)abcdefghij|0123456789",  # alphabets
)

# Entropy sums are kept as whole multiples of this fraction of a bit, so that updating them never drifts.
_RESOLUTION = 1e-12
# A long candidate is examined this many windows at a time, and only until one of them is random enough.
_WINDOWS_PER_CHUNK = 1024


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it. Doubling the reach takes n log n steps, where appending takes n²."""

    def extend(partial: Column, reach: Column) -> Column:
        return transform(
            partial,
            lambda x, at: when(at >= reach, combine(partial[at - reach], x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        reaches = F.filter(
            lit([1 << bit for bit in range(31)]), lambda reach: reach < size(array)
        )
        return aggregate(reaches, array, extend)

    return let(values, scan)


def _find_matches(
    text: Column, regex: str, group: int = 0, whole: bool = False
) -> Column:
    """The leftmost non-overlapping matches: their last `group` as `value`, and its `start` and `end` in code points.

    If `whole`, the `start` is that of the match instead.
    """

    def locate(found: Column) -> Column:
        def with_start(match: Column, at: Column) -> Column:
            return match.withField(
                "start", match["end"] - length(found[at] if whole else match["value"])
            )

        gaps = F.slice(split(text, regex), 1, size(found))
        ends = _prefix_scan(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        values = regexp_extract_all(text, lit(regex), group) if group else found
        located = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(found) > 0, transform(located, with_start)).otherwise(
            F.array()
        )

    return let(regexp_extract_all(text, lit(regex), 0), locate)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any `window` characters; null if there are fewer.

    With `c` the count of each character, the entropy is `log2(window) - sum(c * log2(c)) / window`. Each step changes
    the counts of the entering and the leaving character, and the sum by the two matching terms.
    """
    terms = [
        round(count * math.log2(count or 1) / _RESOLUTION)
        for count in range(window + 1)
    ]
    growth = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<bigint>"
    )

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), lowest.alias("lowest")
        )

    def slide(codes: Column) -> Column:
        def step(before: Column, at: Column) -> Column:
            counts = before["counts"]
            enters = codes[at]
            leaves = coalesce(get(codes, at - window), lit(-1))
            lost = when(leaves >= 0, growth[counts[leaves] - 1]).otherwise(0)
            total = before["total"] + when(
                enters != leaves, growth[counts[enters]] - lost
            ).otherwise(0)
            moved = transform(
                counts,
                lambda n, code: n
                + (code == enters).cast("int")
                - (code == leaves).cast("int"),
            )
            return state(
                moved, total, when(at >= window - 1, least(before["lowest"], total))
            )

        empty = state(
            array_repeat(lit(0), len(alphabet)),
            lit(0).cast("long"),
            lit(None).cast("long"),
        )
        return aggregate(transform(codes, lambda _, at: at), empty, step)["lowest"]

    codes = transform(
        split(candidate, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, slide) * _RESOLUTION / window


def _has_high_entropy(candidate: Column, rule: EntropyRule) -> Column:
    def in_some_stretch(characters: Column) -> Column:
        def reaches_threshold(start: Column) -> Column:
            stretch = substring(
                characters, start, _WINDOWS_PER_CHUNK + rule.window - 1
            ).cast("string")
            return peak_entropy(stretch, rule.alphabet, rule.window) >= rule.min_bits

        starts = sequence(
            lit(1), length(characters) - rule.window + 1, lit(_WINDOWS_PER_CHUNK)
        )
        return exists(starts, reaches_threshold)

    return let(candidate.cast("binary"), in_some_stretch)


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """The secrets in `text` as an array of (kind, start, end), in code points from 0 with the end excluded.

    They are ordered by start, and then as their kinds are listed, patterns first. Spans of different kinds may
    overlap. The allow-list suppresses only what is found by entropy, never a pattern's match.

    A pattern's span is the secret alone. With `whole_matches` it also covers what leads up to it, such as `token = `.
    """

    def by_pattern(rule: SecretPattern) -> Column:
        matches = _find_matches(text, rule.regex, rule.group, whole_matches)
        return F.filter(matches, lambda m: length(m["value"]) >= rule.min_length)

    def allowed(run: Column) -> Column:
        return run.rlike("|".join(f"(?:{entry})" for entry in allow_list) or "(?!)")

    def by_entropy(rule: EntropyRule) -> Column:
        def runs_of(alphabet: str) -> str:
            return f"[{re.escape(alphabet)}]{{{rule.window},}}"

        def is_secret(run: Column) -> Column:
            return ~allowed(run) & _has_high_entropy(run, rule)

        def holds_secret(match: Column) -> Column:
            if not rule.within:
                return is_secret(match["value"])
            inner = regexp_extract_all(match["value"], lit(runs_of(rule.alphabet)), 0)
            return ~allowed(match["value"]) & exists(inner, is_secret)

        return F.filter(
            _find_matches(text, runs_of(rule.within or rule.alphabet)), holds_secret
        )

    def sortable(rank: int, found: Column) -> Column:
        return transform(found, lambda m: F.array(m["start"], lit(rank), m["end"]))

    found = [*map(by_pattern, patterns), *map(by_entropy, classes)]
    kinds = lit([rule.kind for rule in (*patterns, *classes)])
    ordered = sort_array(
        concat(*[sortable(rank, matches) for rank, matches in enumerate(found)])
    )
    return transform(
        ordered,
        lambda s: struct(
            kinds[s[1]].alias("kind"), s[0].alias("start"), s[2].alias("end")
        ),
    )


def redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """`text` with one `marker` in place of each stretch that is covered by `spans`, which are ordered by start."""

    def rebuild(found: Column, wide: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def lead_in(span: Column, at: Column) -> Column:
            opens_stretch = (at == 0) | (span["start"] > reached[at])
            return when(
                opens_stretch, concat(between(reached[at], span["start"]), lit(marker))
            )

        # The length of the text itself would fall short where its bytes are not valid UTF-8.
        rest = between(array_max(reached), (length(wide) / 4).cast("int"))
        return concat_ws("", transform(found, lead_in), rest)

    def replace(found: Column) -> Column:
        ends = _prefix_scan(array_prepend(found["end"], 0), greatest)
        # With four bytes to each character, a slice costs its length. Slicing the text would cost its offset.
        rebuilt = let(
            encode(text, "UTF-32"),
            lambda wide: let(ends, lambda reached: rebuild(found, wide, reached)),
        )
        return when(size(found) > 0, rebuilt).otherwise(text)

    return let(spans, replace)


def scan_secrets(docs: DataFrame, **rules: Sequence | bool) -> DataFrame:
    """Add `secrets`, the `secret_spans` of each whole text under the given `rules`, replacing a column of that name.

    Null and empty texts have no secrets, and very long ones are scanned in full. Rows are treated one by one, so null
    ids, repeated rows and other columns pass through unchanged, and an empty table gives an empty result.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty(), **rules))


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", **rules: Sequence
) -> DataFrame:
    """Replace what `scan_secrets` finds by `marker`. Texts without secrets, nulls among them, stay as they are.

    In a text with a secret, bytes that are not valid UTF-8 become the replacement character.
    """
    return docs.withColumn(
        "text",
        redact_spans(col("text"), secret_spans(text_or_empty(), **rules), marker),
    )

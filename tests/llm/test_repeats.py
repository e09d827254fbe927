"""Tests for byte-level deduplication with suffix arrays and phrase deduplication with automata."""

import os
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nutriq.errors import PreconditionError
from nutriq.llm import repeats
from nutriq.llm.phrase_dedup import remove_repeated_phrases
from nutriq.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    suffix_array,
)
from tests.llm.brute_force import covered_by_repeats, flags_to_spans, split_words
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    make_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import as_at_scale


def make_rows_with_repeats():
    original = make_text(300, "original")
    passage = make_text(50, "passage")
    rng = random.Random(1)
    texts = [
        original,
        original,
        replace_words(original, 3, 1),
        original[700:] + " " + make_text(80, "tail"),
    ]
    texts += [
        f"{make_text(rng.randrange(40), i)} {passage} {make_text(rng.randrange(40), -i)}"
        for i in range(1, 25)
    ]
    # The same words with different whitespace, a repeat within one document, and periodic texts.
    texts += [
        passage.replace(" ", " \n"),
        f"{make_text(45, 'inner')} x {make_text(45, 'inner')}",
        "a" * 3000,
        "b c " * 400,
    ]
    # Two adjacent documents that contain a repeat only if matches cross document boundaries.
    boundary_text = make_text(36, "split")
    texts += [boundary_text[:120], boundary_text[120:], boundary_text]
    return list(enumerate(texts))


def expected_bytes(rows, width, keep_first):
    texts = [(text or "").encode() for _, text in rows]
    return sort_rows(
        (
            doc_id,
            bytes(byte for byte, is_repeat in zip(text, flags) if not is_repeat),
            len(text),
            flags_to_spans(flags),
        )
        for (doc_id, _), text, flags in zip(
            rows, texts, covered_by_repeats(texts, width, keep_first)
        )
    )


def actual_bytes(docs, width, keep_first):
    result = remove_repeated_bytes(docs, width, keep_first).collect()
    return sort_rows(
        (row.doc_id, bytes(row.kept), row.n_bytes, list(map(tuple, row.removed)))
        for row in result
    )


def expected_words(rows, width):
    texts = [tuple(split_words(text)) for _, text in rows]
    return sort_rows(
        (
            doc_id,
            [word for word, is_repeat in zip(text, flags) if not is_repeat],
            len(text),
            flags_to_spans(flags),
        )
        for (doc_id, _), text, flags in zip(
            rows, texts, covered_by_repeats(texts, width)
        )
    )


def actual_words(docs, width):
    result = remove_repeated_phrases(docs, width).collect()
    return sort_rows(
        (row.doc_id, split_words(row.text), row.n_words, list(map(tuple, row.removed)))
        for row in result
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=8, max_size=60).map(bytes),
    st.integers(1, 8),
)
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    lengths, sources = longest_previous_factors(
        *suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    )
    for start, length, source in zip(starts, lengths, sources):
        prefix_lengths = [
            len(os.path.commonprefix([text[start : start + depth], text[i:]]))
            for i in range(start)
        ]
        assert length == max(prefix_lengths, default=0)
        assert length == 0 or prefix_lengths[source] == length


def test_removes_all_occurrences_of_repeated_bytes(spark):
    rows = make_rows_with_repeats() + edge_case_rows()
    assert actual_bytes(
        with_conflicting_columns(documents(spark, rows)), 200, False
    ) == expected_bytes(rows, 200, False)


def test_removes_all_occurrences_of_repeated_phrases(spark):
    rows = make_rows_with_repeats() + edge_case_rows(long_words=70_000)
    rows.append((800, " ".join(dict(rows)[905].split()[32_700:32_850])))
    assert actual_words(
        with_conflicting_columns(documents(spark, rows)), 35
    ) == expected_words(rows, 35)


def test_keep_first_preserves_first_occurrence(spark):
    rows = make_rows_with_repeats()
    actual = actual_bytes(documents(spark, rows[::-1] + rows[:1]), 200, True)
    assert actual == expected_bytes(rows, 200, True)
    assert (0, rows[0][1].encode(), len(rows[0][1].encode()), []) in actual


def test_ignores_repeats_shorter_than_width(spark):
    rows = [
        (1, "A" + "0123456789" + "B"),
        (2, "C0123456789"),
        (3, "xabcdefghiy"),
        (4, "abcdefghi"),
        (5, "z" * 11),
    ]
    actual = collect_sorted(
        remove_repeated_bytes(documents(spark, rows), 10, keep_first=False),
        "doc_id",
        "kept",
    )
    assert actual == [
        (1, b"AB"),
        (2, b"C"),
        (3, b"xabcdefghiy"),
        (4, b"abcdefghi"),
        (5, b""),
    ]


def test_preserves_whitespace_around_removed_phrases(spark):
    rows = [(1, " keep\n\na b  c\tthis\r\n"), (2, "a b c"), (3, "A b c")]
    actual = collect_sorted(
        remove_repeated_phrases(documents(spark, rows), 3), "doc_id", "text"
    )
    assert actual == [(1, " keep\n\nthis\r\n"), (2, ""), (3, "A b c")]


@pytest.mark.parametrize("mode", ["all bytes", "later bytes", "words"])
def test_skewed_anchors_are_split_without_missing_repeats(spark, mode):
    rng = random.Random(mode)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    docs = documents(spark, rows).repartition(3)
    with as_at_scale(spark), patch.multiple(repeats, CROWD=20, SHARD_BYTES=400):
        if mode == "words":
            assert actual_words(docs, 9) == expected_words(rows, 9)
        else:
            assert actual_bytes(docs, 18, mode == "later bytes") == expected_bytes(
                rows, 18, mode == "later bytes"
            )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_phrases])
def test_handles_empty_input_and_rejects_invalid_width(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    with pytest.raises(PreconditionError):
        operator(documents(spark, []), 0)

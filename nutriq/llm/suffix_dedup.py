"""Exact substring deduplication using suffix arrays and longest previous factor (LPF) arrays.

The longest previous factor of a position is the longest substring that starts both there and at an earlier position.
Only two earlier positions need to be checked: the nearest ones on either side in suffix order (Crochemore and
Ilie, "Computing longest previous factor in linear time and applications", 2008).

No global suffix array is built. `repeats` shards the suffixes so that any two with a long enough common prefix are
co-located, and each shard is sorted independently, comparing only up to the minimum repeat length.
"""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from nutriq.llm.arrays import ByteSequences
from nutriq.llm.documents import KEY_COLUMNS, to_keyed_bytes
from nutriq.llm.repeats import remove_repeats


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, breaking ties arbitrarily.

    Returns their indices in sorted order, and each one's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth).view(f"V{depth}")[:, 0][starts]
    order = np.argsort(prefixes)
    sorted_prefixes = prefixes[order].view(np.uint8).reshape(-1, depth)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _previous_smaller(
    order: np.ndarray, lcp: np.ndarray, shortest: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix array entry, return its LCP length with the previous smaller entry, and that entry.

    Uses vectorized pointer jumping. An entry's search stops with a length of 0 once its LCP drops below `shortest`.
    """
    pointers = np.arange(-1, len(order) - 1)
    lengths = np.where(lcp >= shortest, lcp, 0)
    active = np.flatnonzero(lengths)
    while len(
        active := active[
            (lengths[active] > 0) & (order[pointers[active]] > order[active])
        ]
    ):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
    return lengths, order[pointers]


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, shortest: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source of the longest earlier match for each suffix of a `suffix_array`, in text order.

    Matches of fewer than `shortest` bytes are reported with a length of 0.
    """
    left_lcp, left_source = _previous_smaller(order, lcp, shortest)
    right_lcp, right_source = (
        array[::-1]
        for array in _previous_smaller(order[::-1], np.roll(lcp[::-1], 1), shortest)
    )
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(left_lcp, right_lcp)
    sources[order] = np.where(left_lcp >= right_lcp, left_source, right_source)
    return lengths, sources


def _find_repeated_windows(
    segments: ByteSequences, windows: np.ndarray, width: int, keep_first: bool
) -> np.ndarray:
    lengths, sources = longest_previous_factors(
        *suffix_array(segments.data, windows, width), shortest=width
    )
    is_duplicate = lengths >= width
    if not keep_first:
        # Marking sources covers every first occurrence, as it is the only possible source of the second.
        is_duplicate[sources[is_duplicate]] = True
    return is_duplicate


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. If `keep_first` is false, the first occurrence is removed
    too. Matches may overlap but never span documents, and are computed on the original input, before any removal.

    Returns `doc_id`, the `kept` bytes, the original `n_bytes`, and the maximal `removed` spans as (start, stop) for
    each row. A span boundary can split a character, so `kept` is binary; use `make_valid_utf8` to convert it to text.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Texts of any length are searched
    in full. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are duplicates; with `keep_first` only one of them is returned. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts = (
        to_keyed_bytes(docs).dropDuplicates(KEY_COLUMNS)
        if keep_first
        else to_keyed_bytes(docs)
    )
    result = remove_repeats(
        texts,
        ByteSequences,
        min_bytes,
        partial(_find_repeated_windows, keep_first=keep_first),
        keep_first,
    )
    return result.withColumnRenamed("n_units", "n_bytes")

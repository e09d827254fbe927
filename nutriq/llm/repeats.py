"""Co-locate identical windows across a corpus and remove those that a matcher flags as duplicates.

A window is a fixed number of consecutive units (bytes or words). Its *anchor* is its minimizer: the minimum hash of
its short n-grams. Identical windows have the same anchor, and adjacent windows usually share one. A *segment* is the
text covered by a run of windows with the same anchor.

1. Count anchors across the corpus. If an anchor occurs only once, its windows are unique.
2. Partition the remaining segments by anchor into small shards, where a matcher flags the duplicate windows.
3. Salt hot anchors, such as those in license boilerplate, across multiple shards. Each of these shards emits a 128-bit
   hash per distinct window, and the hashes are compared to find cross-shard duplicates.
4. Remove the flagged windows from their texts.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, struct, xxhash64

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import (
    HASH_MULTIPLIERS,
    Batches,
    ByteSequences,
    WordSequences,
    binary_array,
    lengths_to_offsets,
    changes,
    flatten,
    ngram_hashes,
    split_batches,
    list_array,
    concat_ranges,
)
from nutriq.llm.documents import KEY_COLUMNS, KEY_FIELDS
from nutriq.llm.scratch import Store, lasting, scratch

Units = ByteSequences | WordSequences
# Takes a shard's segments, the window start offsets and the width; returns a mask of the windows to remove.
# Identical windows are passed in document order.
Matcher = Callable[[Units, np.ndarray, int], np.ndarray]

# Hot key threshold: anchors with more occurrences than this are salted into buckets of about this size.
CROWD = 500
SHARD_BYTES = 128 << 10

# Compute anchors for this many windows at a time, so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchored_runs(units: Units, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of windows sharing an anchor: text index, anchor, start, window count and anchor occurrence count."""
    ngram_size = max(1, width // 4)
    index_mask = np.uint64((1 << (_STRIDE + width).bit_length()) - 1)
    for offset in range(0, len(units.values) - width + 1, _STRIDE):
        hashes = ngram_hashes(
            units.values[offset : offset + _STRIDE + width - 1], ngram_size
        )
        minima = _sliding_min(
            hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64),
            width - ngram_size + 1,
        )
        is_start = changes(minima)
        is_start[
            units.bounds[
                slice(*np.searchsorted(units.bounds, [offset, offset + len(minima)]))
            ]
            - offset
        ] = True
        starts, anchors = offset + np.flatnonzero(is_start), hashes[
            minima[is_start] & index_mask
        ].view(np.int64)
        text_idx = np.searchsorted(units.bounds, starts, "right") - 1
        # In periodic text the anchor moves at every window but keeps its value. Merge such runs, up to a length limit.
        run_idx = np.flatnonzero(changes(text_idx, anchors, starts // (4 * width)))
        anchor_counts = np.diff(run_idx, append=len(starts))
        text_idx, anchors, starts = text_idx[run_idx], anchors[run_idx], starts[run_idx]
        stops = np.minimum(
            np.append(starts[1:], offset + len(minima)),
            units.bounds[text_idx + 1] - width + 1,
        )
        columns = (
            text_idx,
            anchors,
            starts - units.bounds[text_idx],
            stops - starts,
            anchor_counts,
        )
        yield tuple(column[starts < stops] for column in columns)


def _with_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)


def _find_runs(batches: Batches, split: type[Units], width: int) -> Batches:
    for batch in split_batches(batches):
        if runs := list(_anchored_runs(split(batch["text"]), width)):
            text_idx, anchors, starts, window_counts, anchor_counts = map(
                np.concatenate, zip(*runs)
            )
            keys = batch.select(KEY_COLUMNS).take(text_idx)
            yield _with_columns(
                keys,
                anchor=anchors,
                start=starts,
                windows=window_counts,
                places=anchor_counts,
            )


def _extract_segments(batches: Batches, split: type[Units], width: int) -> Batches:
    for batch in split_batches(batches):
        units = split(batch["text"])
        anchor, start, window_counts, parts = batch["runs"].flatten().flatten()
        text_idx = batch["runs"].value_parent_indices().to_numpy()
        offsets = start.to_numpy()
        bounds = units.byte_at(text_idx, offsets), units.byte_at(
            text_idx, offsets + window_counts.to_numpy() + width - 1
        )
        data = units.data.tobytes()
        segments = pa.array(
            [data[low:high] for low, high in np.column_stack(bounds).tolist()],
            pa.binary(),
        )
        yield _with_columns(
            batch.select(KEY_COLUMNS).take(text_idx),
            anchor=anchor,
            start=start,
            parts=parts,
            text=segments,
        )


def _find_shared_segments(
    texts: DataFrame, split: type[Units], width: int, store: Store
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with the anchor's salt bucket count in `parts`."""
    fields = f"{KEY_FIELDS}, anchor bigint, start bigint"
    find_runs, extract_segments = (
        partial(func, split=split, width=width)
        for func in (_find_runs, _extract_segments)
    )
    runs = store(
        texts.mapInArrow(find_runs, f"{fields}, windows bigint, places bigint")
    )
    counts = (
        runs.groupBy("anchor").agg(F.sum("places").alias("places")).filter("places > 1")
    )
    # Both sides are materialized, so AQE's skew join optimization can split the hot anchors.
    shared = runs.join(
        store(counts.select("anchor", ceil(col("places") / CROWD).alias("parts"))),
        "anchor",
    )
    doc_runs = store(
        shared.groupBy(KEY_COLUMNS).agg(
            expr("collect_set(struct(anchor, start, windows, parts)) AS runs")
        )
    )
    return texts.join(doc_runs, KEY_COLUMNS).mapInArrow(
        extract_segments, f"{fields}, parts bigint, text binary"
    )


def _split_into_shards(batches: Batches, size: int) -> Batches:
    """Group anchor-sorted segments into shards of about `size` bytes, keeping each unsalted anchor in one shard."""
    remainder = []
    for batch in batches:
        segments = pa.concat_batches([*remainder, batch])
        split_points = np.flatnonzero(
            changes(segments["anchor"].to_numpy()) | (segments["parts"].to_numpy() > 1)
        )
        bounds = split_points[
            changes(flatten(segments["text"])[1][split_points] // size)
        ].tolist()
        yield from (segments[low:high] for low, high in pairwise(bounds))
        remainder = [segments[bounds[-1] :]]
    yield from remainder


def _match_shards(
    batches: Batches, split: type[Units], width: int, matcher: Matcher, size: int
) -> Batches:
    """Yield each shard's duplicate spans with null hashes, and the distinct windows of salted anchors with hashes."""
    for shard in _split_into_shards(batches, size):
        units, keys = split(shard["text"]), shard.select(KEY_COLUMNS)
        counts = np.diff(units.bounds) - width + 1
        segment_ids = np.repeat(np.arange(len(shard)), counts)
        windows, starts = concat_ranges(units.bounds[:-1], counts), concat_ranges(
            shard["start"].to_numpy(), counts
        )

        is_duplicate = matcher(units, windows, width)
        bounds = np.append(
            np.flatnonzero(changes(segment_ids, is_duplicate)), len(windows)
        )
        first = bounds[:-1][is_duplicate[bounds[:-1]]]
        last = bounds[1:][is_duplicate[bounds[:-1]]] - 1
        nulls = pa.nulls(len(first), pa.int64())
        yield _with_columns(
            keys.take(segment_ids[first]),
            start=starts[first],
            stop=starts[last] + width,
            high=nulls,
            low=nulls,
        )

        if len(
            salted_idx := np.flatnonzero(shard["parts"].to_numpy()[segment_ids] > 1)
        ):
            high, low = (
                ngram_hashes(units.values, width, base).view(np.int64)[windows]
                for base in HASH_MULTIPLIERS[:2]
            )
            salted_idx = salted_idx[np.argsort(high[salted_idx], kind="stable")]
            idx = np.sort(salted_idx[changes(high[salted_idx], low[salted_idx])])
            yield _with_columns(
                keys.take(segment_ids[idx]),
                start=starts[idx],
                stop=starts[idx] + width,
                high=high[idx],
                low=low[idx],
            )


def _find_cross_shard_repeats(
    windows: DataFrame, keep_first: bool, store: Store
) -> DataFrame:
    """Find windows emitted by more than one shard. Each shard emits a given window at most once."""
    position = struct(*KEY_COLUMNS, "start")
    counts = windows.groupBy("high", "low").agg(
        count("*").alias("copies"), F.min(position).alias("first")
    )
    if not keep_first:
        return windows.join(
            store(counts.filter("copies > 1").drop("first")), ["high", "low"]
        )
    return windows.join(store(counts.filter("copies > 1")), ["high", "low"]).filter(
        position != col("first")
    )


def _remove_spans(batches: Batches, split: type[Units]) -> Batches:
    for batch in split_batches(batches):
        units = split(batch["text"])
        text_idx = batch["spans"].value_parent_indices().to_numpy()
        starts, stops = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        # Leave a gap between texts, so that one running maximum merges overlapping and adjacent spans per text.
        offsets = units.bounds[text_idx] + text_idx
        max_stops = np.maximum.accumulate(stops + offsets)
        is_start = starts + offsets > np.append(-1, max_stops)[:-1]
        text_idx = text_idx[is_start]
        starts = starts[is_start]
        stops = (max_stops - offsets)[np.roll(is_start, -1)]
        span_bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1))

        low = units.byte_at(text_idx, starts)
        high = units.byte_at(text_idx, stops)
        run_lengths = np.diff(
            np.column_stack([low, high]).ravel(), prepend=0, append=len(units.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        yield _with_columns(
            batch.select(["doc_id"]),
            kept=binary_array(
                units.data[keep_mask],
                units.byte_bounds - lengths_to_offsets(high - low)[span_bounds],
            ),
            n_units=np.diff(units.bounds),
            removed=list_array(
                pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
                span_bounds,
            ),
        )


def remove_repeats(
    texts: DataFrame, split: type[Units], width: int, matcher: Matcher, keep_first: bool
) -> DataFrame:
    """Remove duplicate windows of `width` units from `texts`, the output of `documents.to_keyed_bytes`.

    `keep_first` indicates whether the matcher keeps the first occurrence of each window. Returns each row's `doc_id`,
    `kept` bytes, original length `n_units`, and maximal `removed` spans as (start, stop) unit offsets.
    """
    if width < 1:
        raise PreconditionError(f"a window must hold at least one unit, not {width}")
    with scratch(texts.sparkSession) as store:
        segments = _find_shared_segments(texts, split, width, store)
        partitioned = segments.repartition(
            "anchor", pmod(xxhash64(*KEY_COLUMNS, "start"), "parts")
        )
        matches = store(
            partitioned.sortWithinPartitions(
                "parts", "anchor", *KEY_COLUMNS, "start"
            ).mapInArrow(
                partial(
                    _match_shards,
                    split=split,
                    width=width,
                    matcher=matcher,
                    size=SHARD_BYTES,
                ),
                f"{KEY_FIELDS}, start bigint, stop bigint, high bigint, low bigint",
            )
        )
        cross_shard_repeats = _find_cross_shard_repeats(
            matches.filter("high IS NOT NULL"), keep_first, store
        )
        repeats = matches.filter("high IS NULL").unionByName(
            cross_shard_repeats.select(matches.columns)
        )
        spans = lasting(
            repeats.groupBy(KEY_COLUMNS).agg(
                expr("sort_array(collect_set(struct(start, stop))) AS spans")
            )
        )
    return texts.join(spans, KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_spans, split=split),
        "doc_id bigint, kept binary, n_units bigint, removed array<struct<start: bigint, stop: bigint>>",
    )

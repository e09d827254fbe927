"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
The pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. A pool is a random
sample of the corpus with thousands of pieces, so the extra padding is negligible.
"""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    split_batches,
    list_array,
    concat_ranges,
)
from nutriq.llm.documents import to_keyed_bytes
from nutriq.llm.tokenizing import ID_TYPE, SharedEncoder
from nutriq.runtime import shuffle_partitions

# Per-document overhead added to the text size, so that pools of tiny documents are also bounded.
_ROW_BYTES = 256
_SEQUENCES_PER_BATCH = 512

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, draw bigint"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class FreeSpaceTree:
    """Segment tree of partially filled bins (sequences), with leaves indexed by free space.

    Each node stores the maximum free space of any bin in its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin's free space so that later pieces can use it."""
        self._with_room[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return (bin_id, free_space), or None if no bin has enough space."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._with_room[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin it fits in or to a new bin. Return (bin_id, offset) pairs."""
    open_bins = FreeSpaceTree(capacity)
    num_bins = 0
    placements = []
    for length in lengths:
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        placements.append((bin_id, capacity - free_space))
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return placements


def _split_documents(
    batches: Batches, encoder: SharedEncoder, end_id: int, capacity: int
) -> Batches:
    """Tokenize each document and split it into pieces of `capacity` tokens plus a remainder.

    Each piece gets a hash, `draw`, that determines its pool. The hash is deterministic, so task retries produce the
    same partitioning. Pieces of duplicate rows are interchangeable, and are salted with an occurrence number so that
    heavy duplication does not skew a single pool.
    """
    partition_id = TaskContext.get().partitionId()
    seen = Counter()

    def hash_piece(key: bytes) -> int:
        seen[key] += 1
        return (
            xxhash.xxh3_64_intdigest(
                key, (partition_id << 32) + seen[key] if seen[key] > 1 else 0
            )
            >> 1
        )

    for batch in split_batches(batches):
        token_ids, bounds = encoder.get().encode(batch["text"], end_id)
        doc_lengths = np.diff(bounds)
        counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), counts)
        starts = capacity * concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(capacity, doc_lengths[doc_idx] - starts)
        keys = np.column_stack(
            [
                batch["doc_key"].to_numpy()[doc_idx],
                batch["text_key"].to_numpy()[doc_idx],
                starts,
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_idx],
                "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
                "draw": [hash_piece(key.tobytes()) for key in keys],
            }
        )


def _pack_pool(pool_id: int, pieces: pa.Table, capacity: int, pad_id: int) -> Batches:
    order = np.lexsort([pieces["draw"].to_numpy(), -pieces["length"].to_numpy()])
    bin_ids, offsets = np.array(
        best_fit(pieces["length"].to_numpy()[order].tolist(), capacity)
    ).T
    bin_order = np.argsort(bin_ids, kind="stable")
    order = order[bin_order]
    offsets = offsets[bin_order]
    bin_bounds = lengths_to_offsets(np.bincount(bin_ids))
    padding = np.array([pad_id], ID_TYPE).tobytes()
    for first_bin in range(0, len(bin_bounds) - 1, _SEQUENCES_PER_BATCH):
        bounds = bin_bounds[first_bin : first_bin + _SEQUENCES_PER_BATCH + 1]
        packed = pieces.take(order[bounds[0] : bounds[-1]]).append_column(
            "offset", [offsets[bounds[0] : bounds[-1]]]
        )
        bounds = bounds - bounds[0]
        token_counts = np.add.reduceat(packed["length"].to_numpy(), bounds[:-1])
        pad_counts = np.where(
            np.bitwise_count(token_counts) == 1, 0, capacity - token_counts
        )
        ids = packed["ids"].to_numpy()
        metadata = packed.select(
            ["doc_id", "start", "length", "doc_tokens", "offset"]
        ).to_struct_array()
        yield pa.record_batch(
            {
                "sequence_id": (pool_id << 32)
                + first_bin
                + np.arange(len(token_counts)),
                "n_tokens": token_counts,
                "ids": [
                    b"".join([*ids[low:high], padding * n])
                    for low, high, n in zip(bounds, bounds[1:], pad_counts)
                ],
                "pieces": list_array(metadata.combine_chunks(), bounds),
            }
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the token ids into sequences of at most `capacity` tokens.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens` excluding padding, its `ids` as binary (four bytes
    per id, little-endian), and its `pieces` in order. Each piece records its `doc_id`, its `start` and `length` in the
    document, the document's `doc_tokens`, and its `offset` in the sequence. Sequences are padded to `capacity` with
    `pad_id`, unless their length is a power of two. Each pool holds about `pool_bytes` of text.

    Null or empty text is encoded as just `end_id`, and oversized text is split into full sequences plus a remainder.
    Pieces of equal length are packed in hash order. Null and duplicate document ids are passed through, and duplicate
    rows are each packed. Other columns are ignored, and empty input produces an empty result.
    """
    if capacity < 1:
        raise PreconditionError(
            f"a sequence must hold at least one token, not {capacity}"
        )
    texts = to_keyed_bytes(docs)
    num_pools = math.ceil(
        (texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 1) / pool_bytes
    )
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    pieces = texts.mapInArrow(
        partial(_split_documents, encoder=encoder, end_id=end_id, capacity=capacity),
        _PIECE_SCHEMA,
    )

    def pack_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        return _pack_pool(
            key[0].as_py(),
            pa.Table.from_batches(batches).combine_chunks(),
            capacity,
            pad_id,
        )

    pooled = pieces.withColumn("pool", (col("draw") % num_pools).cast("int"))
    # Assign pools to partitions round-robin rather than by hash, to balance the load across tasks.
    partitioned = pooled.repartitionById(
        min(num_pools, shuffle_partitions(docs.sparkSession)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(pack_group, _SEQUENCE_SCHEMA)


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its `sequence_id`, metadata and slice of `ids`."""
    id_size = ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", expr(f"substring(ids, {id_size} * offset + 1, {id_size} * length)")
    )

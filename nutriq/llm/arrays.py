"""NumPy views of the Arrow batches that a task receives.

A batch of texts or lists is stored as a flat array plus offsets: item `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

Batches = Iterator[pa.RecordBatch]

# Texts are processed in chunks of roughly this size, regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

# Odd constants with well-mixed bits, from the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets, with one binary value per item."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split `texts` into chunks. A chunk exceeds `CHUNK_BYTES` by at most its last text."""
    chunk_starts = np.flatnonzero(
        changes(flatten(texts)[1][:-1] // CHUNK_BYTES)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def split_batches(batches: Batches) -> Batches:
    """Split each batch into chunks by applying `chunk_slices` to its `text` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def ngram_hashes(
    tokens: np.ndarray, size: int, base: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of `size` tokens.

    Uses a polynomial rolling hash in `base`, computed by doubling the window, followed by a bit-mixing step.
    """
    hashes = tokens = tokens.astype(np.uint64, copy=False)
    window_size = 1
    for bit in f"{size:b}"[1:]:
        hashes = (
            hashes[:-window_size] * np.uint64(pow(base, window_size, 1 << 64))
            + hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + tokens[window_size:]
            window_size += 1
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(HASH_MULTIPLIERS[2])


class ByteSequences:
    """Texts tokenized into bytes. `values` holds one integer per token, and `bounds` holds text offsets in tokens."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten(texts)
        self.values, self.bounds = self.data, self.byte_bounds

    def byte_at(self, text_idx: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the offset in `data` of a text's given token. One past the last token maps to the end of the text."""
        return self.byte_bounds[text_idx] + token_idx


class WordSequences:
    """Like `ByteSequences`, but tokenized into words by splitting on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten(texts)
        self._inside = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_bounds] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, self.byte_bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return binary_array(
            self.data[self._inside], lengths_to_offsets(self._lengths)
        ).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """Dictionary-encoded word ids, one per distinct word. They are only valid within this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        vocabulary = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def byte_at(self, text_idx: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the offset in `data` of a text's given word. One past the last word maps to the end of the text."""
        return np.minimum(
            np.append(self._starts, len(self.data))[self.bounds[text_idx] + token_idx],
            self.byte_bounds[text_idx + 1],
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))

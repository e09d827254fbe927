"""The file format for token ids: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, low bits first. Level 0 holds the first chunk of every id, level 1 the second chunk of
those that need one, and so on. Each level has a continuation bitmap, and a rank directory over that bitmap gives an
id's index in the next level. Random access to a token takes three small reads per level.

A file consists of little-endian 64-bit words:

    magic, number of documents, number of levels
    per level:     chunk width, number of chunks
    documents:     ids, null flags (1 if the id is null), and token offsets
    per level:     bit-packed chunks, which never span a word boundary
                   except in the last level: the bitmap, and the number of set bits before every 512th bit
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa

from nutriq.llm.arrays import lengths_to_offsets
from nutriq.llm.tokenizing import ID_TYPE

MAGIC = b"TOKDAC01"

_WORD = np.dtype("<u8")
_RANK_BITS = 512


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of `ids`."""
    max_bits = max(1, int(ids.max(initial=0)).bit_length())
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << shift) for shift in range(1, max_bits)),
    ]
    best = {max_bits: (0.0, [])}
    for shift in reversed(range(max_bits)):
        candidates = []
        for width in range(1, max_bits - shift + 1):
            remaining_cost, remaining_widths = best[shift + width]
            bits_per_chunk = 64 / (64 // width) + (1 + 64 / _RANK_BITS) * bool(
                remaining_widths
            )
            candidates.append(
                (
                    chunk_counts[shift] * bits_per_chunk + remaining_cost,
                    [width, *remaining_widths],
                )
            )
        best[shift] = min(candidates)
    return best[0][1]


def _pad_and_reshape(values: np.ndarray, size: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % size)).reshape(-1, size)


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=_WORD) * np.uint64(width)


def encode_file(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize documents and their token ids to the token file format."""
    widths, level_metadata, sections = optimal_chunk_widths(ids), [], []
    for level, width in enumerate(widths, 1):
        level_metadata += [width, len(ids)]
        sections.append(
            _pad_and_reshape(ids & (1 << width) - 1, 64 // width)
            @ (np.uint64(1) << _shifts(width))
        )
        if level < len(widths):
            has_next_chunk = ids >= 1 << width
            bitmap = np.packbits(
                _pad_and_reshape(has_next_chunk, _RANK_BITS), axis=1, bitorder="little"
            ).view(_WORD)
            sections += [
                bitmap,
                lengths_to_offsets(np.bitwise_count(bitmap).sum(axis=1))[:-1],
            ]
            ids = ids.compress(has_next_chunk) >> width
    header = (
        [len(doc_ids), len(widths), *level_metadata],
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        offsets,
    )
    return MAGIC + b"".join(
        np.asarray(section).astype(_WORD).tobytes() for section in (*header, *sections)
    )


class TokenFile:
    """Random-access token file reader that fetches only the required ranges via `read_at(num_bytes, offset)`."""

    def __init__(self, read_at: Callable[[int, int], bytes]):
        self._read_at = read_at
        if read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a file of directly addressable token codes")
        self._documents, num_levels = self._words(1, 2).tolist()
        self._documents_at = 3 + 2 * num_levels
        self._levels = []
        offset = self._documents_at + 3 * self._documents + 1
        for width, count in self._words(3, 2 * num_levels).reshape(-1, 2).tolist():
            num_blocks = -(-count // _RANK_BITS)
            *section_offsets, offset = accumulate(
                [
                    offset,
                    -(-count // (64 // width)),
                    num_blocks * _RANK_BITS // 64,
                    num_blocks,
                ]
            )
            self._levels.append((width, *section_offsets))

    def _words(self, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._read_at(8 * count, 8 * word_offset), _WORD, count)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the file's document ids and their token offsets."""
        table = self._words(self._documents_at, 3 * self._documents + 1).view("<i8")
        doc_ids, is_null, offsets = np.split(
            table, [self._documents, 2 * self._documents]
        )
        return pa.array(doc_ids, mask=is_null == 1), offsets

    def tokens(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Decode the token ids at positions [`start`, `stop`). If `level` > 0, return only their remaining high bits."""
        width, chunks_offset, bitmap_offset, ranks_offset = self._levels[level]
        first_word, skip = divmod(start, 64 // width)
        words = self._words(
            chunks_offset + first_word, -(-stop // (64 // width)) - first_word
        )
        ids = (words[:, None] >> _shifts(width)).astype(ID_TYPE).ravel()[skip:][
            : stop - start
        ] & (1 << width) - 1
        if level + 1 < len(self._levels) and start < stop:
            block, skip = divmod(start, _RANK_BITS)
            words = self._words(
                bitmap_offset + block * _RANK_BITS // 64,
                -(-(skip + stop - start) // 64),
            )
            bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._words(ranks_offset + block, 1)[0]) + int(
                np.count_nonzero(bits[:skip])
            )
            continuation_indices = np.flatnonzero(bits[skip:][: stop - start])
            ids[continuation_indices] |= (
                self.tokens(rank, rank + len(continuation_indices), level + 1) << width
            )
        return ids

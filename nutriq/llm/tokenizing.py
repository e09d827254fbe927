"""Encode texts as token ids using a vocabulary file from the `tokenizers` library.

Most words in a corpus are repeats. Texts are therefore split into chunks at boundaries that no token crosses, and
the tokenizer is called only for chunks missing from the worker's cache.
"""

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import binary_array, flatten, is_space

ID_TYPE = np.dtype("<u4")

# Per-worker chunk cache capacity, and the fraction of it retained after eviction.
_REMEMBERED_BYTES = 8 << 20
_KEPT_SHARE = 0.75
# Per-chunk overhead in an Arrow array.
_OFFSET_BYTES = 4
_CHUNKS_PER_CALL = 500

# Chunking is disabled if it changes how this text is encoded, for example when a tokenizer marks the start of a text.
_PROBE = "It's 12.50, isn't it?  Yes:\n\nthe café,\u00a0 opens; ΟΔΟΣ.txt a.b, c!\t\r\n 漢字 of the (end).\n"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the folder set by the TOKENIZER_DIR environment variable."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise PreconditionError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class ChunkCache:
    """An LFU cache of token ids for at most `capacity` bytes of chunks.

    When it is full, the least frequently used chunks are evicted and the remaining counts decay. This keeps one-off
    chunks from displacing frequent ones, and lets the cache adapt when the corpus shifts to another language.
    """

    def __init__(self, tokenize: Callable[[pa.Array], pa.Array], capacity: int):
        self._tokenize = tokenize
        self._capacity = capacity
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def _forget(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        sizes = np.diff(flatten(self._chunks)[1]) + _OFFSET_BYTES
        retained = by_frequency[
            np.cumsum(sizes[by_frequency]) <= self._capacity * _KEPT_SHARE
        ]
        self._chunks, self._ids = self._chunks.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained] * _KEPT_SHARE

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as bytes, tokenizing cache misses. `chunks` must be distinct."""
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        batches = (
            misses[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.append(
            self._uses + (input_indices >= 0), np.ones(len(misses), np.float32)
        )
        ids = self._ids.take(cache_indices)
        if self._chunks.nbytes > self._capacity:
            self._forget()
        return ids


class Encoder:
    """Encodes batches of texts. The tokenizer treats special token strings as plain text and adds no special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._memory = ChunkCache(self._tokenize, _REMEMBERED_BYTES)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ends_letter(self) -> np.ndarray:
        """Lookup table of byte pairs ending a 1- or 2-byte alphanumeric that stays alphanumeric in lowercase, unlike U+0130."""
        table = np.zeros((256, 256), bool)
        for character in map(chr, range(0x800)):
            *lead, last = character.encode()
            table[lead or slice(None), last] = (
                character.isalnum() and character.lower().isalnum()
            )
        return table

    @cached_property
    def _can_cut(self) -> bool:
        chunked_ids, _ = self._encode(pa.array([_PROBE]), cut=True)
        return (
            chunked_ids.tolist()
            == self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        )

    def _chunk_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk offsets, splitting wherever whitespace, a comma or a period follows a letter or digit."""
        delimiter_positions = (
            np.flatnonzero(
                is_space(data[2:]) | (data[2:] == ord(",")) | (data[2:] == ord("."))
            )
            + 2
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[delimiter_positions] = self._ends_letter[
            data[delimiter_positions - 2], data[delimiter_positions - 1]
        ]
        # A space that follows any other visible ASCII character starts a chunk too.
        is_boundary[1:-1] |= (
            (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return binary_array(np.array(encoding.ids, ID_TYPE), offsets)

    def _encode(self, texts: pa.Array, cut: bool) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        chunk_offsets = self._chunk_bounds(data, offsets) if cut else offsets
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten(
            self._memory.ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, appending `end_id` to each, and return the concatenated token ids and per-text offsets."""
        ids, offsets = self._encode(texts, self._can_cut)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class SharedEncoder:
    """Broadcasts a vocabulary file so executors need no local copy. The broadcast size is independent of the corpus."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            self._shared = spark.sparkContext.broadcast({"definition": file.read()})

    def get(self) -> Encoder:
        """Return this worker's encoder. It is stored on the broadcast value so that its cache persists across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

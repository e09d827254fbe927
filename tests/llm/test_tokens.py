"""Tests for chunked tokenization, token files using directly addressable codes, and sequence packing."""

import random
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from nutriq.errors import PreconditionError
from nutriq.llm import tokenizing
from nutriq.llm.packing import best_fit, pack_sequences, unpack_sequences
from nutriq.llm.token_codes import TokenFile, optimal_chunk_widths, encode_file
from nutriq.llm.token_files import read_token_files, lookup_tokens, write_token_files
from nutriq.llm.tokenizing import ID_TYPE, ChunkCache, Encoder, get_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    make_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import as_at_scale

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def bytes_to_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


def encode_texts(path, texts):
    ids, offsets = Encoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts), 2
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(name)
    parts = [*"   \n\t\r.,.,'!-_019aZséßΣİª²語😀\u00a0\u0085\u2003\u3000\u0301\x1c\x00"]
    parts += ["'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    texts += [
        f"a{chr(codepoint)}{separator}b"
        for codepoint in range(0x900)
        for separator in ".,\n"
    ]
    assert encode_texts(get_tokenizer_path(name), texts) == token_ids(
        get_tokenizer_path(name), texts, 2
    )


def test_encoding_is_correct_before_and_after_chunk_cache_fills(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 4000)
    path = get_tokenizer_path(BYTE_LEVEL)
    texts = [make_text(i % 4 * 60, i, 300) for i in range(20)]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    assert [
        encoder.encode(pa.array([text]), 2)[0].tolist() for text in texts
    ] == token_ids(path, texts, 2)


def test_full_chunk_cache_adapts_to_new_language():
    cache_misses = []

    def tokenize(chunks):
        cache_misses.extend(chunks.to_pylist())
        return chunks

    cache = ChunkCache(tokenize, 2000)
    for language in ("en", "de"):
        for batch in range(40):
            cache_misses.clear()
            single_use_chunks = [f"{language}{batch}x{i}".encode() for i in range(20)]
            chunks = single_use_chunks + [f"{language}{i}".encode() for i in range(100)]
            assert cache.ids_of(pa.array(chunks)).to_pylist() == chunks
        assert cache_misses == single_use_chunks


def test_tokenizer_with_prepend_normalizer_skips_chunking(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(path := str(tmp_path / "marking.json"))
    texts = ["one two, three", "", "four"]
    assert encode_texts(path, texts) == token_ids(path, texts, 2)


def open_token_file(content, read_sizes):
    def read_at(size, offset):
        read_sizes.append(size)
        return content[offset : offset + size]

    return TokenFile(read_at)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 63, 64, 511, 512, 513, 3000]),
    st.integers(0, 32),
)
def test_any_token_range_round_trips(seed, count, bits):
    rng = np.random.default_rng(seed)
    ids = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(ID_TYPE)
    shard = open_token_file(
        encode_file(pa.array([-7, None]), ids, np.array([0, 0, count])), []
    )
    assert [shard.documents()[0].to_pylist(), shard.documents()[1].tolist()] == [
        [-7, None],
        [0, 0, count],
    ]
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (10, 2))).tolist(),
    ]:
        assert shard.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_token_lookup_reads_few_bytes_and_small_ids_compress():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        ID_TYPE
    )
    content = encode_file(pa.array([1]), ids, np.array([0, len(ids)]))
    read_sizes = []
    assert len(optimal_chunk_widths(ids)) > 2 and len(content) < len(ids)
    shard = open_token_file(content, read_sizes)
    position = int(np.flatnonzero(ids == 50_000)[-1])
    read_sizes.clear()
    assert shard.tokens(position, position + 1).tolist() == [50_000]
    assert sum(read_sizes) <= 80 * len(optimal_chunk_widths(ids))
    with pytest.raises(ValueError):
        open_token_file(b"something else", [])


def test_token_files_store_all_documents_in_id_order(spark, tmp_path):
    rows = [(i, make_text(i % 70, i)) for i in range(150, 0, -1)] + edge_case_rows()
    output_dir = str(tmp_path / "token files")
    path = get_tokenizer_path(BYTE_LEVEL)
    with as_at_scale(spark):
        write_token_files(
            with_conflicting_columns(documents(spark, rows)),
            output_dir,
            path,
            2,
            file_tokens=500,
        )
    # An orphaned shard from a failed task is not in the manifest, so it must be ignored.
    Path(output_dir, "shards", "00000000-000000-lost.dac").write_bytes(b"cut off")

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = zip(
        (doc_id for doc_id, _ in rows), token_ids(path, [text for _, text in rows], 2)
    )
    assert sort_rows(
        (row.doc_id, bytes_to_ids(row.ids)) for row in stored
    ) == sort_rows(expected)
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    corpus = list(chain.from_iterable(bytes_to_ids(row.ids) for row in stored))
    valid_positions = [
        0,
        0,
        len(corpus) - 1,
        *random.Random(0).sample(range(len(corpus)), 200),
    ]
    positions_df = documents(
        spark,
        [(pos,) for pos in [*valid_positions, -1, len(corpus), None]],
        "position bigint",
    )
    assert collect_sorted(lookup_tokens(positions_df, output_dir)) == sort_rows(
        (pos, corpus[pos]) for pos in valid_positions
    )
    with pytest.raises(PreconditionError):
        write_token_files(documents(spark, rows), output_dir, path, 2)


def test_empty_tables(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_sequences(
            documents(spark, []), get_tokenizer_path(WORD_LEVEL), 1
        ).collect()
        == []
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity)), st.just(capacity)
        )
    )
)
def test_best_fit_selects_fullest_window_with_enough_space(case):
    lengths, capacity = case
    filled = Counter()
    for length, (window, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert (
            offset
            == filled[window]
            == max((n for n in filled.values() if n + length <= capacity), default=0)
        )
        filled[window] += length


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = [(i, make_text(i * 7 % 90, i)) for i in range(400)] + edge_case_rows(3000)
    path = get_tokenizer_path(WORD_LEVEL)
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_sequences(
        docs_df, path, 1, capacity=128, pad_id=9, pool_bytes=100_000
    )

    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.98 * 128 * len(sequences)
    for row in sequences:
        *offsets, end = accumulate((piece.length for piece in row.pieces), initial=0)
        assert [
            piece.offset for piece in row.pieces
        ] == offsets and end == row.n_tokens <= 128
        assert bytes_to_ids(row.ids)[end:] == (
            [] if end.bit_count() == 1 else [9] * (128 - end)
        )

    expected = [
        (doc_id, start, len(ids), ids[start : start + 128])
        for (doc_id, _), ids in zip(
            rows, token_ids(path, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), 128)
    ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, bytes_to_ids(row.ids))
        for row in unpack_sequences(packed_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packing_ignores_partitioning_and_spreads_duplicates_across_pools(spark):
    path = get_tokenizer_path(WORD_LEVEL)
    docs_df = documents(spark, [(i, make_text(i % 9, i)) for i in range(200)])
    baseline, repartitioned = (
        collect_sorted(pack_sequences(df, path, 1, 64, pool_bytes=20_000))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert baseline == repartitioned
    duplicates_df = unpack_sequences(
        pack_sequences(
            documents(spark, [(None, None)] * 2000), path, 1, 64, pool_bytes=64_000
        )
    )
    pool_sizes = Counter(row.sequence_id >> 32 for row in duplicates_df.collect())
    assert pool_sizes.total() == 2000 and max(pool_sizes.values()) < 400

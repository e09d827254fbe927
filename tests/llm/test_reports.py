"""Tests for the built-in reports on a realistic corpus, and for the pipeline on synthetic test cases."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from nutriq.llm import queries
from nutriq.llm.packing import unpack_sequences
from nutriq.llm.scratch import scratch
from nutriq.llm.tokenizing import get_tokenizer_path
from nutriq.sources import files
from tests.llm import brute_force
from tests.llm.corpus import (
    replace_words,
    sort_rows,
    edge_case_rows,
    make_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import HEX_TOKEN, by_patterns
from tests.support import assert_same_rows, run_sql, write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


def read_texts(corpus_dir):
    rows = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_texts(small_dir)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["repeated_phrases", "nearest_vectors", "similar_documents"]
)
def test_report_matches_reference_sql(spark, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    columns, expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def test_source_mix(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    by_source = defaultdict(list)
    for row in mix.collect():
        assert (
            row.size == len(brute_force.split_words(row.text))
            and row.taken <= 3 * row.size
        )
        by_source[row.source].append(row)
    assert sum(
        rows[0].target - rows[0].source_size for rows in by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= 0.01 * rows[0].target
        )


def test_toxicity_scores_on_held_out_labels(spark, data_dir):
    labelled = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = labelled.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = Counter((row.predicted, row.toxic) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_secret_report(spark, data_dir):
    texts = read_texts(data_dir)
    report = queries.secret_report(spark, data_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        matches = by_patterns(texts[row.doc_id], whole_matches=True)
        spans = [":".join(map(str, span)) for span in matches]
        counts = Counter(kind for kind, _, _ in matches)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(",".join(spans).encode()),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_secret_report_assignment_span_includes_key_name(spark, tmp_path):
    # These credentials are fake.
    doc_texts = [f'😀 Token = "{HEX_TOKEN}"', "password=1234567 API_KEY:12345678", None]
    docs = spark.createDataFrame(
        list(enumerate(doc_texts)), "doc_id bigint, text string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    overlapping_spans = "assign:2:43,hex:11:43"
    assert collect_sorted(
        queries.secret_report(spark, str(tmp_path)).drop("spans")
    ) == [
        (0, 1, 0, 1, sha256(overlapping_spans.encode())),
        (1, 1, 0, 0, sha256(b"assign:17:33")),
        (2, 0, 0, 0, sha256(b"")),
    ]


def test_repeated_bytes(spark, small_dir, texts):
    sequences = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, doc_bytes, flags in zip(
        texts, sequences, brute_force.covered_by_repeats(sequences, 200)
    ):
        deduplicated = bytes(
            byte for byte, is_repeat in zip(doc_bytes, flags) if not is_repeat
        )
        expected.append(
            (
                doc_id,
                len(doc_bytes),
                sum(flags),
                len(brute_force.flags_to_spans(flags)),
                sha256(deduplicated),
            )
        )
    assert collect_sorted(queries.repeated_bytes(spark, small_dir)) == sort_rows(
        expected
    )


def test_repeated_phrases(spark, small_dir, texts):
    sequences = [tuple(brute_force.split_words(text)) for text in texts.values()]
    expected = []
    for doc_id, doc_words, flags in zip(
        texts, sequences, brute_force.covered_by_repeats(sequences, 35)
    ):
        deduplicated = " ".join(
            word for word, is_repeat in zip(doc_words, flags) if not is_repeat
        )
        expected.append(
            (doc_id, len(doc_words), sum(flags), sha256(deduplicated.encode()))
        )
    assert collect_sorted(queries.repeated_phrases(spark, small_dir)) == sort_rows(
        expected
    )


def test_token_file_index(spark, small_dir, texts):
    ids = brute_force.token_ids(
        get_tokenizer_path("byte_bpe_50k.json"), texts.values(), 2
    )
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32, ids)
    )
    assert collect_sorted(queries.token_file_index(spark, small_dir)) == sort_rows(
        expected
    )


def test_packed_pieces(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in zip(
            texts,
            brute_force.token_ids(
                get_tokenizer_path("word_bpe_49k.json"), texts.values(), 1
            ),
        )
        for start in range(0, len(ids), 2048)
    ]
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert (
        len({piece.sequence_id for piece in pieces})
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 1
    )


def test_nearest_vectors(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]]) for row in rows
    ]
    expected = brute_force.top_k_dot_products(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert collect_sorted(queries.nearest_vectors(spark, small_dir)) == sort_rows(
        expected
    )


def test_similar_documents(spark, small_dir, texts):
    shingle_sets = [brute_force.shingles(text, 3) for text in texts.values()]
    expected = zip(
        texts,
        map(len, shingle_sets),
        brute_force.connected_components(list(texts), shingle_sets, 90),
    )
    assert collect_sorted(queries.similar_documents(spark, small_dir)) == sort_rows(
        expected
    )


def write_corpus(corpus_dir, rows, labels):
    records = [
        {"doc_id": doc_id, "text": text, "source": [None, "a", "b"][(doc_id or 0) % 3]}
        for doc_id, text in rows
    ]
    write_parquet(f"{corpus_dir}/documents.parquet", DOCUMENT_SCHEMA, records)
    write_parquet(f"{corpus_dir}/labels.parquet", "doc_id bigint, toxic int", labels)
    return str(corpus_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The toxic term and the credential are fake.
    toxic_ids = {i for i in range(300) if i % 5 == 0}
    rows = [(i, make_text(60, i) + " snarfle" * (i in toxic_ids)) for i in range(300)]
    rows += [
        (400, replace_words(rows[1][1], 1, 1)),
        (401, rows[2][1]),
        (402, f"my token={HEX_TOKEN} leaked"),
        *edge_case_rows(3000),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        rows,
        [{"doc_id": i, "toxic": int(i in toxic_ids)} for i in range(200)],
    )

    docs = with_conflicting_columns(queries.read_table(spark, corpus_dir, "documents"))
    results = []
    with scratch(spark) as materialize:
        for name, stage in corpus_pipeline.STAGES:
            input_columns, docs = docs.columns, materialize(
                stage(spark, docs, corpus_dir)
            )
            assert name == "packing" or docs.columns == input_columns
            results.append(
                (unpack_sequences(docs) if name == "packing" else docs).collect()
            )
    non_toxic, deduplicated, redacted, mixed, pieces = results

    def count_doc_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert Counter(doc_id for doc_id, _ in rows) - count_doc_ids(non_toxic) == Counter(
        toxic_ids
    )
    assert count_doc_ids(non_toxic) - count_doc_ids(deduplicated) == Counter(
        [400, 401, 906]
    )
    changed = {(row.doc_id, row.text) for row in redacted} - {
        (row.doc_id, row.text) for row in deduplicated
    }
    assert count_doc_ids(redacted) == count_doc_ids(deduplicated) and changed == {
        (402, "my token=[SECRET] leaked")
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in redacted
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    tokens = brute_force.token_ids(
        get_tokenizer_path("word_bpe_49k.json"), [row.text for row in mixed], 1
    )
    assert count_doc_ids(
        piece for piece in pieces if piece.start == 0
    ) == count_doc_ids(mixed)
    assert sum(piece.length for piece in pieces) == sum(map(len, tokens))


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, existing_inputs = [], []

    def recording_stage(spark, docs, corpus_dir):
        input_paths.append(docs.inputFiles()[0])
        existing_inputs.append(
            [i for i, path in enumerate(input_paths) if files.exists(spark, path)]
        )
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", recording_stage)] * 4)
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [(1, "one")], []))
    assert existing_inputs == [[0], [0, 1], [0, 2], [0, 3]]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]
    assert collect_sorted(result, "doc_id", "text") == [(1, "one")]

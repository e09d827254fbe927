"""Tests for source mixing with Pareto order sampling."""

from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from nutriq.errors import PreconditionError
from nutriq.llm.mixing import apply_mix_plan, plan_mix
from nutriq.sources import files
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import as_at_scale, settings

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def make_sized_documents(spark, **doc_sizes):
    rows = [
        (None if source == "none" else source, size)
        for source, sizes in doc_sizes.items()
        for size in sizes
    ]
    return documents(
        spark,
        [(i, "word " * size, source) for i, (source, size) in enumerate(rows)],
        SOURCE_DOCUMENT_SCHEMA,
    )


def test_targets_are_capped_redistributed_and_met_within_tolerance(spark):
    docs = make_sized_documents(
        spark, B=[5, 15, 40] * 100, a=[10] * 10, b=[20] * 60, c=[0], none=[3, 24] * 100
    )
    plan = plan_mix(docs, (1, 2, 3))
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.document.source].append(row)
    # Weights are 1, 2, 3, 1, 2. Of 10,000 words, c is capped at 0 and a at 300; b is capped only after redistribution.
    targets = {"B": 6100 / 3, "a": 300, "b": 3600, "c": 0, None: 2 * 6100 / 3}
    for source, rows in by_source.items():
        total = sum(row.size for row in rows)
        assert all(
            (row.source_size, row.target) == (total, pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
    copies = {
        source: {row.copies for row in rows} for source, rows in by_source.items()
    }
    assert copies == {"B": {0, 1}, "a": {3}, "b": {3}, "c": {0}, None: {1, 2}}
    with as_at_scale(spark):
        assert collect_sorted(
            plan_mix(docs.repartition(5), (1, 2, 3))
        ) == collect_sorted(plan)


def test_shortfall_at_oversized_document_is_filled_from_all_lower_ranked_documents(
    spark,
):
    docs = make_sized_documents(
        spark, a=[4000] + [2] * 1000, b=[4000] + [1600] * 70 + [7] * 400 + [1] * 10
    )
    # Long documents rank first and single words last, so filling the shortfall in b takes several passes.
    size = length("text") / 5
    preference = when(size > 1000, 1e12).when(size > 1, 1e6).otherwise(1e-3)
    plan = plan_mix(docs, (1, 1), total=3001 / 124_810, preference=preference)
    sampled_sizes = plan.groupBy("document.source").agg(
        F.sum(col("size") * col("copies"))
    )
    assert collect_sorted(sampled_sizes) == [("a", 1500), ("b", 1500)]


def test_many_shuffle_partitions_give_same_mix_without_one_file_per_partition(spark):
    docs = make_sized_documents(spark, a=[3, 8, 21, 55] * 400, b=[2, 34] * 200)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        expected = collect_sorted(plan_mix(docs, (2, 1)))
    original_overwrite = files.overwrite
    written_files = []

    def overwrite_and_record_files(*args):
        written_df = original_overwrite(*args)
        written_files.extend(written_df.inputFiles())
        return written_df

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), patch.object(
        files, "overwrite", overwrite_and_record_files
    ):
        assert collect_sorted(plan_mix(docs, (2, 1))) == expected
    assert 0 < len(written_files) < 100


def test_inclusion_probability_follows_preference_at_fixed_sample_size(spark):
    docs = make_sized_documents(spark, a=[1] * 4000, unnamed=[1] * 1000)
    preference = when(col("doc_id") < 4, 1e5).otherwise(
        lit([0.0, 100.0, 300.0, 600.0])[col("doc_id") % 4]
    )
    samples = []
    for seed in (1, 2):
        plan = plan_mix(docs, {"a": 5}, total=0.2, preference=preference, seed=seed)
        samples.append({row.doc_id for row in apply_mix_plan(plan).collect()})
        assert (
            len(samples[-1]) == 1000
            and max(samples[-1]) < 4000
            and {0, 1, 2, 3} <= samples[-1]
        )
        counts = Counter(doc_id % 4 for doc_id in samples[-1] if doc_id >= 4)
        assert counts[0] == 0 and [counts[1], counts[2], counts[3]] == pytest.approx(
            [100, 300, 600], abs=50
        )
    assert samples[0] != samples[1]


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [
        (doc_id, text, [None, "", "é"][i % 3])
        for i, (doc_id, text) in enumerate(edge_case_rows())
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:1], SOURCE_DOCUMENT_SCHEMA)
    )
    plan = plan_mix(docs, (1, 2, 3))
    plan_rows = plan.collect()
    assert Counter(tuple(row.document) for row in plan_rows) == Counter(
        map(tuple, docs.collect())
    )
    assert all(row.size == len(split_words(row.document.text)) for row in plan_rows)
    assert all(0 <= row.copies <= 3 * bool(row.size) for row in plan_rows)
    mixed = apply_mix_plan(plan)
    assert (
        mixed.columns == docs.columns
        and mixed.count() == sum(row.copies for row in plan_rows) > 0
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert plan_mix(make_sized_documents(spark), (1, 2, 3)).collect() == []
    for weights in ((), (1, -1), {"a": -1}):
        with pytest.raises(PreconditionError):
            plan_mix(make_sized_documents(spark), weights)

"""Salted joins and distributed ordering operators match their naive equivalents and spread hot keys across tasks."""

from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from nutriq.errors import PreconditionError
from nutriq.operators import features
from nutriq.operators.ordering import (
    consecutive_pairs,
    number_rows,
    running_max,
    with_prefix_sums,
)
from nutriq.operators.skew import find_hot_keys, skew_join
from nutriq.runtime import estimated_bytes
from tests.odd_tables import CODES
from tests.support import (
    as_at_scale,
    assert_same_rows,
    column,
    make_dataframe,
    add_row_numbers,
    get_physical_plan,
    product,
    settings,
)


def make_keyed_df(spark, id_column, keys):
    return make_dataframe(
        spark,
        f"key string, {id_column} bigint",
        add_row_numbers(id_column, [{"key": key} for key in keys]),
    )


@pytest.fixture
def rows(spark):
    return make_keyed_df(
        spark, "id", ["hot"] * 60 + [None] * 40 + ["unmatched"] * 30 + CODES
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = make_keyed_df(spark, "other", ["hot", "hot", None, *CODES[::2]])
    with as_at_scale(spark):
        assert set(find_hot_keys(rows, "key")) == {"hot", "unmatched", None}
        salted_df = skew_join(rows, lookup_df, "key", how, spread_by="id")
        assert_same_rows(
            salted_df.collect(), rows.join(lookup_df, "key", how).collect()
        )


def test_salting_both_sides_requires_inner_join(spark, rows):
    lookup_df = make_keyed_df(spark, "other", ["hot"] * 20 + ["ab"] * 20 + CODES[:30])
    with as_at_scale(spark):
        salted_df = skew_join(
            rows, lookup_df, "key", spread_by="id", spread_lookup_by="other"
        )
        assert_same_rows(salted_df.collect(), rows.join(lookup_df, "key").collect())
    with pytest.raises(PreconditionError):
        skew_join(
            rows, lookup_df, "key", "left", spread_by="id", spread_lookup_by="other"
        )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        joined_df = skew_join(
            skewed_df, spark.range(1000).toDF("key"), "key", spread_by="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 1.5 * 600_000 / 8


@pytest.mark.parametrize(
    ("share", "join"),
    [(1, "BroadcastHashJoin"), (0.5, "ShuffledHashJoin"), (0.1, "SortMergeJoin")],
)
def test_lookup_size_determines_join_strategy(spark, share, join):
    large_df = spark.range(100_000).selectExpr("id", "id AS key")
    lookup_df = spark.range(1000).toDF("key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": int(
                share * estimated_bytes(lookup_df)
            )
        },
    ):
        assert join in get_physical_plan(
            skew_join(large_df, lookup_df, "key", spread_by="id")
        )


def test_rows_are_numbered_without_gaps_in_code_point_order(spark):
    with as_at_scale(spark):
        result = number_rows(
            make_keyed_df(spark, "id", CODES[::-1]), ["key"], "number", start=2**40
        )
    assert_same_rows(result.drop("id").collect(), enumerate(sorted(CODES), 2**40))
    assert "SinglePartition" not in get_physical_plan(result)


def test_running_max_carries_across_partitions(spark):
    values = (
        [None] * 30 + [-5, None, -9] + [None] * 30 + [n * 37 % 50 for n in range(40)]
    )
    df = make_dataframe(
        spark,
        "id bigint, value bigint",
        add_row_numbers("id", [{"value": value} for value in values]),
    )
    with as_at_scale(spark):
        result = running_max(df, ["id"], "value", "peak").select("id", "peak").collect()
    expected_maxima = accumulate(
        values, lambda *pair: max((v for v in pair if v is not None), default=None)
    )
    assert_same_rows(result, enumerate(expected_maxima, 1))


def test_prefix_sums_carry_across_partitions(spark):
    values = [n * 37 % 50 - 10 for n in range(100)]
    df = make_dataframe(
        spark,
        "id bigint, value bigint",
        add_row_numbers("id", [{"value": value} for value in values]),
    )
    with as_at_scale(spark):
        result = (
            with_prefix_sums(df, ["id"], number=lit(1), total="value")
            .select("number", "total")
            .collect()
        )
    assert_same_rows(result, enumerate(accumulate(values[:-1], initial=0)))


def test_large_limit_avoids_single_partition(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_ROWS_IN_ONE_TASK", 5)
    features_df = make_dataframe(
        spark,
        "product_features",
        add_row_numbers("product_id", map(product, CODES))[::-1],
    )
    with as_at_scale(spark):
        limited_df = features.complete_rows(features_df, 50)
    assert limited_df.columns == features_df.columns and column(
        limited_df, "product_id"
    ) == list(range(1, 51))
    assert "TakeOrdered" not in get_physical_plan(limited_df)


def test_consecutive_pairs_handles_hot_and_regular_keys(spark):
    keys = ["hot", "warm", "hot", None] * 30 + ["a", "b", "a", "single"]
    with as_at_scale(spark):
        pairs_df = consecutive_pairs(make_keyed_df(spark, "id", keys), "key", "id")
    ids_by_key = {
        key: [row_id for row_id, row_key in enumerate(keys, 1) if row_key == key]
        for key in keys
    }
    assert_same_rows(
        pairs_df.collect(),
        [(key, *pair) for key in ids_by_key for pair in pairwise(ids_by_key[key])],
    )

"""Tests for cleaning rule boundary cases and deduplication by product code."""

from datetime import datetime

from nutriq.functions.rules import ROW_RULES, first_match
from nutriq.operators import cleaning
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    column,
    make_dataframe,
    add_row_numbers,
    get_physical_plan,
    product,
)

ZERO_NUTRIENTS = dict.fromkeys(
    ("energy", "fat", "saturated", "carbs", "sugars", "proteins", "salt"), 0.0
)
VALIDATION_CASES = [
    (product("\U0001f34e" * 64), None),
    (product(""), None),
    (product("x" * 65), "bad_code"),
    (product(None, fat=None), "bad_code"),
    (product("null", salt=None, fat=-1.0), "nulls"),
    (product("nan", sugars=NAN), "nulls"),
    (product("barely negative", salt=-1e-300, sugars=99.0), "negative"),
    (product("negative zero", salt=-0.0), None),
    (product("water", **ZERO_NUTRIENTS), "zeros"),
    (product("brine", **ZERO_NUTRIENTS | {"salt": 1e-300}), None),
    (product("syrup", sugars=30.0), None),
    (product("too sweet", sugars=30.000001, fat=99.0), "sugar_gt_carbs"),
    (product("full", fat=62.0), None),
    (product("overfull", fat=62.000001), "macro_sum"),
    (product("endless energy", energy=INF), None),
    (product("endless fat", fat=INF), "macro_sum"),
]


def staged(spark, *rows):
    return make_dataframe(
        spark, "staged_products", add_row_numbers("row_id", rows)
    ).repartition(3)


def test_reports_first_violated_rule(spark):
    validated_df = staged(spark, *(row for row, _ in VALIDATION_CASES)).select(
        "code", first_match(ROW_RULES)
    )
    assert dict(validated_df.collect()) == {
        row["code"]: rule for row, rule in VALIDATION_CASES
    }


def test_funnel_attributes_each_dropped_row_to_one_step(spark):
    df = staged(spark, *(row for row, _ in VALIDATION_CASES), product("water"))
    steps = sorted(
        cleaning.build_funnel(df, cleaning.first_staged_per_code(df)).collect()
    )
    assert [(row.step, row.row_count, row.dropped) for row in steps] == [
        ("raw", 17, 0),
        ("duplicates", 14, 3),
        ("nulls", 12, 2),
        ("negative", 11, 1),
        ("zeros", 10, 1),
        ("sugar_gt_carbs", 9, 1),
        ("macro_sum", 7, 2),
    ]


def test_clean_drops_code_with_invalid_first_row_and_is_idempotent(spark):
    df = staged(
        spark,
        product("a", fat=None),
        product("a"),
        product("b"),
        product("b", fat=1.0),
        product("B"),
    )
    clean_df = cleaning.clean(df)
    assert column(clean_df, "row_id") == [3, 5]
    assert_same_rows(cleaning.clean(clean_df).collect(), clean_df.collect())
    assert_same_rows(cleaning.find_shadowed_valid_codes(df).collect(), [("a", 1, 2, 1)])


def test_max_per_code_ranks_null_lowest_and_nan_highest(spark):
    energies = [("a", None), ("a", -INF), ("b", INF), ("b", NAN)]
    df = staged(spark, *(product(code, energy=energy) for code, energy in energies))
    deduplicated_df = cleaning.max_per_code(df).select("code", "energy_kcal_100g")
    assert_same_rows(deduplicated_df.collect(), [("a", -INF), ("b", NAN)])


def test_keeps_latest_valid_row_per_code(spark):
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    updates = [
        ("a", may),
        ("a", None),
        ("b", may),
        ("b", may),
        ("c", june),
        ("c", may),
        ("d", None),
        ("d", None),
    ]
    df = staged(
        spark,
        *(product(code, modified_at=ts) for code, ts in updates),
        product("a", modified_at=june, fat=-1.0)
    )
    assert column(cleaning.latest_valid_per_code(df), "row_id") == [1, 4, 5, 8]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = get_physical_plan(cleaning.clean(staged(spark, product("a"))))
    assert "partial_min_by" in plan and "Sort" not in plan and "Window" not in plan

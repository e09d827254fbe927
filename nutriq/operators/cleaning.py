"""Deduplicate product rows by code, validate them against the rules and report on rejected rows.

Deduplication always uses an aggregate, never a window: partial aggregation reduces duplicates within each input
task, so a heavily skewed placeholder code reaches the shuffle as one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from nutriq.functions.rules import (
    ROW_RULES,
    VALUE_RULES,
    first_match,
    is_valid_row,
    has_valid_values,
    holds,
    has_valid_code,
)
from nutriq.operators.skew import skew_join
from nutriq.runtime import materialize
from nutriq.schema import FEATURES

FUNNEL_STEPS = ("raw", "duplicates", *VALUE_RULES)
KILOJOULES_PER_KCAL = 4.184

# Energy per 100 g from the Atwater factors: kcal per gram of fat, carbohydrates and proteins.
_ATWATER_KCAL = "(9 * fat_100g + 4 * carbohydrates_100g) + 4 * proteins_100g"
_FLAG_NAMES = {"nulls": "incomplete", "negative": "has_negative", "zeros": "all_zero"}


def first_values(id_column: str) -> list[Column]:
    """Return aggregate expressions that select the id and features of each group's row with the smallest `id_column`."""
    # One min_by per feature, rather than one over a struct, keeps this a hash aggregate without a sort.
    return [
        F.min(id_column).alias(id_column),
        *[expr(f"min_by({f}, {id_column}) AS {f}") for f in FEATURES],
    ]


def first_per_code(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by code, keeping the id and features of the row with the smallest `id_column`, which must be unique."""
    return df.groupBy("code").agg(*first_values(id_column))


def first_staged_per_code(staged: DataFrame) -> DataFrame:
    """Return the first staged row for each valid code, without validating its values."""
    return first_per_code(staged.filter(has_valid_code()), "row_id")


def max_per_code(df: DataFrame) -> DataFrame:
    """Keep the row with the greatest feature tuple for each valid code, a deterministic choice for unordered rows."""
    max_row = F.max(struct(*FEATURES)).alias("row")
    return (
        df.filter(has_valid_code()).groupBy("code").agg(max_row).select("code", "row.*")
    )


def latest_valid_per_code(staged: DataFrame) -> DataFrame:
    """Return the latest valid row for each code. A null `modified_at` is oldest, and the highest `row_id` breaks ties."""
    latest_row = F.max(struct("modified_at", "row_id", *FEATURES)).alias("row")
    deduplicated = (
        staged.filter(is_valid_row())
        .groupBy("code")
        .agg(latest_row)
        .select("code", "row.*")
    )
    return deduplicated.select("code", "row_id", "modified_at", *FEATURES)


def clean(staged: DataFrame) -> DataFrame:
    """Keep the first row for each valid code. If that row has invalid values, the code is dropped entirely."""
    return first_staged_per_code(staged).filter(has_valid_values())


def with_first_failed_step(products: DataFrame) -> DataFrame:
    """Add `fatal_step`: the index in `FUNNEL_STEPS` of the first value rule that a row fails, or null."""
    return products.withColumn(
        "fatal_step",
        array_position(lit(list(FUNNEL_STEPS)), first_match(VALUE_RULES)) - 1,
    )


def count_passing_rows() -> Column:
    """Return an aggregate that counts the rows remaining after each step except `raw`.

    Expects the output of `with_first_failed_step`, with one row per code.
    """
    count_exprs = ", ".join(
        f"count_if(fatal_step IS NULL OR fatal_step > {i})"
        for i in range(1, len(FUNNEL_STEPS))
    )
    return expr(f"array({count_exprs}) AS passed")


def build_funnel(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Count the rows kept and dropped by each cleaning step in one pass. `products` is `raw` deduplicated by code."""
    counts = with_first_failed_step(products).agg(count_passing_rows())
    remaining = counts.select(
        array_prepend("passed", raw.agg(count("*")).scalar()).alias("remaining")
    )
    step_structs = ", ".join(
        f"struct({i} AS step_no, '{step}' AS step, remaining[{i}] AS row_count, "
        f"remaining[{max(i - 1, 0)}] - remaining[{i}] AS dropped)"
        for i, step in enumerate(FUNNEL_STEPS)
    )
    return remaining.selectExpr(f"inline(array({step_structs}))")


def find_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return the rows that cleaning rejects, with the `reason` and, for duplicates, the `first_row_id` kept instead."""
    code_stats = staged.groupBy("code").agg(
        F.min("row_id").alias("kept_row_id"), count("*").alias("copies")
    )
    duplicate_codes = materialize(
        code_stats.filter(has_valid_code() & (col("copies") > 1)).drop("copies")
    )
    reason = first_match(
        {
            "bad_code": ROW_RULES["bad_code"],
            "duplicate": "row_id > kept_row_id",
            **VALUE_RULES,
        }
    )
    validated = skew_join(
        staged, duplicate_codes, "code", "left", spread_by="row_id"
    ).withColumn("reason", reason)
    return validated.filter("reason IS NOT NULL").selectExpr(
        *staged.columns,
        "reason",
        "if(reason = 'duplicate', kept_row_id, NULL) AS first_row_id",
    )


def count_rule_combinations(staged: DataFrame) -> DataFrame:
    """Count the rows for each combination of rule violations, evaluating every rule independently."""
    flags = [
        holds(condition).alias(_FLAG_NAMES.get(rule, rule))
        for rule, condition in ROW_RULES.items()
    ]
    return staged.groupBy(*flags).agg(count("*").alias("row_count"))


def count_versions(staged: DataFrame) -> DataFrame:
    """Return the first row for each valid code, with its row count (`copies`) and number of distinct feature tuples."""
    by_version = staged.filter(has_valid_code()).groupBy("code", *FEATURES)
    versions = by_version.agg(
        F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return versions.groupBy("code").agg(
        *first_values("row_id"),
        F.sum("copies").alias("copies"),
        count("*").alias("version_count"),
    )


def find_shadowed_valid_codes(staged: DataFrame) -> DataFrame:
    """Return the codes whose first row is invalid but that have a later valid row."""
    validated = staged.filter(has_valid_code()).withColumn(
        "good_row_id", when(has_valid_values(), col("row_id"))
    )
    per_code = validated.groupBy("code").agg(
        F.min("row_id").alias("kept_row_id"),
        F.min("good_row_id").alias("first_good_row_id"),
        count("good_row_id").alias("good_rows"),
    )
    return per_code.filter("first_good_row_id > kept_row_id")


def energy_mismatches(products: DataFrame) -> DataFrame:
    """Return the cleaned products whose energy is inconsistent with their nutrients, with `expected_kcal` and `finding`.

    The tolerance is 20 kcal or 25% of the expected value, whichever is greater.
    """

    def within_tolerance(energy: str) -> str:
        return f"abs({energy} - expected_kcal) <= greatest(20D, expected_kcal / 4)"

    findings = {
        "kilojoules": within_tolerance(f"energy_kcal_100g / {KILOJOULES_PER_KCAL}D"),
        "too_high": "energy_kcal_100g > expected_kcal",
        "too_low": "true",
    }
    with_expected = products.selectExpr(
        "code", "row_id", "energy_kcal_100g", f"{_ATWATER_KCAL} AS expected_kcal"
    )
    return with_expected.filter(
        f"NOT {within_tolerance('energy_kcal_100g')}"
    ).withColumn("finding", first_match(findings))


def daily_outcomes(staged: DataFrame) -> DataFrame:
    """Count rows by edit date and first failed rule (`good` if none). Rows with a null `modified_at` are excluded."""
    outcome = coalesce(first_match(ROW_RULES), lit("good")).alias("outcome")
    timestamped = staged.filter("modified_at IS NOT NULL")
    return timestamped.groupBy(expr("date(modified_at) AS edit_day"), outcome).agg(
        count("*").alias("row_count")
    )

"""Queries on `staged_products`: cleaned output, rejected rows, and data profiling before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import cleaning, profiling
from nutriq.plans import features, smoke
from nutriq.queries.sql_parts import (
    CLEAN_CTE,
    FEATURE_COLUMNS,
    DEDUPLICATED_CTE,
    STEPS_CTE,
    VALID_CODE,
    REJECT_REASON,
    format_per_feature,
    union_per_feature,
)
from nutriq.sources.warehouse import Warehouse


def _read_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("staged_products")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first staged row for each valid code, if it is complete and nutritionally plausible."""
    return cleaning.clean(_read_staged_products(spark, data_dir))


CLEAN_PRODUCTS_SQL = (
    f"WITH {CLEAN_CTE} SELECT code, row_id, {FEATURE_COLUMNS} FROM clean"
)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped by each cleaning step."""
    staged_df = _read_staged_products(spark, data_dir)
    return cleaning.build_funnel(staged_df, cleaning.first_staged_per_code(staged_df))


CLEANING_FUNNEL_SQL = f"""
WITH {DEDUPLICATED_CTE}, {STEPS_CTE},
fates AS (SELECT coalesce(step_no, 7) AS fate FROM firsts LEFT JOIN steps ON step = {REJECT_REASON}),
counts AS (
    SELECT *, if(step_no = 0, (SELECT count(*) FROM staged_products),
                              (SELECT count(*) FROM fates WHERE fate > step_no)) AS row_count
    FROM steps)
SELECT *, coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS dropped FROM counts"""


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every row rejected by cleaning, with the first rule it fails."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    paths = sandbox.path("clean_products"), sandbox.path("rejected_products")
    rejected_df = features.quarantine_rejects(sandbox.read("staged_products"), *paths)
    return rejected_df.select("row_id", "code", "reason", "first_row_id")


REJECTED_PRODUCTS_SQL = f"""
WITH judged AS (
    SELECT row_id, code, min(row_id) OVER (PARTITION BY code) AS smallest,
           CASE WHEN NOT ({VALID_CODE}) THEN 'bad_code' WHEN row_id > smallest THEN 'duplicate'
                ELSE {REJECT_REASON} END AS reason
    FROM staged_products)
SELECT row_id, code, reason, if(reason = 'duplicate', smallest, NULL) AS first_row_id
FROM judged WHERE reason IS NOT NULL"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of failed cleaning rules."""
    return cleaning.count_rule_combinations(_read_staged_products(spark, data_dir))


RULE_OVERLAP_SQL = f"""
WITH known AS (SELECT code, {format_per_feature("if(isnan({0}), NULL, {0}) AS {0}")} FROM staged_products),
summed AS (SELECT *, (fat_100g + carbohydrates_100g) + proteins_100g AS macros FROM known)
SELECT NOT ({VALID_CODE}) AS bad_code, {format_per_feature("{0} IS NULL", " OR ")} AS incomplete,
       ({format_per_feature("{0} < 0", " OR ")}) IS TRUE AS has_negative, ({format_per_feature("{0} = 0", " AND ")}) IS TRUE AS all_zero,
       (sugars_100g > carbohydrates_100g) IS TRUE AS sugar_gt_carbs,
       (macros > 100 AND NOT isnan(macros)) IS TRUE AS macro_sum, count(*) AS row_count
FROM summed GROUP BY ALL"""


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each valid code, with the code's row count and distinct version count."""
    return cleaning.count_versions(_read_staged_products(spark, data_dir))


DEDUP_PRODUCTS_SQL = f"""
WITH {DEDUPLICATED_CTE},
counts AS (
    SELECT code, count(*) AS copies, count(DISTINCT row({FEATURE_COLUMNS})) AS version_count
    FROM staged_products GROUP BY code)
SELECT code, row_id, {FEATURE_COLUMNS}, copies, version_count FROM firsts JOIN counts USING (code)"""


def lost_to_bad_twin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products dropped because deduplication keeps an invalid first row over a valid duplicate."""
    return cleaning.find_shadowed_valid_codes(_read_staged_products(spark, data_dir))


LOST_TO_BAD_TWIN_SQL = f"""
WITH {DEDUPLICATED_CTE},
good AS (
    SELECT code, min(row_id) AS first_good_row_id, count(*) AS good_rows
    FROM staged_products WHERE {REJECT_REASON} IS NULL GROUP BY code)
SELECT code, row_id AS kept_row_id, first_good_row_id, good_rows
FROM firsts JOIN good USING (code) WHERE {REJECT_REASON} IS NOT NULL"""


def energy_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean products whose energy is inconsistent with their macronutrients, e.g. kJ entered as kcal."""
    return cleaning.energy_mismatches(
        cleaning.clean(_read_staged_products(spark, data_dir))
    )


ENERGY_MISMATCHES_SQL = f"""
WITH {CLEAN_CTE},
expected AS (
    SELECT *, (9 * fat_100g + 4 * carbohydrates_100g) + 4 * proteins_100g AS expected_kcal,
           greatest(20, expected_kcal / 4) AS tolerance
    FROM clean)
SELECT code, row_id, energy_kcal_100g, expected_kcal,
       CASE WHEN abs(energy_kcal_100g / 4.184::DOUBLE - expected_kcal) <= tolerance THEN 'kilojoules'
            WHEN energy_kcal_100g > expected_kcal THEN 'too_high' ELSE 'too_low' END AS finding
FROM expected WHERE abs(energy_kcal_100g - expected_kcal) > tolerance"""


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature before cleaning: null, non-finite, negative and zero counts, range and mean."""
    return profiling.profile_values(_read_staged_products(spark, data_dir))


FEATURE_QUALITY_PROFILE_SQL = union_per_feature("""
SELECT '{0}' AS feature, count(*) - count({0}) AS null_count, count(*) FILTER (isnan({0})) AS nan_count,
       count(*) FILTER (isinf({0})) AS infinite_count, count(x) AS finite_count,
       count(*) FILTER (x < 0) AS negative_count, count(*) FILTER (x = 0) AS zero_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (SELECT {0}, if(isfinite({0}), {0}, NULL) AS x FROM staged_products)""")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per feature to reveal unit errors that the cleaning rules miss."""
    return profiling.approx_quantiles(_read_staged_products(spark, data_dir))


def frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder codes: those appearing in at least 0.5% of the rows with a non-null code."""
    return profiling.find_hot_codes(_read_staged_products(spark, data_dir))


FREQUENT_CODES_SQL = """
SELECT code, count(*) AS estimated_rows FROM staged_products WHERE code IS NOT NULL
GROUP BY code HAVING 200 * count(*) >= (SELECT count(code) FROM staged_products)"""


def smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a new cluster with a distributed sum and a round trip of the staged rows through shared storage."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return smoke.check_cluster(
        sandbox.read("staged_products"), sandbox.path("smoke_check")
    )


SMOKE_CHECK_SQL = """
SELECT 49999995000000 AS range_sum, count(*) AS row_count, count(DISTINCT code) AS distinct_codes,
       0::BIGINT AS changed_rows
FROM staged_products"""

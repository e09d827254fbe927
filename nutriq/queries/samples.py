"""Queries that size, draw and validate a training sample of the clean products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from nutriq.operators import cleaning, sampling
from nutriq.queries.sql_parts import CLEAN_CTE, FEATURE_COLUMNS, union_per_feature
from nutriq.runtime import materialize
from nutriq.sources.warehouse import Warehouse

# Machine sizes compared by `sample_budget`, and the row limit applied to all of them.
CORES = (1, 4, 16)
MEMORY_MB = (301, 512, 2048, 4096)
MAX_ROWS = 500_000

_SAMPLE_CTE = f"""{CLEAN_CTE}, marked AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || code), code) <= ceil(count(*) OVER () / 10) AS drawn
    FROM clean)"""


def _load_sampling_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int, int]:
    """Return the clean products, the target sample size (10%) and the total row count."""
    products = materialize(
        cleaning.clean(Warehouse(spark, data_dir).read("staged_products")).drop(
            "row_id"
        )
    )
    total_rows = products.count()
    return products, sampling.default_sample_size(total_rows), total_rows


def sample_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum training sample size and its limiting factor for each machine size."""
    totals = cleaning.clean(Warehouse(spark, data_dir).read("staged_products")).agg(
        count("*").alias("total_rows")
    )
    budgets = [
        sampling.ResourceBudget(cores, memory_mb, MAX_ROWS)
        for cores in CORES
        for memory_mb in MEMORY_MB
    ]
    return sampling.sample_sizes(totals, budgets)


SAMPLE_BUDGET_SQL = f"""
WITH {CLEAN_CTE},
limits AS (
    SELECT *, floor((memory_mb - 300) * 0.3::DOUBLE * 1048576 / 672)::BIGINT AS by_memory,
           least(total_rows, 50000 * cores, by_memory, 500000) AS target_rows
    FROM (SELECT unnest([1, 4, 16]) AS cores), (SELECT unnest([301, 512, 2048, 4096]) AS memory_mb),
         (SELECT count(*) AS total_rows FROM clean))
SELECT cores, memory_mb, total_rows, target_rows,
       CASE target_rows WHEN total_rows THEN 'all' WHEN 50000 * cores THEN 'cpu' WHEN by_memory THEN 'memory'
                        ELSE 'max_rows' END AS limited_by,
       if(total_rows = 0, 1, least(1, 1.1::DOUBLE * target_rows / total_rows)) AS draw_fraction
FROM limits"""


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 10% of the clean products, rounded up."""
    products, target_rows, total_rows = _load_sampling_inputs(spark, data_dir)
    return products.filter(sampling.in_exact_sample(products, target_rows, total_rows))


SAMPLE_EXACT_SQL = (
    f"WITH {_SAMPLE_CTE} SELECT code, {FEATURE_COLUMNS} FROM marked WHERE drawn"
)


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Bernoulli sample of about 10% of the clean products, capped at that target size."""
    return sampling.bernoulli_sample(*_load_sampling_inputs(spark, data_dir))


def sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and standard deviation between the exact sample and all clean products."""
    products, target_rows, total_rows = _load_sampling_inputs(spark, data_dir)
    return sampling.compare_sample_stats(
        products, sampling.in_exact_sample(products, target_rows, total_rows)
    )


SAMPLE_BIAS_SQL = f"WITH {_SAMPLE_CTE}" + union_per_feature("""
SELECT '{0}' AS feature, count(*) AS clean_count, avg({0}) AS clean_mean, stddev_samp({0}) AS clean_std,
       count(*) FILTER (drawn) AS sample_count, avg({0}) FILTER (drawn) AS sample_mean,
       stddev_samp({0}) FILTER (drawn) AS sample_std
FROM marked WHERE isfinite({0})""")

"""Profile product rows: per-feature statistics and hot code detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from nutriq.functions.rules import finite_or_null
from nutriq.runtime import limit_partitions
from nutriq.schema import FEATURES

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Rounding error can give a constant column a standard deviation of 1e-16, which would inflate any value divided by it.
STANDARD_DEVIATION = "if(min({0}) < max({0}), stddev_samp({0}), 0D)"


def aggregate_per_feature(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Compute aggregates in a single pass, returning one row per feature even for empty input.

    Each keyword maps an output column to a SQL aggregate in which `{0}` is a placeholder for the feature.
    """
    structs = (
        f"struct('{feature}' AS feature, "
        + ", ".join(
            f"{aggregate.format(feature)} AS {name}"
            for name, aggregate in aggregates.items()
        )
        + ")"
        for feature in FEATURES
    )
    return rows.selectExpr(f"array({', '.join(structs)}) AS features").selectExpr(
        "inline(features)"
    )


def profile_values(rows: DataFrame) -> DataFrame:
    """Return each feature's null, non-finite, negative and zero counts, and the range and mean of its finite values."""
    raw_cols = [expr(f"{feature} AS raw_{feature}") for feature in FEATURES]
    return aggregate_per_feature(
        rows.select(*raw_cols, *map(finite_or_null, FEATURES)),
        null_count="count_if(raw_{0} IS NULL)",
        nan_count="count_if(isnan(raw_{0}))",
        infinite_count="count_if(abs(raw_{0}) = double('Infinity'))",
        finite_count="count({0})",
        negative_count="count_if({0} < 0)",
        zero_count="count_if({0} = 0)",
        min_value="min({0})",
        max_value="max({0})",
        mean_value="avg({0})",
    )


def approx_quantiles(
    rows: DataFrame, percentiles: tuple[int, ...] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each feature's finite values, with a relative rank error of at most `1 / accuracy`."""
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    estimates_df = aggregate_per_feature(
        limit_partitions(rows.select(*map(finite_or_null, FEATURES))),
        estimate=f"percentile_approx({{0}}, array({fractions}), {accuracy})",
        value_count="count({0})",
    )
    labelled_df = estimates_df.filter("value_count > 0").withColumn(
        "pct", lit(list(percentiles))
    )
    return labelled_df.selectExpr(
        "feature", "inline(arrays_zip(pct, estimate))", "value_count"
    )


def find_hot_codes(rows: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the codes that make up at least `min_share` of the rows with a non-null code, and their row counts.

    A fixed-size sketch finds at most about `1 / min_share` candidates, and a second pass counts them.
    Neither pass shuffles the long tail of rare codes.
    """
    codes = rows.filter("code IS NOT NULL").select("code")
    candidates = limit_partitions(codes).freqItems(["code"], min_share).first()[0]
    counts = codes.groupBy(
        when(col("code").isin(candidates), col("code")).alias("code")
    ).count()
    summary = counts.selectExpr(
        "collect_list(struct(code, count AS estimated_rows)) AS codes",
        "sum(count) AS total",
    )
    exploded_df = summary.selectExpr("inline(codes)", "total")
    return exploded_df.filter(
        f"code IS NOT NULL AND estimated_rows >= {min_share} * total"
    ).drop("total")

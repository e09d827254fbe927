"""Feature scaling, which keeps energy from dominating distance calculations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from nutriq.functions.geometry import safe_divide, literal
from nutriq.model import Scaler
from nutriq.operators.profiling import STANDARD_DEVIATION, aggregate_per_feature
from nutriq.schema import FEATURES


def statistics(df: DataFrame) -> DataFrame:
    """Compute each feature's count, mean and sample standard deviation (0 if undefined). Supports streaming input."""
    return aggregate_per_feature(
        df, row_count="count({0})", mean_value="avg({0})", std_value=STANDARD_DEVIATION
    )


def fit(points: DataFrame) -> Scaler:
    """Fit a scaler that scales each feature of `points` to unit standard deviation."""
    stats_by_feature = {row.feature: row for row in statistics(points).collect()}
    stats = [stats_by_feature[feature] for feature in FEATURES]
    return Scaler(
        tuple(row.std_value for row in stats),
        tuple(row.mean_value for row in stats),
        stats[0].row_count,
    )


def scaled_feature_exprs(scaler: Scaler) -> list[str]:
    """Return a SQL expression for each scaled feature."""
    return [
        safe_divide(feature, literal(divisor))
        for feature, divisor in zip(FEATURES, scaler.divisors, strict=True)
    ]


def scale(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the features with their scaled values. There is no mean centring, so zeros and signs are preserved."""
    return df.withColumns(dict(zip(FEATURES, map(expr, scaled_feature_exprs(scaler)))))


def with_vector(df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Replace the feature columns with a single `vector` array column, scaled if a scaler is given."""
    feature_exprs = scaled_feature_exprs(scaler) if scaler else FEATURES
    return df.withColumn("vector", expr(f"array({', '.join(feature_exprs)})")).drop(
        *FEATURES
    )


def compute_scaler_drift(points: DataFrame, scaler: Scaler) -> DataFrame:
    """Return each feature's saved divisor, its current standard deviation, and the ratio of current to saved."""
    entries = ", ".join(
        f"'{feature}', {literal(divisor)}"
        for feature, divisor in zip(FEATURES, scaler.divisors)
    )
    comparison = statistics(points).selectExpr(
        "feature", f"map({entries})[feature] saved_std", "std_value current_std"
    )
    return comparison.withColumn("std_ratio", try_divide("current_std", "saved_std"))

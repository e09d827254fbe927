"""Scoring product rows with a single model.

The model is inlined into the query as literals. Scoring is therefore a plain projection with no join, shuffle or
Python UDF, and works on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, row_number, sqrt, stddev, when

from nutriq.functions.geometry import (
    feature_fields,
    literal,
    scale_features,
    squared_distance,
)
from nutriq.functions.rules import all_finite
from nutriq.model import Model
from nutriq.operators import nearest
from nutriq.schema import FEATURE_FIELDS


def _with_nearest_centre(
    df: DataFrame, feature_cols: list[str], model: Model
) -> DataFrame:
    if len(model.centres) <= nearest.MAX_WRITTEN_OUT:
        distance_exprs = [
            squared_distance(feature_cols, map(literal, centre))
            for centre in model.centres
        ]
        return nearest.assign_nearest(
            df, distance_exprs, f"array({', '.join(map(str, model.cluster_ids))})"
        )
    structs = (
        f"({cluster_id}, {', '.join(map(literal, centre))})"
        for cluster_id, centre in zip(model.cluster_ids, model.centres)
    )
    centres_sql = f"CAST(array({', '.join(structs)}) AS array<struct<cluster_id int, {FEATURE_FIELDS}>>)"
    return nearest.assign_nearest_from_array(
        df,
        centres_sql,
        len(model.centres),
        lambda c: squared_distance(feature_cols, feature_fields(c)),
    )


def assign(df: DataFrame, model: Model) -> DataFrame:
    """Add the nearest centre's `cluster_id` (the lowest on ties) and the `distance` to it in scaled units.

    Feature columns are resolved by name. Both new columns are null unless all of a row's features are finite.
    """
    scaled_cols = scale_features(map(literal, model.scaler.divisors))
    assigned = _with_nearest_centre(
        df.withColumns(scaled_cols), list(scaled_cols), model
    )
    is_finite = all_finite()
    output_cols = {
        "cluster_id": when(is_finite, col("nearest_id")),
        "distance": when(is_finite, sqrt("nearest_gap")),
    }
    return assigned.withColumns(output_cols).drop(
        *scaled_cols, "nearest_id", "nearest_gap"
    )


def find_exemplars(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` points nearest each centre. Spark applies the limit within each task before the shuffle."""
    rank = (
        row_number()
        .over(Window.partitionBy("cluster_id").orderBy("distance", "code"))
        .alias("place")
    )
    return scored.select("cluster_id", rank, "code", "distance").filter(
        col("place") <= top_n
    )


def find_outliers(scored: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the points whose `distance` is more than `num_stddevs` standard deviations above their cluster's mean."""
    # The threshold is null for a cluster whose distances are all equal.
    threshold = when(
        F.min("distance") < F.max("distance"),
        avg("distance") + num_stddevs * stddev("distance"),
    )
    # One row per cluster, so it is safe to broadcast.
    thresholds = scored.groupBy("cluster_id").agg(threshold.alias("threshold"))
    outliers = scored.join(broadcast(thresholds), "cluster_id").filter(
        "distance > threshold"
    )
    return outliers.select("code", "cluster_id", "distance", "threshold")

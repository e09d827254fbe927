"""Bulk operations on saved models.

Every training run adds a model, so models are kept in DataFrames. Each model's few centres are collected into a
single row, which is joined to the rows that need that model.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    max_by,
    size,
    sort_array,
    struct,
)

from nutriq.functions.geometry import feature_fields, scale_features, squared_distance
from nutriq.model import Model, Scaler
from nutriq.operators import nearest
from nutriq.operators.ordering import number_rows
from nutriq.operators.predictions import join_by_code
from nutriq.operators.run_log import with_model_path
from nutriq.operators.skew import skew_join
from nutriq.runtime import materialize
from nutriq.schema import FEATURES


def get_run_models(
    runs: DataFrame, centres: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Return the `centres` and `divisors` of every run whose `model_path` and `scaler_path` both still exist."""
    centre_array = sort_array(collect_list(struct("cluster_id", *FEATURES))).alias(
        "centres"
    )
    paths = runs.select("run_id", "model_path", "scaler_path")
    with_centres = skew_join(
        paths,
        centres.groupBy("model_path").agg(centre_array),
        "model_path",
        spread_by="run_id",
    )
    divisors = scalers.select("scaler_path", struct(*FEATURES).alias("divisors"))
    models = skew_join(
        with_centres, divisors, "scaler_path", spread_by="run_id", profile=paths
    )
    return materialize(models.select("run_id", "centres", "divisors"))


def _assign_with_run_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add `nearest_id` to feature rows already joined to the `centres` and `divisors` of one of `models`."""
    scaled = scale_features(feature_fields("divisors"))
    max_k = nearest.max_array_length(models, "centres")
    return nearest.assign_nearest_from_array(
        df.withColumns(scaled),
        "centres",
        max_k,
        lambda c: squared_distance(scaled, feature_fields(c)),
    )


def get_latest_model_per_k(models: DataFrame) -> dict[int, Model]:
    """Return the model with the highest run id for each k, keyed by run id."""
    latest = max_by(struct("run_id", "centres", "divisors"), "run_id").alias("model")
    return {
        run_id: Model.of(
            Scaler(tuple(divisors)),
            [row[1:] for row in centres],
            [row.cluster_id for row in centres],
        )
        for run_id, centres, divisors in models.groupBy(size("centres"))
        .agg(latest)
        .select("model.*")
        .collect()
    }


def count_rescoring_changes(
    predictions: DataFrame, points: DataFrame, models: DataFrame
) -> DataFrame:
    """Rescore each run's predictions with its own model, and count how many were rescored and how many changed."""
    with_features = join_by_code(predictions, points.select("code", *FEATURES))
    with_model = skew_join(
        with_features, models, "run_id", spread_by="code", profile=predictions
    )
    changed_count = count_if(col("nearest_id") != col("cluster_id")).alias(
        "changed_count"
    )
    return (
        _assign_with_run_model(with_model, models)
        .groupBy("run_id")
        .agg(count("*").alias("rescored_count"), changed_count)
    )


def match_to_previous_model(models: DataFrame) -> DataFrame:
    """Return every centre in unscaled units, with the cluster that the previous run's model assigns it to."""
    numbered = number_rows(models, ["run_id"], "position")
    current = numbered.withColumnsRenamed(
        {"centres": "own_centres", "divisors": "own_divisors"}
    )
    previous = numbered.selectExpr(
        "position + 1 AS position", "run_id AS previous_run_id", "centres", "divisors"
    )
    exploded = current.join(previous, "position", "left").withColumn(
        "own", explode("own_centres")
    )
    unscaled = exploded.selectExpr(
        "*", "own.cluster_id", *[f"own.{f} * own_divisors.{f} AS {f}" for f in FEATURES]
    )
    matched = _assign_with_run_model(unscaled, models)
    return matched.selectExpr(
        "run_id",
        "cluster_id",
        *FEATURES,
        "previous_run_id",
        "nearest_id AS previous_cluster_id",
    )


def audit_artifacts(
    runs: DataFrame, centres: DataFrame, scalers: DataFrame
) -> DataFrame:
    """Find models and scalers referenced by successful runs but not stored (`missing`), or vice versa (`orphan`)."""
    referenced = with_model_path(runs.filter("status = 'SUCCESS'")).selectExpr(
        "stack(2, 'model', model_path, 'scaler', scaler_path) AS (artifact_kind, artifact_path)",
        "false AS stored",
    )
    all_paths = (
        referenced.filter("artifact_path IS NOT NULL")
        .union(centres.selectExpr("'model'", "model_path", "true"))
        .union(scalers.selectExpr("'scaler'", "scaler_path", "true"))
    )
    artifacts = all_paths.groupBy("artifact_kind", "artifact_path").agg(
        expr(
            "CASE WHEN every(stored) THEN 'orphan' WHEN NOT any(stored) THEN 'missing' END AS finding"
        ),
        expr("count_if(NOT stored) AS run_count"),
    )
    return artifacts.filter("finding IS NOT NULL")

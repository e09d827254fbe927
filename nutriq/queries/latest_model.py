"""Queries that apply the latest model to current products. Each returns an empty DataFrame if no model exists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from nutriq.operators import features, scaling, scoring
from nutriq.plans import predict
from nutriq.plans.refresh import refresh
from nutriq.queries.feature_table import UPSERT_FEATURES_SQL
from nutriq.queries.guards import empty_on_missing_input
from nutriq.queries.sql_parts import (
    ALL_FINITE,
    FEATURE_COLUMNS,
    LATEST_MODEL_CTE,
    POINTS_CTE,
    format_per_feature,
    union_per_feature,
    scored_sql,
)
from nutriq.runtime import materialize
from nutriq.schema import FEATURE_FIELDS
from nutriq.sources import models
from nutriq.sources.warehouse import Warehouse

EXEMPLARS_PER_CLUSTER = 5

_SCORED_CTE = f"{POINTS_CTE}, {LATEST_MODEL_CTE}, {scored_sql('points', 'code')}"


def _id_literal(value: int, name: str) -> Column:
    return lit(value).cast("bigint").alias(name)


def _score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    scored = scoring.assign(
        features.points(warehouse.read("product_features")),
        predict.load_trained_model(warehouse).model,
    )
    return scored.select("code", "cluster_id", "distance")


@empty_on_missing_input(
    f"code string, cluster_id int, {FEATURE_FIELDS}, train_run_id bigint, run_id bigint"
)
def predict_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the exported rows with the training and scoring run IDs."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    result = predict.predict(sandbox, sandbox.path("export"))
    return result.rows.select(
        "*",
        _id_literal(result.train_run_id, "train_run_id"),
        _id_literal(result.run_id, "run_id"),
    )


PREDICT_LATEST_MODEL_SQL = f"""
WITH {_SCORED_CTE}
SELECT code, cluster_id, {FEATURE_COLUMNS}, train_run_id, (SELECT max(run_id) + 1 FROM model_runs) AS run_id FROM scored"""


@empty_on_missing_input("code string, cluster_id int, train_run_id bigint")
def score_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the products that no successful run has scored, and save the predictions."""
    result = predict.score_new(Warehouse(spark, data_dir).sandbox())
    return result.rows.select("*", _id_literal(result.train_run_id, "train_run_id"))


SCORE_NEW_PRODUCTS_SQL = f"""
WITH {_SCORED_CTE}
SELECT code, cluster_id, train_run_id FROM scored
WHERE code NOT IN (SELECT code FROM stored_predictions JOIN model_runs USING (run_id) WHERE status = 'SUCCESS')"""


@empty_on_missing_input(
    "code string, change_kind string, previous_cluster_id int, cluster_id int, train_run_id bigint, run_id bigint"
)
def refresh_changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the feature table and score only the products whose feature vectors changed."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    result = refresh(sandbox, sandbox.read("staged_products"))
    return result.rows.select(
        "*",
        _id_literal(result.train_run_id, "train_run_id"),
        _id_literal(result.run_id, "run_id"),
    )


REFRESH_CHANGED_PRODUCTS_SQL = f"""
WITH merged AS ({UPSERT_FEATURES_SQL}), {POINTS_CTE}, {LATEST_MODEL_CTE},
editions AS (
    SELECT 'before:' || code AS id, code, {FEATURE_COLUMNS} FROM points
    UNION ALL SELECT 'after:' || code, code, {FEATURE_COLUMNS} FROM merged WHERE {ALL_FINITE}
    QUALIFY product_id = min(product_id) OVER (PARTITION BY code)), {scored_sql("editions", "id")}
SELECT code, CASE WHEN b.id IS NULL THEN 'new' WHEN a.id IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
       b.cluster_id AS previous_cluster_id, a.cluster_id, (SELECT run_id FROM latest) AS train_run_id,
       (SELECT max(run_id) + 1 FROM model_runs) AS run_id
FROM (FROM scored WHERE id LIKE 'before%') b FULL JOIN (FROM scored WHERE id LIKE 'after%') a USING (code)
WHERE {format_per_feature("a.{0} IS DISTINCT FROM b.{0}", " OR ")}"""


@empty_on_missing_input("cluster_id int, place int, code string, distance double")
def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products closest to the centre of each cluster."""
    return scoring.find_exemplars(
        _score_products(spark, data_dir), EXEMPLARS_PER_CLUSTER
    )


CLUSTER_EXEMPLARS_SQL = f"""
WITH {_SCORED_CTE}
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, code))::INT AS place, code, distance
FROM scored QUALIFY place <= 5"""


@empty_on_missing_input(
    "code string, cluster_id int, distance double, threshold double"
)
def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose distance to their centre is more than three standard deviations above the cluster mean."""
    return scoring.find_outliers(materialize(_score_products(spark, data_dir)))


CLUSTER_OUTLIERS_SQL = f"""
WITH {_SCORED_CTE}
SELECT code, cluster_id, distance, avg(distance) OVER own + 3 * stddev_samp(distance) OVER own AS threshold
FROM scored WINDOW own AS (PARTITION BY cluster_id)
QUALIFY distance > threshold AND distance > min(distance) OVER own"""


@empty_on_missing_input(
    "feature string, saved_std double, current_std double, std_ratio double"
)
def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's current standard deviation with the value in the latest model's scaler."""
    warehouse = Warehouse(spark, data_dir)
    scaler = models.load_scaler(
        warehouse, predict.resolve_training_run(warehouse).scaler_path
    )
    return scaling.compute_scaler_drift(
        features.points(warehouse.read("product_features")), scaler
    )


SCALER_DRIFT_SQL = f"WITH {POINTS_CTE}, {LATEST_MODEL_CTE}" + union_per_feature("""
SELECT '{0}' AS feature, {0} AS saved_std, current_std, current_std / nullif({0}, 0) AS std_ratio
FROM latest JOIN model_scalers USING (scaler_path),
     (SELECT coalesce(stddev_samp({0}), 0) AS current_std FROM points)""")

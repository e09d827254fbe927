"""Queries that evaluate saved clusterings and models against current data and against each other."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import (
    features,
    kmeans,
    predictions,
    run_log,
    saved_models,
    silhouette,
    training,
)
from nutriq.queries.fitting import EMBEDDING_WIDTH
from nutriq.queries.sql_parts import (
    FEATURE_COLUMNS,
    POINTS_CTE,
    RUNS_CTE,
    SCALED_CTE,
    USABLE_MODELS_CTE,
    format_per_feature,
    squared_distance_sql,
    silhouettes_sql,
)
from nutriq.runtime import materialize, create_local_df
from nutriq.sources.warehouse import Warehouse

# Slightly below 0 so that rounding error does not flag a product as misplaced.
MISPLACED_THRESHOLD = -0.001

_RUN_SCORES_CTE = f"{SCALED_CTE}, " + silhouettes_sql(f"""
    SELECT run_id AS grouping_id, code AS point, cluster_id, [{FEATURE_COLUMNS}] AS vector
    FROM stored_predictions JOIN scaled USING (code)""")


def _run_scores(spark: SparkSession, data_dir: str, with_codes: bool) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    points = features.points(warehouse.read("product_features"))
    return predictions.silhouettes(
        warehouse.read("stored_predictions"), points, with_codes
    )


def _load_run_models(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    return saved_models.get_run_models(
        runs, warehouse.read("model_centres"), warehouse.read("model_scalers")
    )


def run_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each run's saved clusters using current features."""
    scores = _run_scores(spark, data_dir, with_codes=False)
    return silhouette.aggregate_overall(
        silhouette.aggregate_by_cluster(scores, "run_id"), "run_id"
    )


RUN_SILHOUETTES_SQL = f"""
WITH {_RUN_SCORES_CTE}
SELECT grouping_id AS run_id, count(*) AS point_count, count(DISTINCT cluster_id)::INT AS cluster_count,
       avg(silhouette) AS silhouette
FROM scores GROUP BY ALL"""


def misplaced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products in each run that fit another cluster better than their assigned one."""
    misplaced = _run_scores(spark, data_dir, with_codes=True).filter(
        f"silhouette < {MISPLACED_THRESHOLD}"
    )
    return misplaced.withColumnRenamed("nearest_other", "better_cluster_id")


MISPLACED_PRODUCTS_SQL = f"""
WITH {_RUN_SCORES_CTE}
SELECT grouping_id AS run_id, point AS code, cluster_id, silhouette, nearest_other AS better_cluster_id
FROM scores WHERE silhouette < -0.001"""


def wide_vector_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label and overall mean silhouette scores for the embeddings, treating labels as clusters."""
    labelled = Warehouse(spark, data_dir).read("embeddings").filter("label IS NOT NULL")
    vectors = kmeans.filter_valid_vectors(
        labelled, "embedding", EMBEDDING_WIDTH
    ).withColumnRenamed("label", "cluster_id")
    label_scores = materialize(
        silhouette.aggregate_by_cluster(silhouette.score_vectors(vectors))
    )
    overall_score = (
        silhouette.aggregate_overall(label_scores).select("silhouette").scalar()
    )
    return label_scores.withColumnRenamed("cluster_id", "label").withColumn(
        "overall_silhouette", overall_score
    )


_LABELLED_SQL = """
    SELECT 0 AS grouping_id, vec_id AS point, label AS cluster_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"""
WIDE_VECTOR_SILHOUETTE_SQL = f"""
WITH {silhouettes_sql(_LABELLED_SQL)}
SELECT cluster_id AS label, count(*) AS point_count, avg(silhouette) AS silhouette,
       (SELECT avg(silhouette) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster_id"""


def best_saved_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest saved model for each k on current products and flag the best one."""
    warehouse = Warehouse(spark, data_dir)
    models = saved_models.get_latest_model_per_k(
        _load_run_models(
            warehouse, run_log.get_successful_trainings(warehouse.read("model_runs"))
        )
    )
    evaluated = training.evaluate_models(
        features.points(warehouse.read("product_features")), list(models.values())
    )
    candidates = {len(candidate.model.centres): candidate for candidate in evaluated}
    best_k = training.select_best_k(candidates)
    rows = [
        (
            k,
            run_id,
            sum(candidate.quality.squared_errors),
            candidate.quality.silhouette,
            k == best_k,
        )
        for run_id, (k, candidate) in zip(models, candidates.items())
        if any(candidate.quality.sizes)
    ]
    return create_local_df(
        spark,
        rows,
        "k int, run_id bigint, squared_error double, silhouette double, chosen boolean",
    )


_REASSIGNED_SQL = (
    "SELECT k AS grouping_id, code AS point, cluster_id, vector FROM assigned"
)
BEST_SAVED_K_SQL = f"""
WITH {POINTS_CTE}, {USABLE_MODELS_CTE},
sized AS (SELECT u.*, count(*)::INT AS k FROM usable u JOIN model_centres USING (model_path) GROUP BY ALL),
newest AS (SELECT * FROM sized QUALIFY run_id = max(run_id) OVER (PARTITION BY k)),
assigned AS (
    SELECT k, run_id, code, cluster_id, {squared_distance_sql("p", "s", "c")} AS error,
           [{format_per_feature("if(s.{0} = 0, 0, p.{0} / s.{0})")}] AS vector
    FROM points p, newest JOIN model_centres c USING (model_path) JOIN model_scalers s USING (scaler_path)
    QUALIFY row_number() OVER (PARTITION BY k, code ORDER BY error, cluster_id) = 1),
{silhouettes_sql(_REASSIGNED_SQL)},
errors AS (SELECT k, run_id, sum(error) AS squared_error FROM assigned GROUP BY ALL),
means AS (SELECT grouping_id AS k, avg(silhouette) AS silhouette FROM scores GROUP BY ALL)
SELECT *, silhouette IS NOT NULL AND row_number() OVER (ORDER BY round(silhouette, 12) DESC NULLS LAST, k) = 1 AS chosen
FROM errors JOIN means USING (k)"""


def stale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's saved predictions that change when its model rescores the current features."""
    warehouse = Warehouse(spark, data_dir)
    models = _load_run_models(
        warehouse, run_log.with_model_path(warehouse.read("model_runs"))
    )
    points = features.points(warehouse.read("product_features"))
    return saved_models.count_rescoring_changes(
        warehouse.read("stored_predictions"), points, models
    )


STALE_PREDICTIONS_SQL = f"""
WITH {POINTS_CTE}, {RUNS_CTE},
rescored AS (
    SELECT run_id, code, saved.cluster_id, first(c.cluster_id ORDER BY {squared_distance_sql("p", "s", "c")}, c.cluster_id) fresh
    FROM stored_predictions saved JOIN points p USING (code) JOIN runs USING (run_id)
         JOIN model_centres c USING (model_path) JOIN model_scalers s USING (scaler_path)
    GROUP BY run_id, code, saved.cluster_id)
SELECT run_id, count(*) AS rescored_count, count(*) FILTER (fresh <> cluster_id) AS changed_count
FROM rescored GROUP BY run_id"""


def match_model_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscale each saved centre to nutrition units and match it to the previous model's nearest cluster."""
    warehouse = Warehouse(spark, data_dir)
    return saved_models.match_to_previous_model(
        _load_run_models(
            warehouse, run_log.get_successful_trainings(warehouse.read("model_runs"))
        )
    )


MATCH_MODEL_CENTRES_SQL = f"""
WITH {USABLE_MODELS_CTE},
unscaled AS (
    SELECT run_id, cluster_id, {format_per_feature("c.{0} * s.{0} AS {0}")},
           (SELECT max(run_id) FROM usable e WHERE e.run_id < u.run_id) AS previous_run_id
    FROM usable u JOIN model_centres c USING (model_path) JOIN model_scalers s USING (scaler_path))
SELECT p.*, c.cluster_id AS previous_cluster_id
FROM unscaled p LEFT JOIN usable u ON u.run_id = previous_run_id
     LEFT JOIN model_centres c USING (model_path) LEFT JOIN model_scalers s USING (scaler_path)
QUALIFY row_number() OVER (PARTITION BY p.run_id, p.cluster_id
                           ORDER BY {squared_distance_sql("p", "s", "c")}, c.cluster_id) = 1"""

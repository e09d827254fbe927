"""Queries on `stored_predictions`, the cluster assignments from past runs."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import features, predictions
from nutriq.plans import predictions as jobs
from nutriq.queries.sql_parts import (
    FEATURE_COLUMNS,
    POINTS_CTE,
    TRAINING_RUNS_CTE,
    format_per_feature,
)
from nutriq.sources.warehouse import Warehouse

_SIZES_CTE = """sizes AS (
    SELECT run_id, cluster_id, count(*) AS product_count, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM stored_predictions GROUP BY run_id, cluster_id)"""


def export_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export saved predictions joined to current product features and return the exported rows."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return jobs.export(
        sandbox.read("stored_predictions"),
        sandbox.read("product_features"),
        sandbox.path("export"),
    )


EXPORT_RUN_PREDICTIONS_SQL = f"""
SELECT run_id, product_id, code, cluster_id, {FEATURE_COLUMNS} FROM stored_predictions JOIN product_features USING (code)"""


def missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned predictions, which exports drop because the product is no longer in the feature table."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.find_orphaned_predictions(
        warehouse.read("stored_predictions"), warehouse.read("product_features")
    )


MISSING_FEATURES_SQL = "SELECT run_id, code, cluster_id FROM stored_predictions ANTI JOIN product_features USING (code)"


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of products in each cluster of each run."""
    return predictions.sizes(Warehouse(spark, data_dir).read("stored_predictions"))


CLUSTER_SIZES_SQL = f"WITH {_SIZES_CTE} SELECT * FROM sizes"


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean nutrition values per 100 g for each cluster of each run."""
    warehouse = Warehouse(spark, data_dir)
    points = features.points(warehouse.read("product_features"))
    return predictions.profile_clusters(warehouse.read("stored_predictions"), points)


CLUSTER_PROFILES_SQL = f"""
WITH {POINTS_CTE}
SELECT run_id, cluster_id, count(*) AS product_count, {format_per_feature("avg({0}) AS {0}")}
FROM stored_predictions JOIN points USING (code) GROUP BY run_id, cluster_id"""


def latest_product_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lookup table mapping each product to its cluster in the latest successful run that scored it."""
    return jobs.refresh_lookup(Warehouse(spark, data_dir).sandbox())


LATEST_PRODUCT_CLUSTER_SQL = """
SELECT code, run_id, cluster_id, finished_at, count(*) OVER (PARTITION BY code) AS run_count
FROM stored_predictions JOIN model_runs USING (run_id) WHERE status = 'SUCCESS'
QUALIFY run_id = max(run_id) OVER (PARTITION BY code)"""


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster-to-cluster transitions between consecutive predictions for the same product."""
    return predictions.count_cluster_transitions(
        Warehouse(spark, data_dir).read("stored_predictions")
    )


CLUSTER_TRANSITIONS_SQL = """
WITH moves AS (
    SELECT run_id AS from_run_id, cluster_id AS from_cluster_id,
           lead(run_id) OVER own AS to_run_id, lead(cluster_id) OVER own AS to_cluster_id
    FROM stored_predictions WINDOW own AS (PARTITION BY code ORDER BY run_id))
SELECT *, count(*) AS product_count FROM moves WHERE to_run_id IS NOT NULL GROUP BY ALL"""


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the largest using the Rand and adjusted Rand indices, which ignore cluster numbering."""
    stored_predictions = Warehouse(spark, data_dir).read("stored_predictions")
    return predictions.compute_rand_indices(
        stored_predictions, predictions.get_largest_run_id(stored_predictions)
    )


RUN_AGREEMENT_SQL = """
WITH largest AS (SELECT run_id FROM stored_predictions GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
partners AS (
    SELECT p.run_id, b.run_id AS baseline_run_id,
           count(*) OVER (PARTITION BY p.run_id, p.cluster_id) - 1 AS in_run,
           count(*) OVER (PARTITION BY p.run_id, b.cluster_id) - 1 AS in_baseline,
           count(*) OVER (PARTITION BY p.run_id, p.cluster_id, b.cluster_id) - 1 AS in_both
    FROM stored_predictions p JOIN stored_predictions b ON p.code = b.code AND p.run_id <> b.run_id
    WHERE b.run_id = (FROM largest)),
pairs AS (
    SELECT run_id, baseline_run_id, count(*) AS shared_count, count(*) * (count(*) - 1) / 2 AS t,
           sum(in_run) / 2 AS a, sum(in_baseline) / 2 AS b, sum(in_both) / 2 AS c
    FROM partners GROUP BY run_id, baseline_run_id HAVING count(*) > 1)
SELECT run_id, baseline_run_id, shared_count, (t + 2 * c - a - b) / t AS rand_index,
       coalesce((c - a * b / t) / nullif((a + b) / 2 - a * b / t, 0), 1) AS adjusted_rand
FROM pairs"""


def cluster_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance (0 to 1) between cluster shares in each scoring run and its training run."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.compute_cluster_drift(
        warehouse.read("stored_predictions"), warehouse.read("model_runs")
    )


CLUSTER_SHARE_DRIFT_SQL = f"""
WITH {TRAINING_RUNS_CTE}, {_SIZES_CTE},
linked AS (
    SELECT r.run_id, max(t.run_id) AS train_run_id FROM runs r JOIN trainings t USING (model_path)
    WHERE r.command = 'predict' AND r.status = 'SUCCESS' GROUP BY r.run_id),
gaps AS (
    SELECT l.run_id, train_run_id, cluster_id, abs(sum(if(s.run_id = l.run_id, share, -share))) AS gap
    FROM (SELECT *, unnest([run_id, train_run_id]) AS side FROM linked) l JOIN sizes s ON s.run_id = side
    WHERE l.run_id IN (SELECT run_id FROM sizes) AND train_run_id IN (SELECT run_id FROM sizes) GROUP BY ALL)
SELECT run_id, train_run_id, sum(gap) / 2 AS drift FROM gaps GROUP BY ALL"""


def approx_scored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction counts and approximate distinct product counts, per month and overall."""
    warehouse = Warehouse(spark, data_dir)
    return predictions.monthly_coverage(
        warehouse.read("stored_predictions"), warehouse.read("model_runs")
    )

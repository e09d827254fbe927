"""Queries that replay an input table through a streaming job and return the job's final stored output."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.plans.predict import load_trained_model
from nutriq.queries.guards import empty_on_missing_input
from nutriq.queries.sql_parts import (
    ALL_FINITE,
    FEATURE_COLUMNS,
    VALID_ROW,
    LATEST_MODEL_CTE,
    LATEST_PRODUCTS_CTE,
    REQUESTS_CTE,
    VALID_CODE,
    REJECT_REASON,
    union_per_feature,
    scored_sql,
)
from nutriq.schema import FEATURE_FIELDS
from nutriq.sources.warehouse import Warehouse
from nutriq.streaming import models, products, runs


def stream_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row to arrive for each code."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return products.clean(sandbox.stream("staged_products"), sandbox.root).wait()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows and the rows rejected by each rule, per modification date."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return products.monitor_quality(
        sandbox.stream("staged_products"), sandbox.root
    ).wait()


STREAM_QUALITY_WINDOWS_SQL = f"""
SELECT modified_at::DATE AS edit_day, if({VALID_CODE}, coalesce({REJECT_REASON}, 'good'), 'bad_code') AS outcome,
       count(*) AS row_count
FROM staged_products WHERE modified_at IS NOT NULL GROUP BY ALL"""


def stream_upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest valid values, regardless of arrival order, and return the resulting table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return products.keep_newest(sandbox.stream("staged_products"), sandbox.root).wait()


STREAM_UPSERT_FEATURES_SQL = f"WITH {LATEST_PRODUCTS_CTE} SELECT code, row_id, modified_at, {FEATURE_COLUMNS} FROM newest"


@empty_on_missing_input("row_id bigint, code string, cluster_id int")
def stream_score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid incoming row to a cluster using the latest model."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return models.score(
        sandbox.stream("staged_products"),
        lambda: load_trained_model(sandbox).model,
        sandbox.root,
    ).wait()


STREAM_SCORE_PRODUCTS_SQL = f"""
WITH {LATEST_MODEL_CTE}, good AS (SELECT * FROM staged_products WHERE {VALID_ROW} AND {ALL_FINITE}), {scored_sql("good", "row_id")}
SELECT row_id, code, cluster_id FROM scored"""


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's running count, mean and standard deviation."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return models.track_statistics(
        sandbox.stream("staged_products"), sandbox.root
    ).wait()


STREAM_SCALER_STATS_SQL = f"""
WITH counted AS (SELECT * FROM staged_products WHERE {ALL_FINITE} AND least({FEATURE_COLUMNS}) >= 0)""" + union_per_feature(
    """
SELECT '{0}' AS feature, count(*) AS row_count, avg({0}) AS mean_value, coalesce(stddev_samp({0}), 0) AS std_value
FROM counted HAVING count(*) > 0"""
)


@empty_on_missing_input(f"cluster_id int, row_count bigint, {FEATURE_FIELDS}")
def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest model's centres and return them with the number of rows assigned to each."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    staged_df = sandbox.stream("staged_products")
    return models.adapt_centres(
        staged_df, lambda: load_trained_model(sandbox).model, sandbox.root
    ).wait()


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's status and duration, handling late, duplicate and out-of-order requests."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return runs.track_states(sandbox.stream("run_requests"), sandbox.root).wait()


STREAM_RUN_STATE_SQL = f"""
WITH {REQUESTS_CTE}
SELECT run_id, s.command, coalesce(f.status, 'RUNNING') AS status, s.sent_at AS started_at, f.sent_at AS finished_at,
       (epoch_us(f.sent_at) - epoch_us(s.sent_at)) / 1e6 AS duration_seconds
FROM starts s LEFT JOIN finishes f USING (run_id)"""


def stream_save_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save incoming prediction batches and return each run's saved batch and stored row count."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return runs.save_predictions(
        sandbox.stream("prediction_batches"), sandbox, sandbox.root
    ).wait()

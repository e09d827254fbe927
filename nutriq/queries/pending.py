"""Queries on `prediction_batches`, the predictions that are waiting to be stored."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import batches, constraints
from nutriq.plans import predictions as jobs
from nutriq.sources.warehouse import Warehouse

_VALIDATED_CTE = """inspected AS (
    SELECT *, CASE
        WHEN run_id IS NULL OR entries IS NULL
            OR len(list_filter(entries, lambda e: e.code IS NULL OR e.cluster_id IS NULL OR length(e.code) > 64)) > 0
            THEN 'malformed'
        WHEN len(entries) = 0 THEN 'empty'
        WHEN list_unique(list_transform(entries, lambda e: e.code)) < len(entries) THEN 'repeated_code'
        WHEN run_id NOT IN (SELECT run_id FROM model_runs) THEN 'unknown_run' END AS fault
    FROM prediction_batches)"""
_PENDING_CTE = """pending AS (
    SELECT batch_id, run_id, entry.code, entry.cluster_id
    FROM (SELECT batch_id, run_id, unnest(entries) AS entry FROM prediction_batches))"""


def save_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid batches, at most one per run, and return the status of every batch."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return jobs.save_batches(sandbox, sandbox.read("prediction_batches"), "pending")


SAVE_PREDICTION_BATCHES_SQL = f"""
WITH {_VALIDATED_CTE},
judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN run_id IN (SELECT run_id FROM stored_predictions)
            OR row_number() OVER (PARTITION BY run_id, fault ORDER BY received_at, batch_id) > 1 THEN 'already_saved'
        ELSE 'saved' END AS verdict
    FROM inspected)
SELECT batch_id, run_id, verdict, if(verdict = 'saved', len(entries), 0) AS saved_rows FROM judged"""


def replace_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each resubmitted run's predictions with its latest valid batch and return the updated table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return jobs.replace_runs(sandbox, sandbox.read("prediction_batches"))


REPLACE_RUN_PREDICTIONS_SQL = f"""
WITH {_VALIDATED_CTE}, {_PENDING_CTE},
winners AS (
    SELECT batch_id, run_id FROM inspected WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC, batch_id DESC) = 1)
SELECT run_id, code, cluster_id, batch_id FROM pending SEMI JOIN winners USING (batch_id)
UNION ALL SELECT run_id, code, cluster_id, NULL FROM stored_predictions ANTI JOIN winners USING (run_id)"""


def batch_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate codes within each batch. Any duplicate makes the batch invalid."""
    return batches.repeated_codes(Warehouse(spark, data_dir).read("prediction_batches"))


BATCH_DUPLICATE_CODES_SQL = f"""
WITH {_PENDING_CTE}
SELECT batch_id, code, run_id, count(*) AS copies, count(DISTINCT cluster_id)::INT AS cluster_count
FROM pending WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def prediction_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending entries that would violate each prediction table constraint if loaded without validation."""
    warehouse = Warehouse(spark, data_dir)
    pending = batches.entries(warehouse.read("prediction_batches"))
    return constraints.validate_pending_predictions(
        pending, warehouse.read("stored_predictions"), warehouse.read("model_runs")
    )


PREDICTION_CONSTRAINT_REPORT_SQL = f"""
WITH {_PENDING_CTE},
counts AS (
    SELECT count(*) AS checked_count, count(*) - count(run_id) AS null_run_id, count(*) - count(code) AS null_code,
           count(*) - count(p.cluster_id) AS null_cluster_id, count(*) FILTER (length(code) > 64) AS long_code,
           count(run_id) FILTER (run_id NOT IN (SELECT run_id FROM model_runs)) AS unknown_run,
           count(code) FILTER (run_id IS NOT NULL)
               - count(DISTINCT (run_id, code)) FILTER (run_id IS NOT NULL AND code IS NOT NULL) AS repeated_key,
           count(s.cluster_id) AS stored_key
    FROM pending p LEFT JOIN stored_predictions s USING (run_id, code))
SELECT check_name, violation_count, checked_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_count)) INTO NAME check_name VALUE violation_count)"""

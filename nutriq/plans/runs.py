"""Run log maintenance: applying requests, recovering from crashes and deleting expired runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from nutriq.operators import run_log, run_requests
from nutriq.runtime import materialize
from nutriq.schema import TABLES
from nutriq.sources.table import Table
from nutriq.sources.warehouse import Warehouse

RETENTION_DAYS = 180
ABANDONED_AFTER_SECONDS = 900


def ignored_requests(warehouse: Warehouse) -> Table:
    """Return the quarantine table for requests ignored by `apply_requests`."""
    return warehouse.table(
        "ignored_requests", TABLES["run_requests"] + ", reason string"
    )


def apply_requests(
    warehouse: Warehouse, requests_df: DataFrame, delivery: str
) -> DataFrame:
    """Merge start and finish requests into the run table, quarantine invalid ones, and return the table.

    The job is idempotent: both writes are labelled `delivery`, so a rerun writes nothing. Requests replayed in
    another delivery produce the same runs and are not quarantined twice.
    """
    table = warehouse.log_table("model_runs")
    quarantine = ignored_requests(warehouse)
    runs = table.read()
    aggregated_df = materialize(run_requests.fold(requests_df))
    ignored_df = run_requests.ignored(requests_df, runs, aggregated_df)
    quarantine.append(
        ignored_df.join(quarantine.read(), "request_id", "left_anti"), delivery
    )
    table.replace(run_requests.merge(runs, aggregated_df), delivery)
    return table.read()


def delete_expired(warehouse: Warehouse, retention_days: int = RETENTION_DAYS) -> None:
    """Delete failed runs and runs started more than `retention_days` before the latest, with their predictions.

    An interruption never leaves orphaned predictions, and a rerun completes the deletion.
    """
    flagged_runs = run_log.flag_old_runs(
        warehouse.read("model_runs"), retention_days * 24 * 3600
    )
    expired_runs = materialize(
        flagged_runs.filter("old OR status = 'FAILED'").select("run_id")
    )
    if not expired_runs.isEmpty():
        warehouse.run_store().delete(expired_runs)


def close_abandoned(
    warehouse: Warehouse, after_seconds: int = ABANDONED_AFTER_SECONDS
) -> DataFrame:
    """Mark abandoned runs as FAILED and delete their predictions.

    A run is abandoned if it is still RUNNING and started more than `after_seconds` before the latest run.
    Returns those runs with a `removed_predictions` count. Other runs' predictions are not rewritten.
    """
    store = warehouse.run_store()
    reason = f"abandoned: still running after more than {after_seconds} seconds"
    abandoned_runs = run_log.flag_old_runs(
        warehouse.read("model_runs"), after_seconds
    ).filter("old AND status = 'RUNNING'")
    runs_with_counts = abandoned_runs.join(store.prediction_counts(), "run_id", "left")
    column_updates = {
        "status": lit("FAILED"),
        "finished_at": col("now"),
        "error_message": lit(reason),
        "removed_predictions": coalesce("prediction_count", lit(0)),
    }
    closed_runs = materialize(
        runs_with_counts.withColumns(column_updates).drop(
            "now", "old", "prediction_count"
        )
    )
    if first_run := closed_runs.first():
        store.abandon(closed_runs.select("run_id"), first_run.finished_at, reason)
    return closed_runs

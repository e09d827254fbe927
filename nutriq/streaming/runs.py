"""Streaming jobs that track run requests and save incoming prediction batches."""

from functools import partial

from pyspark.sql import DataFrame

from nutriq.operators import run_requests
from nutriq.plans.predictions import batch_verdicts, save_batches
from nutriq.sources.warehouse import Warehouse
from nutriq.streaming.sinks import StreamJob, for_each_batch, upsert_into_table


def track_states(
    requests_df: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Upsert each started run's status and duration. An out-of-order finish is held in state until its start arrives."""
    return upsert_into_table(
        run_requests.live_states(requests_df), ["run_id"], folder, "run_states", every
    )


def save_predictions(
    predictions_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Save each run's first valid batch to the warehouse. The job result has the stored row count per saved batch."""
    table = warehouse.log_table("stored_predictions")

    def get_saved_batch_counts() -> DataFrame:
        saved_batches_df = (
            batch_verdicts(warehouse)
            .filter("verdict = 'saved'")
            .select("run_id", "batch_id")
        )
        return saved_batches_df.join(
            table.saved_runs().withColumnRenamed("prediction_count", "saved_rows"),
            "run_id",
        )

    query = for_each_batch(
        predictions_df,
        partial(save_batches, warehouse),
        folder,
        "save_predictions",
        every,
    )
    return StreamJob([query], get_saved_batch_counts)

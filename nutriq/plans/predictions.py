"""Jobs that append to, update or export the prediction table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nutriq.errors import NotFoundError
from nutriq.operators import batches, predictions
from nutriq.runtime import run_concurrently, materialize
from nutriq.schema import TABLES
from nutriq.sources import files
from nutriq.sources.table import Table, validate_label
from nutriq.sources.warehouse import Warehouse

_VERDICT_SCHEMA = "batch_id bigint, run_id bigint, verdict string, saved_rows bigint"


def refused_batches(warehouse: Warehouse) -> Table:
    """Return the quarantine table for batches rejected by `save_batches`."""
    return warehouse.table(
        "refused_batches", TABLES["prediction_batches"] + ", verdict string"
    )


def batch_verdicts(warehouse: Warehouse, delivery: str = "") -> DataFrame:
    """Read the validation results of `save_batches` for one delivery, or for all deliveries by default."""
    path = warehouse.path(f"batch_verdicts/{delivery}")
    files.make_folder(warehouse.spark, path)
    return warehouse.spark.read.schema(_VERDICT_SCHEMA).parquet(
        path, recursiveFileLookup=True
    )


def save_batches(warehouse: Warehouse, incoming: DataFrame, delivery: str) -> DataFrame:
    """Append at most one valid batch per run, quarantine the rest, and return the validation results.

    All accepted batches are appended in one write, labelled `delivery`. Until that write succeeds, a rerun
    revalidates the batches. Afterwards it reuses the saved results and only completes the quarantine write.
    """
    table = warehouse.log_table("stored_predictions")
    if table.written_as(validate_label(delivery)) is None:
        new_verdicts_df = batches.verdicts(
            incoming, warehouse.read("model_runs"), table.saved_runs().select("run_id")
        )
        files.overwrite(new_verdicts_df, warehouse.path(f"batch_verdicts/{delivery}"))
    verdicts_df = batch_verdicts(warehouse, delivery)
    validated_df = incoming.join(verdicts_df.select("batch_id", "verdict"), "batch_id")
    table.append(batches.entries(validated_df.filter("verdict = 'saved'")), delivery)
    write_quarantine = partial(
        refused_batches(warehouse).append,
        validated_df.filter("verdict != 'saved'"),
        delivery,
    )
    # Record the newly saved runs now so the next delivery does not have to scan these predictions.
    run_concurrently(warehouse.spark, write_quarantine, table.saved_runs)
    return verdicts_df


def replace_runs(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Replace each resubmitted run's predictions with its latest valid batch, in one write of only those rows.

    Returns the full table with each row's source `batch_id`, which is null for unchanged runs.
    """
    table = warehouse.log_table("stored_predictions")
    latest_batches_df = materialize(
        batches.newest_sound(incoming, warehouse.read("model_runs"))
    )
    table.swap(
        latest_batches_df,
        batches.entries(incoming.join(latest_batches_df, "batch_id", "left_semi")),
    )
    return predictions.join_by_run(table.read(), latest_batches_df, "left")


def export(
    predictions_df: DataFrame,
    features_df: DataFrame,
    output_path: str,
    run_id: int | None = None,
) -> DataFrame:
    """Export predictions joined with the current product features.

    If `run_id` is given, exports only that run and raises `NotFoundError` if it yields no rows.
    """
    if run_id is not None:
        predictions_df = predictions_df.filter(col("run_id") == run_id)
    export_df = predictions.with_features(predictions_df, features_df)
    if run_id is not None and (export_df := materialize(export_df)).isEmpty():
        raise NotFoundError(
            f"run {run_id} has no predictions for products in the feature table"
        )
    return files.overwrite(export_df, output_path)


def refresh_lookup(warehouse: Warehouse) -> DataFrame:
    """Rebuild `product_clusters`, which maps each product to its cluster in its latest successful run."""
    latest_df = predictions.latest_per_product(
        warehouse.read("stored_predictions"), warehouse.read("model_runs")
    )
    return warehouse.table("product_clusters", latest_df.schema).replace(latest_df)

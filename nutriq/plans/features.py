"""Jobs that build the clean tables and the feature table from staged rows."""

from pyspark.sql import DataFrame

from nutriq.operators import cleaning, features
from nutriq.runtime import run_concurrently, materialize
from nutriq.sources import files
from nutriq.sources.table import Table


def quarantine_rejects(
    staged: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows to the clean table and quarantine the rest, partitioned by reason. Return the rejected rows."""
    rejected, _ = run_concurrently(
        staged.sparkSession,
        lambda: files.overwrite(
            cleaning.find_rejected_rows(staged),
            quarantine_path,
            partition_by=["reason"],
        ),
        lambda: files.overwrite(cleaning.clean(staged), clean_path),
    )
    return rejected


def publish(staged: DataFrame, table: Table) -> DataFrame:
    """Overwrite the feature table with the clean staged rows and return them. Skip the write if there are none."""
    snapshot = features.with_product_ids(cleaning.clean(staged))
    return snapshot if snapshot.isEmpty() else table.replace(snapshot)


def upsert(staged: DataFrame, table: Table) -> DataFrame:
    """Upsert the latest valid staged row per code into the feature table. Return its rows with their `action`."""
    merged = features.merge(
        table.read(), materialize(cleaning.latest_valid_per_code(staged))
    )
    return table.replace(merged, notes=["action"])

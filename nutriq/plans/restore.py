"""Restore job that loads a backup with no enforced constraints into an empty warehouse."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nutriq.errors import PreconditionError
from nutriq.operators import constraints
from nutriq.runtime import run_concurrently, materialize
from nutriq.sources import files
from nutriq.sources.table import Table
from nutriq.sources.warehouse import Warehouse

QUARANTINE_FOLDER = "refused_backup_rows"

_RESTORE_LABEL = "restore"


def _load(
    warehouse: Warehouse, table: Table, backup_name: str, validated_df: DataFrame
) -> DataFrame:
    """Quarantine rejected rows, load the rest, and return each row's outcome as written."""
    validated_df = materialize(validated_df)
    quarantine_path = warehouse.path(f"{QUARANTINE_FOLDER}/{backup_name}")
    rejected_df = files.quarantine(
        validated_df.filter("outcome != 'loaded'"), quarantine_path, "outcome"
    )
    loaded_df = table.replace(
        validated_df.filter("outcome = 'loaded'"),
        _RESTORE_LABEL,
        notes=["row_id", "outcome"],
    )
    return loaded_df.unionByName(rejected_df).select(
        lit(backup_name).alias("table_name"), "row_id", "outcome"
    )


def restore(warehouse: Warehouse, backup: Warehouse) -> DataFrame:
    """Load the `restored_features`, `restored_runs` and `restored_predictions` tables from `backup`.

    Rows are either loaded unmodified or rejected. Rows that violate a constraint or duplicate the key of an earlier
    loaded row are written to `QUARANTINE_FOLDER`. Returns the `table_name`, `row_id` and `outcome` of every row.

    Runs are loaded before predictions, so an interruption leaves no orphaned predictions, and a rerun completes the
    restore. Raises `PreconditionError` if the warehouse already holds rows from another source.
    """
    tables = [
        warehouse.table("product_features"),
        *map(warehouse.log_table, ("model_runs", "stored_predictions")),
    ]
    for table in tables:
        if table.written_as(_RESTORE_LABEL) is None and not table.read().isEmpty():
            raise PreconditionError(
                f"{table.path} is not empty; a backup is restored into a new warehouse"
            )
    features, runs, predictions = tables

    def restore_table(
        table: Table, backup_name: str, validate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return _load(warehouse, table, backup_name, validate(backup.read(backup_name)))

    outcomes = run_concurrently(
        warehouse.spark,
        partial(
            restore_table, features, "restored_features", constraints.judge_features
        ),
        partial(restore_table, runs, "restored_runs", constraints.judge_runs),
    )
    outcomes.append(
        restore_table(
            predictions,
            "restored_predictions",
            partial(constraints.judge_predictions, runs=runs.read()),
        )
    )
    return reduce(DataFrame.unionByName, outcomes)

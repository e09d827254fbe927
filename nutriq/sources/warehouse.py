"""File-based storage for the tables, models and reports of one installation.

    <root>/<table>.parquet    immutable source data for a table (a file or a folder)
    <root>/<table>/           subsequent writes to that table
    <root>/models/kmeans/...  one folder of centres per saved model
    <root>/models/scaler/...  one folder per saved scaler
    <root>/reports/           JSON reports

If the session is configured with a database, the run log and any new predictions are stored there instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nutriq.errors import NotFoundError, PreconditionError
from nutriq.runtime import create_work_folder
from nutriq.schema import TABLES
from nutriq.sources import files
from nutriq.sources.database import URL_SETTING, Database
from nutriq.sources.database_run_store import DatabaseRunStore
from nutriq.sources.prediction_table import PredictionTable
from nutriq.sources.run_store import FolderRunStore, RunStore
from nutriq.sources.table import Table

MODEL_FOLDER = "models/kmeans"
SCALER_FOLDER = "models/scaler"

_UPSERT_KEYS = {"model_runs": ("run_id",)}
_LOG_TABLES = ("model_runs", "stored_predictions")
# Tables that also include saved model artifacts, mapped to the artifacts' parent folder and path column.
_ARTIFACTS = {
    "model_centres": (MODEL_FOLDER, "model_path"),
    "model_scalers": (SCALER_FOLDER, "scaler_path"),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`. If `base` is set, its tables are inherited without copying data.

    An `isolated` warehouse stores its run log in its own folder even if the session is configured with a database.
    """

    spark: SparkSession
    root: str
    base: Warehouse | None = None
    isolated: bool = False

    def sandbox(self, empty: bool = False) -> Warehouse:
        """Create a scratch warehouse with isolated writes. Reads fall back to this warehouse unless `empty` is set."""
        return Warehouse(
            self.spark,
            create_work_folder(self.spark),
            None if empty else self,
            isolated=True,
        )

    def layers(self) -> list[Warehouse]:
        """Return this warehouse followed by its base warehouses, in lookup order."""
        return [self, *self.base.layers()] if self.base else [self]

    def path(self, name: str) -> str:
        """Resolve a path against the root. Absolute paths and URIs are returned unchanged."""
        return name if name.startswith("/") or ":/" in name else f"{self.root}/{name}"

    def table(self, name: str, schema: str | StructType | None = None) -> Table:
        """Return a handle for reading and writing a table. `schema` is required only for tables not in `TABLES`."""
        schema = schema or TABLES[name]
        table_cls = PredictionTable if name == "stored_predictions" else Table
        return table_cls(
            self.spark,
            self.path(name),
            schema,
            _UPSERT_KEYS.get(name, ()),
            self._initial_rows(name, schema),
        )

    def log_table(self, name: str) -> Table:
        """Return the run or prediction table for a Parquet-only job. Raises if the run log is in a database."""
        if self._log_database():
            raise PreconditionError(
                f"this job needs the run log in Parquet, but {URL_SETTING} keeps it in a database"
            )
        return self.table(name)

    def run_store(self) -> RunStore:
        """Return the run store, backed by the session's database if configured and by Parquet otherwise.

        Existing runs are first migrated to the database so that run IDs and model folders are not reused.
        """
        runs_table, predictions_table = map(self.table, _LOG_TABLES)
        if not (database := self._log_database()):
            return FolderRunStore(runs_table, predictions_table)
        store = DatabaseRunStore(database, predictions_table.read())
        store.take_over(runs_table.read())
        return store

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Saved models and scalers are included and override source rows with the same path."""
        if name in _LOG_TABLES and self._log_database():
            return (
                self.run_store().runs()
                if name == "model_runs"
                else self.run_store().predictions()
            )
        table = self.table(name)
        folder, path_column = _ARTIFACTS.get(name, (None, None))
        if folder and files.exists(self.spark, self.path(folder)):
            reader = self.spark.read.schema(table.schema).options(
                recursiveFileLookup=True, pathGlobFilter="*.parquet"
            )
            # Folders in Spark ML's native format have a different schema, so their rows are read as nulls.
            artifacts_df = reader.parquet(self.path(folder)).na.drop()
            return (
                table.read()
                .join(artifacts_df, path_column, "left_anti")
                .unionByName(artifacts_df)
            )
        if not table.exists():
            raise NotFoundError(f"there is no table {name} in {self.layers()[-1].root}")
        return table.read()

    def stream(self, name: str) -> DataFrame:
        """Read a table's source files as a stream."""
        if self.base is not None:
            return self.base.stream(name)
        if not files.exists(self.spark, self.path(f"{name}.parquet")):
            raise NotFoundError(f"no table {name} was delivered to {self.root}")
        # Braces turn the path into a glob, which the file source accepts for both a single file and a folder.
        return stream_folder(self.spark, self.path(f"{{{name}.parquet}}"), name)

    def _log_database(self) -> Database | None:
        return None if self.isolated else Database.configured(self.spark)

    def _initial_rows(
        self, name: str, schema: str | StructType
    ) -> Callable[[], DataFrame] | None:
        if self.base is not None:
            if name in _ARTIFACTS or (
                name in _LOG_TABLES and self.base._log_database()
            ):
                return partial(self.base.read, name)
            base_table = self.base.table(name, schema)
            return base_table.read if base_table.exists() else None
        source_path = self.path(f"{name}.parquet")
        if files.exists(self.spark, source_path):
            return lambda: self.spark.read.schema(schema).parquet(source_path)
        return None


def stream_folder(
    spark: SparkSession, path: str, table_name: str, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table_name`.

    A backlog is processed in micro-batches of about `bytes_per_batch` to limit reprocessing after a restart.
    """
    return (
        spark.readStream.schema(TABLES[table_name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )

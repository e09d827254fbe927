"""A run log backed by a relational database, safe for use by concurrent jobs.

Executors stage rows under a random load id, invisible to readers. A short transaction then publishes the load
under a lock. Bulk loads can therefore run concurrently, while run ids stay unique and each run's predictions
are published atomically and exactly once.
"""

import uuid
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from nutriq.errors import AlreadySavedError
from nutriq.functions.rules import finite_or_null
from nutriq.operators.skew import skew_join
from nutriq.runtime import materialize
from nutriq.schema import STATUSES
from nutriq.sources.database import Database
from nutriq.sources.run_store import RunStore

LOAD_ATTEMPTS = 3

_RUN_COLUMNS = (
    f"run_id BIGINT NOT NULL, command VARCHAR(16) NOT NULL, status VARCHAR(16) NOT NULL CHECK (status IN {STATUSES}), "
    "started_at {timestamp} NOT NULL, finished_at {timestamp}, rows_in BIGINT, best_k INT, "
    "best_silhouette DOUBLE PRECISION, params {text}, scaler_path {path} NOT NULL, error_message {text}"
)
_RUN_FOREIGN_KEY = (
    "run_id BIGINT NOT NULL REFERENCES model_runs (run_id) ON DELETE CASCADE"
)
_LOAD_ID_COLUMN = "load_id BIGINT NOT NULL"
_SCHEMA_DDL = (
    f"CREATE TABLE model_runs ({_RUN_COLUMNS}, PRIMARY KEY (run_id))",
    f"CREATE TABLE model_runs_incoming ({_LOAD_ID_COLUMN}, {_RUN_COLUMNS}, PRIMARY KEY (load_id, run_id))",
    # `source_load` is the load id of the run's predictions, or null if they are in the archive.
    f"CREATE TABLE saved_runs ({_RUN_FOREIGN_KEY}, source_load BIGINT, PRIMARY KEY (run_id))",
    f"CREATE TABLE saved_runs_incoming ({_LOAD_ID_COLUMN}, {_RUN_FOREIGN_KEY}, source_load BIGINT, PRIMARY KEY (load_id, run_id))",
    # `code_hash` distinguishes codes that are equal under the database's collation, and partitions reads of large runs.
    f"CREATE TABLE prediction_rows ({_LOAD_ID_COLUMN}, {_RUN_FOREIGN_KEY}, code_hash INT NOT NULL, code {{code}} NOT NULL, "
    "cluster_id INT NOT NULL, PRIMARY KEY (load_id, run_id, code_hash, code))",
    "CREATE VIEW stored_predictions AS SELECT p.run_id, p.code_hash, p.code, p.cluster_id "
    "FROM saved_runs s JOIN prediction_rows p ON p.load_id = s.source_load AND p.run_id = s.run_id",
    "CREATE TABLE publish_lock (turns BIGINT NOT NULL)",
    "INSERT INTO publish_lock VALUES (0)",
)
_ACQUIRE_LOCK_SQL = "UPDATE publish_lock SET turns = turns + 1"
# Empty marker table, created once the Parquet run log has been migrated to the database.
_LOG_MIGRATED_MARKER = "log_taken_over"
_RUN_IN_LOAD_FILTER = (
    "run_id IN (SELECT run_id FROM saved_runs_incoming WHERE load_id = ?)"
)
_RUNNING_FILTER = "run_id IN (SELECT run_id FROM model_runs WHERE status = 'RUNNING')"


class DatabaseRunStore(RunStore):
    """A run store backed by `database`. Its tables are created if they do not exist.

    `archive_df` holds the predictions of earlier runs that remain in Parquet; see `adopt_archive`.
    """

    def __init__(self, database: Database, archive_df: DataFrame | None = None) -> None:
        self._database = database
        self._archive = archive_df
        database.create_if_absent("publish_lock", *_SCHEMA_DDL)

    def runs(self) -> DataFrame:
        return self._database.read("model_runs", "run_id")

    def predictions(self) -> DataFrame:
        stored_df = self._database.read(
            "stored_predictions", "code_hash", (-(2**31), 2**31 - 1)
        ).drop("code_hash")
        if self._archive is None:
            return stored_df
        # The archive files still contain rows of deleted runs, whose ids may since have been reused.
        archived_ids_df = materialize(
            self._database.read("saved_runs", "run_id")
            .filter("source_load IS NULL")
            .select("run_id")
        )
        return stored_df.unionByName(
            skew_join(
                self._archive, archived_ids_df, "run_id", "left_semi", spread_by="code"
            )
        )

    def prediction_counts(self) -> DataFrame:
        return (
            self.predictions()
            .groupBy("run_id")
            .agg(count("*").alias("prediction_count"))
        )

    def saved_runs(self) -> DataFrame:
        """Return the ids of runs that have saved predictions."""
        return self._database.read("saved_runs", "run_id").select("run_id")

    def knows(self, run_id: int) -> bool:
        return (
            self._database.execute("SELECT 1 FROM model_runs WHERE run_id = ?", run_id)
            is not None
        )

    def take_over(self, existing_runs_df: DataFrame) -> None:
        """Migrate the existing run log and register its archived predictions, unless already migrated."""
        if not self._database.has_table(_LOG_MIGRATED_MARKER):
            self.register(existing_runs_df)
            self.adopt_archive()
            self._database.create_if_absent(
                _LOG_MIGRATED_MARKER,
                f"CREATE TABLE {_LOG_MIGRATED_MARKER} (unused INT)",
            )

    def register(self, runs: DataFrame) -> int:
        """Insert runs with preassigned ids, skipping ids that already exist. Return the number inserted."""
        # SQL databases have no portable support for NaN or infinity.
        return self._publish(
            runs.withColumn("best_silhouette", finite_or_null("best_silhouette")),
            "model_runs",
        )

    def adopt_archive(self) -> int:
        """Mark the archived runs as saved without copying their rows. The runs must already be registered."""
        archived_ids_df = self._archive.select("run_id").distinct()
        return self._publish(
            archived_ids_df.withColumn("source_load", lit(None).cast("bigint")),
            "saved_runs",
        )

    def append(self, predictions_df: DataFrame) -> int:
        """Save predictions for registered runs, skipping runs already saved. Return the number of newly saved runs."""
        load_id = self._load(
            predictions_df.withColumn("code_hash", F.hash("code")), "prediction_rows"
        )
        run_loads_df = predictions_df.select(
            "run_id", lit(load_id).cast("bigint").alias("source_load")
        ).distinct()
        saved_count = self._publish(run_loads_df, "saved_runs")
        self._database.execute(
            "DELETE FROM prediction_rows WHERE load_id = ? AND NOT EXISTS "
            "(SELECT 1 FROM saved_runs s WHERE s.run_id = prediction_rows.run_id AND s.source_load = ?)",
            load_id,
            load_id,
        )
        return saved_count

    def abandon(
        self, runs: DataFrame, finished_at: datetime, error_message: str
    ) -> None:
        load_id = self._list(runs)
        with self._database.transaction() as execute:
            execute(_ACQUIRE_LOCK_SQL)
            for table in ("saved_runs", "prediction_rows"):
                execute(
                    f"DELETE FROM {table} WHERE {_RUN_IN_LOAD_FILTER} AND {_RUNNING_FILTER}",
                    load_id,
                )
            mark_failed_sql = "UPDATE model_runs SET status = 'FAILED', finished_at = ?, error_message = ?"
            execute(
                f"{mark_failed_sql} WHERE {_RUN_IN_LOAD_FILTER} AND status = 'RUNNING'",
                finished_at,
                error_message,
                load_id,
            )
            execute("DELETE FROM saved_runs_incoming WHERE load_id = ?", load_id)

    def delete(self, runs: DataFrame) -> None:
        self._database.execute(
            f"DELETE FROM model_runs WHERE {_RUN_IN_LOAD_FILTER}", self._list(runs)
        )

    def _list(self, runs: DataFrame) -> int:
        """Stage the ids of registered runs for `_RUN_IN_LOAD_FILTER` and return the load id to bind to it."""
        return self._load(runs.select("run_id"), "saved_runs_incoming")

    def _insert(self, run: dict) -> int:
        with self._database.transaction() as execute:
            execute(_ACQUIRE_LOCK_SQL)
            run_id = (execute("SELECT MAX(run_id) FROM model_runs") or 0) + 1
            placeholders = ", ".join("?" * len(run))
            execute(
                f"INSERT INTO model_runs (run_id, {', '.join(run)}) VALUES (?, {placeholders})",
                run_id,
                *run.values(),
            )
        return run_id

    def _update(self, run_id: int, changes: dict) -> None:
        assignments = ", ".join(
            f"{column} = {'NULL' if value is None else '?'}"
            for column, value in changes.items()
        )
        values = [value for value in changes.values() if value is not None]
        self._database.execute(
            f"UPDATE model_runs SET {assignments} WHERE run_id = ?", *values, run_id
        )

    def _is_saved(self, run_id: int) -> bool:
        return (
            self._database.execute("SELECT 1 FROM saved_runs WHERE run_id = ?", run_id)
            is not None
        )

    def _append(self, run_id: int, df: DataFrame) -> int:
        if not self.append(df) and self._is_saved(run_id):
            raise AlreadySavedError(f"another job saved run {run_id} first")
        return self._database.execute(
            "SELECT COUNT(*) FROM stored_predictions WHERE run_id = ?", run_id
        )

    def _load(self, df: DataFrame, table: str, attempts: int = LOAD_ATTEMPTS) -> int:
        """Insert `df` under a new load id and return that id.

        If an executor is lost just after committing, the retried task violates the primary key. The load is then
        deleted and retried, so no duplicate rows are stored.
        """
        load_id = uuid.uuid4().int >> 65
        try:
            self._database.write(
                df.withColumn("load_id", lit(load_id).cast("bigint")), table
            )
        except Py4JJavaError:
            self._database.execute(f"DELETE FROM {table} WHERE load_id = ?", load_id)
            if attempts == 1:
                raise
            return self._load(df, table, attempts - 1)
        return load_id

    def _publish(self, df: DataFrame, table: str) -> int:
        """Atomically insert the rows whose run id is not yet in `table` and return the number inserted."""
        load_id = self._load(df, f"{table}_incoming")
        columns = ", ".join(df.columns)
        with self._database.transaction() as execute:
            execute(_ACQUIRE_LOCK_SQL)
            inserted_count = execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {table}_incoming i "
                f"WHERE load_id = ? AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.run_id = i.run_id)",
                load_id,
            )
        self._database.execute(
            f"DELETE FROM {table}_incoming WHERE load_id = ?", load_id
        )
        return inserted_count

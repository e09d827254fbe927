"""Storage for the run log and predictions of training and scoring jobs."""

import json
from abc import ABC, abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when
from pyspark.sql.types import StructType

from nutriq.errors import AlreadySavedError, NoRows, NotFoundError, PreconditionError
from nutriq.functions.rules import has_valid_code
from nutriq.operators.skew import skew_join
from nutriq.runtime import get_observed_metrics, create_local_df
from nutriq.schema import (
    COMMANDS,
    FINAL_STATUSES,
    MAX_ERROR_LENGTH,
    MAX_PATH_LENGTH,
    TABLES,
)
from nutriq.sources.prediction_table import PredictionTable
from nutriq.sources.table import Table

_INVALID_PREDICTIONS_MESSAGE = (
    "every prediction needs a cluster and a valid code that no other one of the run has"
)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _optional_columns(params: dict | None, scaler_path: str | None) -> dict:
    """Return the optional column values to write, omitting any that are None."""
    if scaler_path is not None and len(scaler_path) > MAX_PATH_LENGTH:
        raise PreconditionError(
            f"a scaler path has at most {MAX_PATH_LENGTH} characters"
        )
    values = {
        "params": None if params is None else json.dumps(params, allow_nan=False),
        "scaler_path": scaler_path,
    }
    return {column: value for column, value in values.items() if value is not None}


class RunStore(ABC):
    """Backend-independent validation and lifecycle logic for the run log. Timestamps are UTC."""

    @abstractmethod
    def runs(self) -> DataFrame:
        """Return all runs, using the `model_runs` schema."""

    @abstractmethod
    def predictions(self) -> DataFrame:
        """Return all saved predictions, using the `stored_predictions` schema."""

    @abstractmethod
    def prediction_counts(self) -> DataFrame:
        """Return the `run_id` and `prediction_count` of each run that has predictions."""

    @abstractmethod
    def abandon(
        self, runs: DataFrame, finished_at: datetime, error_message: str
    ) -> None:
        """Mark the given RUNNING runs as FAILED and delete their predictions."""

    @abstractmethod
    def delete(self, runs: DataFrame) -> None:
        """Delete the given runs and their predictions."""

    @abstractmethod
    def knows(self, run_id: int) -> bool:
        """Return whether the run exists in the log."""

    @abstractmethod
    def _insert(self, run: dict) -> int:
        """Insert a run and return its newly assigned ID."""

    @abstractmethod
    def _update(self, run_id: int, changes: dict) -> None:
        """Update the given columns of an existing run."""

    @abstractmethod
    def _is_saved(self, run_id: int) -> bool:
        """Return whether the run has saved predictions."""

    @abstractmethod
    def _append(self, run_id: int, predictions_df: DataFrame) -> int:
        """Atomically append a run's predictions and return the row count."""

    def predictions_of(self, run_id: int) -> DataFrame:
        """Return the saved predictions for a run."""
        return self.predictions().filter(col("run_id") == run_id)

    def start(self, command: str, scaler_path: str, params: dict | None = None) -> int:
        """Create a run with status RUNNING and return its ID."""
        if command not in COMMANDS or scaler_path is None:
            raise PreconditionError(
                f"a run needs a scaler path and a command out of {COMMANDS}"
            )
        new_run = {"command": command, "status": "RUNNING", "started_at": _utc_now()}
        return self._insert(new_run | _optional_columns(params, scaler_path))

    def finish(
        self,
        run_id: int,
        status: str,
        *,
        rows_in: int | None = None,
        best_k: int | None = None,
        best_silhouette: float | None = None,
        params: dict | None = None,
        scaler_path: str | None = None,
        error_message: str | None = None,
    ) -> None:
        """Finish a run, overwriting any earlier outcome. `params` and `scaler_path` are updated only if provided."""
        if status not in FINAL_STATUSES:
            raise PreconditionError(f"a run ends with a status out of {FINAL_STATUSES}")
        if not self.knows(run_id):
            raise NotFoundError(f"there is no run {run_id}")
        outcome = {
            "status": status,
            "finished_at": _utc_now(),
            "rows_in": rows_in,
            "best_k": best_k,
            "best_silhouette": best_silhouette,
            "error_message": error_message and error_message[:MAX_ERROR_LENGTH],
        }
        self._update(run_id, outcome | _optional_columns(params, scaler_path))

    def save_predictions(
        self, run_id: int, scored_df: DataFrame, deduplicated: bool = False
    ) -> int:
        """Save `code` and `cluster_id` from `scored_df` as the run's predictions and return the row count.

        Checking for duplicate codes costs an extra pass and a shuffle. If the input is already `deduplicated` by code,
        the check is skipped: rows are computed only once, and an invalid row fails the write.
        """
        if not self.knows(run_id):
            raise NotFoundError(f"there is no run {run_id}")
        predictions_df = scored_df.select(
            lit(run_id).cast("bigint").alias("run_id"),
            "code",
            col("cluster_id").cast("int"),
        )
        validated_code = when(
            has_valid_code() & col("cluster_id").isNotNull(), col("code")
        )
        if (
            not deduplicated
            and predictions_df.agg(
                count("*") != count_distinct(validated_code)
            ).first()[0]
        ):
            raise PreconditionError(_INVALID_PREDICTIONS_MESSAGE)
        if self._is_saved(run_id):
            raise AlreadySavedError(f"run {run_id} already has predictions")
        if row_count := self._append(
            run_id,
            predictions_df.withColumn(
                "code",
                validated_code.otherwise(raise_error(_INVALID_PREDICTIONS_MESSAGE)),
            ),
        ):
            return row_count
        raise NoRows("there are no predictions to save")


class FolderRunStore(RunStore):
    """A run store backed by a warehouse's Parquet tables. Concurrent writers are not supported."""

    def __init__(self, runs: Table, predictions: PredictionTable) -> None:
        self._runs = runs
        self._predictions = predictions
        self._seen: dict[int, dict] = {}
        # Track predictions for runs started or saved by this instance to avoid a full table scan.
        self._own: dict[int, DataFrame | None] = {}

    def runs(self) -> DataFrame:
        return self._runs.read()

    def predictions(self) -> DataFrame:
        return self._predictions.read()

    def predictions_of(self, run_id: int) -> DataFrame:
        return (
            super().predictions_of(run_id)
            if self._own.get(run_id) is None
            else self._own[run_id]
        )

    def prediction_counts(self) -> DataFrame:
        return self._predictions.saved_runs()

    def abandon(
        self, runs: DataFrame, finished_at: datetime, error_message: str
    ) -> None:
        # Delete predictions before updating the status, so a retry after an interruption still finds the runs.
        self._predictions.swap(runs)
        finished_at_col = lit(finished_at.isoformat()).cast("timestamp_ntz")
        updates = {
            "status": lit("FAILED"),
            "finished_at": finished_at_col,
            "error_message": lit(error_message),
        }
        self._runs.upsert(
            self.runs().join(runs, "run_id", "left_semi").withColumns(updates)
        )
        self._seen, self._own = {}, {}

    def delete(self, runs: DataFrame) -> None:
        # Purging history removes much of the table, so rewrite it. Delete predictions first so a crash leaves no orphans.
        retained_df = skew_join(
            self.predictions(),
            runs.select("run_id"),
            "run_id",
            "left_anti",
            spread_by="code",
        )
        self._predictions.replace(retained_df)
        self._runs.replace(self.runs().join(runs, "run_id", "left_anti"))
        self._seen, self._own = {}, {}

    def knows(self, run_id: int) -> bool:
        if run_id not in self._seen and (
            row := self.runs().filter(col("run_id") == run_id).first()
        ):
            self._seen[run_id] = row.asDict()
        return run_id in self._seen

    def _insert(self, run: dict) -> int:
        run_id = (self.runs().agg(F.max("run_id")).first()[0] or 0) + 1
        self._write({"run_id": run_id} | run)
        self._own[run_id] = None
        return run_id

    def _update(self, run_id: int, changes: dict) -> None:
        self._write(self._seen[run_id] | changes)

    def _write(self, run: dict) -> None:
        schema = StructType.fromDDL(TABLES["model_runs"])
        self._runs.upsert(
            create_local_df(
                self._runs.spark, [[run.get(name) for name in schema.names]], schema
            )
        )
        self._seen[run["run_id"]] = run

    def _is_saved(self, run_id: int) -> bool:
        if run_id in self._own:
            return self._own[run_id] is not None
        return not self.prediction_counts().filter(col("run_id") == run_id).isEmpty()

    def _append(self, run_id: int, predictions_df: DataFrame) -> int:
        stored_df = self._predictions.append(
            predictions_df.observe(
                observation := Observation(), count("*").alias("rows")
            )
        )
        row_count = get_observed_metrics(observation).get("rows", 0)
        self._own[run_id] = stored_df if row_count else None
        return row_count

"""Helpers for tracking job execution in the run log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from nutriq.errors import AlreadySavedError
from nutriq.sources.run_store import RunStore

log = logging.getLogger(__name__)


@dataclass
class ActiveRun:
    """A run in progress. Values the job sets in `outcome` are passed to `RunStore.finish` on success."""

    store: RunStore
    id: int
    resumed: bool
    outcome: dict = field(default_factory=dict)

    def save_predictions(self, scored_df: DataFrame, deduplicated: bool) -> None:
        """Save the run's predictions and record the row count. A resumed run keeps any it already saved."""
        try:
            self.outcome["rows_in"] = self.store.save_predictions(
                self.id, scored_df, deduplicated
            )
        except AlreadySavedError:
            if not self.resumed:
                raise
            self.outcome["rows_in"] = self.store.predictions_of(self.id).count()


@contextmanager
def logged_run(
    store: RunStore,
    command: str,
    scaler_path: str,
    params: dict,
    resume: int | None = None,
) -> Iterator[ActiveRun]:
    """Start a run, or resume the unfinished run `resume`. On exit, mark it SUCCESS, or FAILED with the error."""
    run = ActiveRun(
        store,
        store.start(command, scaler_path, params) if resume is None else resume,
        resume is not None,
    )
    log.info("%s run %d %s", command, run.id, "resumed" if run.resumed else "started")
    try:
        yield run
        store.finish(run.id, "SUCCESS", **run.outcome)
    except Exception as error:
        store.finish(run.id, "FAILED", error_message=f"{type(error).__name__}: {error}")
        raise
    log.info("%s run %d succeeded", command, run.id)

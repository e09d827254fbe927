"""Per-run operations on the prediction table, which is too large to rewrite or scan for just a few runs."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from nutriq.operators.skew import skew_join
from nutriq.sources import files
from nutriq.sources.table import Table


def _write_number() -> Column:
    """Extract each scanned row's commit sequence number from its folder name."""
    return expr("int(left(substring_index(_metadata.file_path, '/', -2), 9))")


def _count_by_run(df: DataFrame) -> DataFrame:
    return df.groupBy("run_id").agg(count("*").alias("prediction_count"))


class PredictionTable(Table):
    """A `Table` that can delete, replace and look up individual runs without touching other runs' rows.

    A `swap` is an append that also writes tombstones for all earlier rows of the given runs. Reads filter those rows
    out, and the next compaction drops them. All rows of a run must be written in a single commit.
    """

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        snapshot_df, deltas = self._current()
        return self._still_valid(deltas, snapshot_df) if deltas else snapshot_df

    def swap(self, runs: DataFrame, replacement_df: DataFrame | None = None) -> None:
        """Atomically replace all predictions for `runs` with `replacement_df`, or delete them if it is None."""
        commit = self._next_part("swap")
        # The tombstones take effect only once the write they are named after is committed.
        files.overwrite(runs.select("run_id"), f"{self.path}/retired/{commit.string}")
        self._write(self.empty() if replacement_df is None else replacement_df, "swap")

    def saved_runs(self) -> DataFrame:
        """Return the `run_id` and `prediction_count` of each run that has predictions.

        The counts are stored in a separate table, which is first updated with any unprocessed commits. Each commit's
        predictions are therefore scanned only once, regardless of the number of lookups.
        """
        counts_table = Table(
            self.spark,
            f"{self.path}/saved_runs",
            "run_id bigint, prediction_count bigint",
            ["run_id"],
        )
        checkpoint_path = f"{self.path}/saved_runs.json"
        checkpoint = files.read_json(self.spark, checkpoint_path)
        new_commits = [
            commit
            for commit in self._completed()
            if not checkpoint or int(commit["number"]) > checkpoint["last_write"]
        ]
        if not checkpoint or any(commit["mode"] == "replace" for commit in new_commits):
            counts_table.replace(_count_by_run(self.read()))
        elif new_commits:
            updates_df = _count_by_run(
                self._still_valid(new_commits, self.empty())
            ).join(self._retired(new_commits), "run_id", "full")
            counts_table.upsert(updates_df.fillna({"prediction_count": 0}))
        if new_commits or not checkpoint:
            files.write_json(
                self.spark,
                checkpoint_path,
                {"last_write": int(new_commits[-1]["number"]) if new_commits else 0},
            )
        return counts_table.read().filter("prediction_count > 0")

    def _retired(self, commits: list[re.Match]) -> DataFrame:
        """Return the runs tombstoned by `commits`, with each run's latest tombstone commit number as `valid_from`."""
        tombstone_paths = [
            f"{self.path}/retired/{commit.string}"
            for commit in commits
            if commit["mode"] == "swap"
        ]
        if not tombstone_paths:
            return self.empty().selectExpr("run_id", "0 AS valid_from")
        runs = self.spark.read.schema("run_id bigint").parquet(*tombstone_paths)
        return runs.groupBy("run_id").agg(F.max(_write_number()).alias("valid_from"))

    def _still_valid(
        self, commits: list[re.Match], snapshot_df: DataFrame
    ) -> DataFrame:
        """Union `snapshot_df` with the rows from `commits`, excluding rows tombstoned by those commits."""
        if all(commit["mode"] != "swap" for commit in commits):
            return snapshot_df.unionByName(self._scan(*commits))
        delta_df = self._scan(*commits).withColumn("write", _write_number())
        combined_df = snapshot_df.withColumn("write", lit(0)).unionByName(delta_df)
        joined_df = skew_join(
            combined_df, self._retired(commits), "run_id", "left", spread_by="code"
        )
        return joined_df.filter("valid_from IS NULL OR write >= valid_from").select(
            *snapshot_df.columns
        )

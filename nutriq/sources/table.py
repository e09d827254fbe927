"""Parquet tables with atomic writes.

Every write goes to a new numbered subfolder and is committed only once Spark writes its `_SUCCESS` marker there.
An interrupted write therefore leaves the table unchanged, and a job can read the table it is rewriting.
Files are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from nutriq.errors import NotFoundError, PreconditionError
from nutriq.runtime import estimated_bytes, create_local_df
from nutriq.sources import files

# Upserts are merged on read. Once this many accumulate, they are compacted into a single commit.
MAX_UNMERGED_UPSERTS = 32

_LABEL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
_PART_PATTERN = re.compile(
    rf"(?P<number>\d{{9}})-(?P<mode>replace|append|swap|upsert|merged)(?:-(?P<label>{_LABEL_PATTERN}))?"
)
# An empty file with this suffix next to a commit's folder mirrors `_SUCCESS`, so one directory listing finds all commits.
_COMMIT_MARKER = "+done"


def validate_label(label: str) -> str:
    """Validate that the label is safe to use in a folder name, and return it."""
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise PreconditionError(
            f"a label is a letter or digit, followed by letters, digits, '_', '.' or '-': {label!r}"
        )
    return label


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table stored at `path`.

    A table with a `key` supports upserts; one without supports appends. `base` supplies the initial rows until the
    table is first replaced. A write's optional label is an idempotency key: once it is committed, further writes with
    the same label are no-ops, which makes retries safe.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: Sequence[str] = ()
    base: Callable[[], DataFrame] | None = None

    @classmethod
    def appended_at(cls, spark: SparkSession, path: str) -> Table:
        """Open the append table at `path`, inferring its schema from the latest append."""
        appends = [
            commit
            for commit in cls(spark, path, "")._completed()
            if commit["mode"] == "append"
        ]
        if not appends:
            raise NotFoundError(f"nothing has been appended to a table at {path}")
        return cls(
            spark, path, spark.read.parquet(f"{path}/{appends[-1].string}").schema
        )

    def exists(self) -> bool:
        """Return whether the table has base data or an existing folder."""
        return self.base is not None or files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        snapshot_df, deltas = self._current()
        if not deltas:
            return snapshot_df
        if not self.key:
            return snapshot_df.unionByName(self._scan(*deltas))
        unchanged_df = snapshot_df.join(
            self._scan(*deltas), list(self.key), "left_anti"
        ).select(*snapshot_df.columns)
        return unchanged_df.unionByName(self._newest(deltas))

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_local_df(self.spark, [], self.schema)

    def written_as(self, label: str) -> DataFrame | None:
        """Return the rows committed with `label`, or None if there is no such commit."""
        commit = next(
            (commit for commit in self._completed() if commit["label"] == label), None
        )
        return self._scan(commit) if commit else None

    def replace(
        self, df: DataFrame, label: str | None = None, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        `notes` lists extra columns to store and return, such as row lineage. `read` excludes them.
        """
        fields = [*self._declared(), *(df.schema.toNullable()[name] for name in notes)]
        return dataclasses.replace(self, schema=StructType(fields))._write(
            df, "replace", label
        )

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` to a table without a key and return the stored rows."""
        if self.key:
            raise PreconditionError(
                f"{self.path} has a key and takes upserts, not appends"
            )
        return self._write(df, "append", label)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key, writing only `df`. Keys must be unique within `df`.

        The full table is rewritten only once the deltas are at least as large as the base snapshot.
        """
        if not self.key:
            raise PreconditionError(f"{self.path} has no key to upsert by")
        self._write(df, "upsert")
        snapshot_df, deltas = self._current()
        if len(deltas) < MAX_UNMERGED_UPSERTS:
            return
        if estimated_bytes(self._scan(*deltas)) < estimated_bytes(snapshot_df):
            self._write(self._newest(deltas), "merged")
        else:
            self.compact()

    def compact(self) -> None:
        """Compact all appends or upserts into a new snapshot that is faster to open and read."""
        self.replace(self.read())

    def _write(self, df: DataFrame, mode: str, label: str | None = None) -> DataFrame:
        if label and (existing_df := self.written_as(label)) is not None:
            return existing_df
        commit = self._next_part(mode, label)
        writer = df.to(self._declared()).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{commit.string}")
        files.touch(self.spark, f"{self.path}/{commit.string}{_COMMIT_MARKER}")
        return self._scan(commit)

    def _next_part(self, mode: str, label: str | None = None) -> re.Match:
        matches = map(_PART_PATTERN.fullmatch, files.list_folder(self.spark, self.path))
        next_number = 1 + max(
            (int(match["number"]) for match in matches if match), default=0
        )
        return _PART_PATTERN.fullmatch(
            f"{next_number:09d}-{mode}" + (f"-{validate_label(label)}" if label else "")
        )

    def _current(self) -> tuple[DataFrame, list[re.Match]]:
        """Return the latest base snapshot and the delta commits that still need to be applied to it."""
        deltas, found_merged = [], False
        for commit in reversed(self._completed()):
            if found_merged and commit["mode"] != "replace":
                continue
            if commit["mode"] == "replace":
                return self._scan(commit), deltas
            deltas.append(commit)
            found_merged = commit["mode"] == "merged"
        return self.base() if self.base else self.empty(), deltas

    def _newest(self, upserts: list[re.Match]) -> DataFrame:
        """Return the latest row for each key in `upserts`. Relies on file paths sorting in commit order."""
        df = self._scan(*upserts)
        if len(upserts) == 1:
            return df
        latest_row = max_by(struct(*df.columns), "_metadata.file_path")
        return df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")

    def _declared(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema.toNullable()
        )

    def _completed(self) -> list[re.Match]:
        """List committed writes, oldest first. Only folders without a commit marker are checked for `_SUCCESS`."""
        names = dict.fromkeys(files.list_folder(self.spark, self.path))
        return [
            commit
            for name in names
            if (commit := _PART_PATTERN.fullmatch(name))
            and (
                name + _COMMIT_MARKER in names
                or files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            )
        ]

    def _scan(self, *commits: re.Match) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{commit.string}" for commit in commits]
        )

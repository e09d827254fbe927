"""Utilities for folders, small JSON documents and plain Parquet outputs on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from nutriq.errors import PreconditionError

# Name prefixes of data files, partition folders, marker files and uncommitted writes.
_WRITTEN_BY_SPARK = re.compile(r"\.?(part-|_|spark-staging)|\w+=")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder in `parent` that is deleted when the application exits."""
    path = f"{parent}/nutriq-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a folder from `create_temp_folder` and delete it when the context exits."""
    path = create_temp_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small document as a single indented JSON file, creating its parent folder if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write((json.dumps(document, indent=2) + "\n").encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a document written by `write_json`. Return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. To guard against mistyped paths, raise if `path` contains non-Spark files."""
    if unexpected_entries := [
        name
        for name in list_folder(rows.sparkSession, path)
        if not _WRITTEN_BY_SPARK.match(name)
    ]:
        raise PreconditionError(
            f"{path} holds {unexpected_entries[0]}, so it is not an earlier output and will not be overwritten"
        )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame that reads it back."""
    safe_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(
        path, compression=compression
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def quarantine(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a small subset of a large table with `overwrite`, rebalancing first to avoid many small files."""
    return overwrite(rows.hint("rebalance"), path, partition_by)

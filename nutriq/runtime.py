"""Spark runtime utilities: shared scratch space, lineage truncation and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nutriq.errors import PreconditionError
from nutriq.sources import files


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce `df` so that its partition count is bounded by cluster size rather than input size.

    Use this for sketches and top-N queries, where a single task merges a sizeable result from every partition.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder, which is accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise PreconditionError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nutriq-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    return files.create_temp_folder(spark, get_shared_folder(spark))


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Later reads benefit from column pruning, and Spark uses
    the actual size when deciding whether to broadcast it. `compression` overrides the session's Parquet codec.
    """
    return files.overwrite(
        df, f"{create_work_folder(df.sparkSession)}/rows", (), compression
    )


def get_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if Spark pruned the observation because its input was empty."""
    return observation.get if observation._jo.getRow().length() else {}


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, as used in join planning, without triggering a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark plans without starting Python workers."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

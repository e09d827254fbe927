"""Checkpointed streaming sinks that can be stopped and resumed without data loss or duplicates."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nutriq.runtime import is_local
from nutriq.sources.table import Table

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A group of running streaming queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the queries. Restarting the job in the same folder resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """On a cluster, use the RocksDB state store for new streams unless the session already configures a provider.

    The state has one row per product or run, and Spark's default store keeps all of it in executor heap memory.
    """
    unset_keys = (
        []
        if is_local(spark)
        else [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    )
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, such as "1 minute". If unset, process all available data and stop."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{folder}/checkpoints/{name}"
    ).start()


def append_to_files(
    stream_df: DataFrame, folder: str, name: str, every: str | None
) -> StreamJob:
    """Append a stream to the Parquet folder `name`. The file sink's metadata log guarantees exactly-once output."""
    path = f"{folder}/{name}"
    query = _start_query(
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        name,
        every,
    )
    return StreamJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    folder: str,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(batch_df, label)` for each micro-batch. Labels are globally unique and stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    with _default_to_rocksdb(stream_df.sparkSession):
        return _start_query(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            folder,
            name,
            every,
        )


def upsert_into_table(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    folder: str,
    name: str,
    every: str | None,
) -> StreamJob:
    """Upsert a streaming aggregate into the table `name`, writing only the keys updated by each micro-batch.

    The rows contain running totals rather than increments, so replaying a batch is idempotent.
    """
    table = Table(
        aggregated_df.sparkSession,
        f"{folder}/{name}",
        aggregated_df.schema,
        key_columns,
    )
    query = for_each_batch(
        aggregated_df,
        lambda batch_df, _: table.upsert(batch_df),
        folder,
        name,
        every,
        "update",
    )
    return StreamJob([query], table.read)

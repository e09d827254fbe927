"""Streaming ingestion, cleaning and monitoring of product rows.

Late data is always accepted, so these jobs use no watermarks. State is kept in aggregations, which partially aggregate
a skewed code within each task before the shuffle; `dropDuplicates` would send all rows for that code to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, current_timestamp, expr

from nutriq.functions.rules import (
    ROW_RULES,
    all_finite,
    first_match,
    is_valid_row,
    has_valid_code,
)
from nutriq.operators import cleaning
from nutriq.schema import FEATURES
from nutriq.sources.table import Table
from nutriq.streaming.sinks import (
    StreamJob,
    append_to_files,
    for_each_batch,
    upsert_into_table,
)


def stage_export(
    export_df: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Append records from `sources.export.stream_export` to a staging table. The job result has per-file counts."""
    staging_job = append_to_files(export_df, folder, "staged_export", every)

    def count_records_by_file() -> DataFrame:
        by_file = staging_job.result().groupBy("file_name")
        return by_file.agg(
            count("*").alias("record_count"),
            count_if(has_valid_code()).alias("coded_count"),
            count_if(all_finite()).alias("complete_count"),
        )

    return StreamJob(staging_job.queries, count_records_by_file)


def clean(staged: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Deduplicate by code across all batches, keeping the first valid row, and quarantine invalid rows."""
    # The current timestamp is fixed per micro-batch and preserved on replay, so it identifies the batch.
    valid_df = staged.filter(is_valid_row()).withColumn("batch", current_timestamp())
    state_df = valid_df.groupBy("code").agg(
        *cleaning.first_values("row_id"), expr("min(batch) = max(batch) AS is_new")
    )
    deduplicated_df = state_df.filter("is_new").select("code", "row_id", *FEATURES)
    table = Table(
        staged.sparkSession, f"{folder}/clean_products", deduplicated_df.schema
    )

    def append_once(batch_df: DataFrame, label: str) -> None:
        if table.written_as(label) is None:
            table.append(batch_df, label)
        else:
            # A replayed batch must still be computed, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()

    rejected_df = staged.withColumn("reason", first_match(ROW_RULES)).filter(
        "reason IS NOT NULL"
    )
    quarantine_job = append_to_files(rejected_df, folder, "rejected_products", every)
    clean_query = for_each_batch(
        deduplicated_df, append_once, folder, "clean_products", every, "update"
    )
    return StreamJob([clean_query, *quarantine_job.queries], table.read)


def monitor_quality(
    staged: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain a table of row counts by edit day and validation outcome."""
    return upsert_into_table(
        cleaning.daily_outcomes(staged),
        ["edit_day", "outcome"],
        folder,
        "daily_quality",
        every,
    )


def keep_newest(staged: DataFrame, folder: str, every: str | None = None) -> StreamJob:
    """Maintain a table of the most recently edited valid row for each product."""
    return upsert_into_table(
        cleaning.latest_valid_per_code(staged), ["code"], folder, "live_features", every
    )

"""Jobs that stage the export as Parquet and quarantine malformed input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from nutriq.operators import export_lines
from nutriq.operators.skew import skew_join
from nutriq.runtime import materialize
from nutriq.schema import FEATURES
from nutriq.sources import files
from nutriq.sources.export import open_export


class StagedExport(NamedTuple):
    """The rows read back from a staged export, and their record count."""

    rows: DataFrame
    record_count: int


def stage_export(
    spark: SparkSession, export_path: str, staged_path: str, strict: bool = False
) -> StagedExport:
    """Overwrite the staging table with the export's typed records, so that the text is parsed only once.

    Columns are selected by header name, and all files must have the same header. A mismatched header would be read
    as a record, so headers are compared across files if, and only if, some record looks like a header.
    """
    export = open_export(spark, export_path)
    observation = Observation()
    staged = files.overwrite(export.records(strict, observation), staged_path)
    if observation.get["like_a_header"]:
        export.check_headers()
    return StagedExport(staged, observation.get["records"])


def stage_valid_files(lines: DataFrame, staged_path: str) -> DataFrame:
    """Stage the records from files with no malformed numbers, and return a validation report for every file."""
    parsed = materialize(export_lines.parse(lines))
    file_stats = parsed.groupBy("file_name").agg(
        expr("count_if(record) AS record_count"),
        expr("count_if(bad) AS bad_records"),
        expr("min(line_id) FILTER (WHERE bad) AS first_bad_line_id"),
        expr("NOT any(bad) AS accepted"),
    )
    valid_files = file_stats.filter("accepted").select("file_name")
    records = skew_join(
        parsed.filter("record"),
        valid_files,
        "file_name",
        "left_semi",
        spread_by="line_id",
    )
    staged = files.overwrite(
        records.select("file_name", "code", *FEATURES), staged_path
    )
    report = file_stats.join(staged.groupBy("file_name").count(), "file_name", "left")
    return report.selectExpr(*file_stats.columns, "coalesce(count, 0) AS staged_rows")


def quarantine_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed lines unchanged, partitioned by reason, and return them."""
    return files.quarantine(
        export_lines.find_malformed_lines(lines), quarantine_path, "reason"
    )

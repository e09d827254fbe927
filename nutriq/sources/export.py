"""Batch and streaming readers for the tab-separated product export.

Files are read as lines of text and split by `functions.cells`, like the `export_lines` table. Cells are cast
afterwards, so a malformed number becomes a single null instead of dropping the row or failing the job.
"""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    split,
    translate,
    when,
)

from nutriq.errors import NotFoundError, PreconditionError
from nutriq.functions.cells import (
    cast_features,
    is_blank,
    is_record,
    get_column_indices,
    with_cells,
)
from nutriq.schema import HEADER

# Spark reports the file name URI-encoded, where a plus sign is literal and must not be decoded as a space.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
# Suffix shared by all feature column names.
_HEADER_MARKER = "100g"


def _parse_records(
    records_df: DataFrame, header: str, strict: bool = False
) -> DataFrame:
    return (
        with_cells(records_df, header).withColumns(cast_features(strict)).drop("line")
    )


@dataclass(frozen=True)
class Export:
    """The `lines` of one or more export files, and the `header` of the first."""

    lines: DataFrame
    header: str

    def records(
        self, strict: bool = False, observation: Observation | None = None
    ) -> DataFrame:
        """Parse the code and the seven features from every line that is neither blank nor equal to the header.

        With `strict`, a malformed number fails the job instead of becoming null. `observation` collects the record
        count (`records`) and the number of records that look like a header (`like_a_header`).
        """
        records_df = self.lines.select("line").filter(is_record(self.header))
        if observation:
            header_like_count = count_if(col("line").rlike(f"[_-]{_HEADER_MARKER}"))
            records_df = records_df.observe(
                observation,
                count("*").alias("records"),
                header_like_count.alias("like_a_header"),
            )
        return _parse_records(records_df, self.header, strict)

    def check_headers(self) -> None:
        """Raise if the files have different headers. This reads the first block of every file."""
        numbered_df = _first_block_lines(self.lines).withColumn(
            "number", monotonically_increasing_id()
        )
        headers_df = numbered_df.groupBy("file").agg(
            min_by("line", "number").alias("header")
        )
        if mismatch := headers_df.filter(col("header") != self.header).first():
            raise PreconditionError(
                f"{mismatch.file} has another header than the rest of the export"
            )


def _first_block_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((col("block_start") == 0) & ~is_blank())


def open_export(spark: SparkSession, path: str) -> Export:
    """Open the export file at `path`, or all files under that folder. Raise if the header lacks a required column."""
    try:
        text_df = spark.read.text(path, recursiveFileLookup=True)
    except AnalysisException as error:
        raise NotFoundError(f"there is no export at {path}: {error}") from error
    lines_df = text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block_start",
    )
    if (
        first_row := _first_block_lines(lines_df).first()
    ) is None and text_df.isEmpty():
        raise NotFoundError(f"there is no export at {path}")
    get_column_indices(header := first_row.line if first_row else "")
    return Export(lines_df, header)


def _fail_on_header_mismatch(records_df: DataFrame, header: str) -> DataFrame:
    """Fail on any line that contains all required column names at positions that differ from `header`."""
    column_names = split(translate("line", '-"', "_"), "\t")
    expected_indices = get_column_indices(header)
    actual_indices = array(
        *[array_position(column_names, name) - 1 for name in expected_indices]
    )
    is_mismatch = (array_min(actual_indices) >= 0) & (
        actual_indices != lit(list(expected_indices.values()))
    )
    layout_error = raise_error(concat(lit("an export has another layout: "), "line"))
    return records_df.filter(
        when(
            col("line").contains(_HEADER_MARKER) & is_mismatch, layout_error
        ).otherwise(True)
    )


def stream_export(
    spark: SparkSession,
    input_dir: str,
    header: str = HEADER,
    partitioned: bool = False,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream records, each with its `file_name`, from export files in `input_dir` that use the given `header`.

    A file whose header has the required columns at other positions fails the stream. With `partitioned`, each export
    is a `file_name=<name>` folder of part files, which need no header and are assumed to have the declared layout.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    text_df = reader.schema(
        "value string, file_name string" if partitioned else "value string"
    ).text(input_dir)
    records_df = text_df.selectExpr(
        "file_name" if partitioned else _FILE_NAME_EXPR, "value AS line"
    ).filter(is_record(header))
    return _parse_records(
        records_df if partitioned else _fail_on_header_mismatch(records_df, header),
        header,
    )

"""Detect malformed data in a table of raw export lines with the standard column layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from nutriq.functions.cells import (
    cell_count,
    cast_features,
    is_record,
    malformed,
    number,
    with_cells,
)
from nutriq.functions.reuse import compute_once
from nutriq.runtime import create_local_df
from nutriq.schema import EXPORT_COLUMNS, FEATURES, HEADER


def parse(lines: DataFrame) -> DataFrame:
    """Parse each `line` into its code and features, flagging data records (`record`) and malformed numbers (`bad`)."""
    cells = with_cells(lines, HEADER).withColumn("record", is_record(HEADER))
    return cells.withColumns(
        {"bad": col("record") & malformed(*FEATURES), **cast_features()}
    ).drop("line")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the export lines that have too few cells, too many cells or a malformed number, with the `reason`."""
    records = with_cells(
        lines.filter(is_record(HEADER)).withColumn("cell_count", cell_count()), HEADER
    )
    reason = (
        when(col("cell_count") < len(EXPORT_COLUMNS), "short")
        .when(col("cell_count") > len(EXPORT_COLUMNS), "long")
        .when(malformed(*FEATURES), "bad_number")
    )
    return records.select(*lines.columns, compute_once(reason.alias("reason"))).filter(
        "reason IS NOT NULL"
    )


def profile_cells(lines: DataFrame) -> DataFrame:
    """Count each feature's empty, malformed, non-finite and finite cells, and report its most frequent malformed value."""
    cells = with_cells(lines.filter(is_record(HEADER)), HEADER).unpivot(
        [], list(FEATURES), "feature", "cell"
    )
    kind = """CASE WHEN cell IS NULL THEN 'empty' WHEN value IS NULL THEN 'bad'
                   WHEN abs(value) < double('Infinity') THEN 'finite' ELSE 'non_finite' END AS kind"""
    parsed = cells.withColumn("value", number("cell"))
    counts = parsed.groupBy(
        "feature", expr(kind), expr("if(value IS NULL, cell, NULL) AS text")
    ).count()
    zero_counts = create_local_df(
        lines.sparkSession, [(f, None, None, 0) for f in FEATURES], counts.schema
    )
    totals = [
        expr(f"sum(if(kind = '{k}', count, 0)) AS {k}_cells")
        for k in ("empty", "bad", "non_finite", "finite")
    ]
    top_bad_cell = expr(
        "min_by(text, struct(-count, text)) FILTER (WHERE kind = 'bad') AS top_bad_cell"
    )
    return counts.unionByName(zero_counts).groupBy("feature").agg(*totals, top_bad_cell)

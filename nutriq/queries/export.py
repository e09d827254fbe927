"""Queries on the raw export, stored as one row per line in `export_lines`."""

from pyspark.sql import DataFrame, SparkSession

from nutriq.operators import export_lines
from nutriq.plans import ingest
from nutriq.queries.sql_parts import RECORDS_CTE, union_per_feature
from nutriq.sources.warehouse import Warehouse


def strict_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only files with no malformed numbers, and report each file's status and first invalid line, if any."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return ingest.stage_valid_files(
        sandbox.read("export_lines"), sandbox.path("staged_export")
    )


STRICT_INGEST_FILES_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_name, count(line_id) AS record_count, count(*) FILTER (bad) AS bad_records,
       min(line_id) FILTER (bad) AS first_bad_line_id, bad_records = 0 AS accepted,
       if(bad_records = 0, record_count, 0) AS staged_rows
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN records USING (file_name)
GROUP BY file_name"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with the wrong field count or a malformed number so they can be fixed upstream."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    return ingest.quarantine_lines(
        sandbox.read("export_lines"), sandbox.path("quarantined_lines")
    )


QUARANTINE_BAD_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, file_name, line,
       CASE WHEN len(cells) < 14 THEN 'short' WHEN len(cells) > 14 THEN 'long' ELSE 'bad_number' END AS reason
FROM records WHERE len(cells) <> 14 OR bad"""


def bad_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, malformed, non-finite and finite cells per feature, and report the most common malformed value."""
    return export_lines.profile_cells(Warehouse(spark, data_dir).read("export_lines"))


BAD_CELL_PROFILE_SQL = f"WITH {RECORDS_CTE}" + union_per_feature("""
SELECT '{0}' AS feature, count(*) - count(cell_{0}) AS empty_cells, count(cell_{0}) - count({0}) AS bad_cells,
       count(*) FILTER (NOT isfinite({0})) AS non_finite_cells, count(*) FILTER (isfinite({0})) AS finite_cells,
       (SELECT cell_{0} FROM records WHERE cell_{0} IS NOT NULL AND {0} IS NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_bad_cell
FROM records""")

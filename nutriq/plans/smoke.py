"""Smoke test for a new cluster that checks distributed computation and a round trip through shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from nutriq.sources import files

RANGE_END = 10_000_000
# Number of synthetic rows for the round-trip check on a cluster that has no data yet.
PROBE_ROWS = 100_000


def _checksums(df: DataFrame, checksum_col: str) -> DataFrame:
    # xxhash64 skips nulls, so also hash each column's null flag to capture their positions.
    return df.select(
        "row_id", xxhash64(*df.columns, *map(isnull, df.columns)).alias(checksum_col)
    )


def changed_rows(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the IDs of rows that differ or exist on only one side. Only IDs and checksums are shuffled."""
    joined_df = _checksums(expected_df, "sent").join(
        _checksums(actual_df, "received"), "row_id", "full"
    )
    return joined_df.filter("NOT sent <=> received").select("row_id")


def check_cluster(staged_df: DataFrame, path: str) -> DataFrame:
    """Write `staged_df` to `path`, read it back, and return a one-row summary.

    The summary holds a distributed sum and the counts of rows read back, distinct codes and changed rows.
    """
    reloaded_df = files.overwrite(staged_df, path)
    counts_df = reloaded_df.selectExpr(
        "count(*) AS row_count", "count(DISTINCT code) AS distinct_codes"
    )
    range_sum_df = staged_df.sparkSession.range(RANGE_END).agg(F.sum("id"))
    changed_count_df = changed_rows(staged_df, reloaded_df).agg(count("*"))
    return counts_df.select(
        range_sum_df.scalar().alias("range_sum"),
        "*",
        changed_count_df.scalar().alias("changed_rows"),
    )

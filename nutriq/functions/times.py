"""Arithmetic on timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in seconds as an exact decimal, independent of the session time zone."""
    return expr(f"CAST({end} - {start} AS decimal(20, 6))")

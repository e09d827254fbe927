"""Find each row's nearest centre without exploding rows, shuffling or leaving the JVM.

`assign_nearest` and `assign_nearest_from_array` add the centre's id as `nearest_id` and its distance as `nearest_gap`.
Null distances are skipped, ties resolve to the first centre, and rows with no non-null distance get nulls.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, size

from nutriq.functions.reuse import compute_once

# Up to this many centres per row are unrolled into generated code. Larger arrays use a slower, interpreted loop.
MAX_WRITTEN_OUT = 48


def assign_nearest(
    rows: DataFrame, distance_exprs: Sequence[str], ids: str
) -> DataFrame:
    """Assign the nearest centre, given one SQL distance expression per centre and a SQL array of their `ids`."""
    # An expression that occurs twice is compiled into its own method. In a single method, a dozen distance expressions
    # would exceed the JVM's JIT compilation size limit and run several times slower.
    args_sql = ", ".join(distance_exprs)
    return _select_nearest(
        rows.selectExpr(
            "*", f"array({args_sql}) AS _gaps", f"least({args_sql}, NULL) AS _least"
        ),
        ids,
    )


def assign_nearest_from_array(
    rows: DataFrame, centres: str, max_centres: int, distance_fn: Callable[[str], str]
) -> DataFrame:
    """Assign the nearest centre from each row's `centres` array of up to `max_centres` structs with a `cluster_id`.

    `distance_fn` maps the SQL expression for a centre to the SQL expression for its distance.
    """
    ids = f"{centres}.cluster_id"
    if 0 < max_centres <= MAX_WRITTEN_OUT:
        return assign_nearest(
            rows,
            [distance_fn(f"get({centres}, {index})") for index in range(max_centres)],
            ids,
        )
    distances_df = rows.withColumn(
        "_gaps", expr(f"transform({centres}, centre -> {distance_fn('centre')})")
    )
    return _select_nearest(distances_df.withColumn("_least", array_min("_gaps")), ids)


def max_array_length(rows: DataFrame, array_col: str) -> int:
    """Return the maximum length of an array column, or 0 for empty input."""
    return rows.agg(F.max(size(array_col))).first()[0] or 0


def _select_nearest(distances_df: DataFrame, ids: str) -> DataFrame:
    nearest_id = expr(
        f"get({ids}, int(array_position(_gaps, _least)) - 1) AS nearest_id"
    )
    return distances_df.select(
        "*", compute_once(nearest_id, expr("_least AS nearest_gap"))
    ).drop("_gaps", "_least")

"""Row numbers, prefix sums, running maxima and consecutive pairs over data too large to sort in one task.

A window without a partition key, or with a hot key, sorts all its rows in one task. These operators range-partition
the rows instead, and use one summary row per partition to carry state forward from earlier partitions.
"""

from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    row_number,
)

from nutriq.operators.skew import (
    find_hot_keys_from_sizes,
    find_hot_keys,
    salt_bucket_count,
)
from nutriq.runtime import materialize


def _sort_into_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort and materialize rows, adding the partition id `_slice` and an id `_place` that is consecutive within it."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _slice", "monotonically_increasing_id() _place"
        )
    )


def _lookup_by_partition(values: dict[int, int | None]) -> Column:
    elements = (
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    )
    return expr(
        "array("
        + ", ".join(f"bigint({'NULL' if v is None else v})" for v in elements)
        + ")[_slice]"
    )


def number_rows(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers from `start`. `order_cols` must have no ties."""
    sorted_df = _sort_into_partitions(df, order_cols)
    offsets = {}
    for partition_id, min_id, size in sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    ):
        offsets[partition_id] = start - min_id
        start += size
    return sorted_df.select(
        (col("_place") + _lookup_by_partition(offsets)).alias(output_col), *df.columns
    )


def _cuts(
    df: DataFrame, key: str, order_col: str, step: int, hot_keys: Mapping[Hashable, int]
) -> DataFrame:
    """Return the start positions (`_starts`) and sort values (`_values`) of each hot key's blocks after the first."""
    num_buckets = salt_bucket_count(key, hot_keys)
    # Unlike a filter on `num_buckets`, this predicate is pushed down to the scan, which can then skip other keys.
    is_hot = col(key).isin([value for value in hot_keys if value is not None]) | (
        isnull(key) & lit(None in hot_keys)
    )
    numbered_df = number_rows(
        df.filter(is_hot).select(key, order_col), [key, order_col], "_number"
    )
    key_ranges = numbered_df.groupBy(key).agg(
        F.min("_number").alias("_first"), count("*").alias("_size")
    )
    key_ranges = key_ranges.withColumn(
        "_length", step * ceil(col("_size") / step / num_buckets)
    )
    indexed_df = numbered_df.join(broadcast(key_ranges), key).withColumn(
        "_at", expr("_number - _first")
    )
    boundaries = indexed_df.filter("_at % _length IN (0, _length - 1)")
    boundaries = boundaries.withColumn(
        "_before", lag(order_col).over(Window.partitionBy(key).orderBy("_at"))
    )
    # Rows are assigned to blocks by value, so a boundary must not split equal values.
    block_starts = boundaries.filter(
        f"_at > 0 AND _at % _length = 0 AND NOT _before <=> {order_col}"
    )
    starts_by_key = block_starts.groupBy(key).agg(
        expr(f"sort_array(collect_list(struct(_at, {order_col}))) AS _cuts")
    )
    return materialize(
        starts_by_key.selectExpr(
            key, "_cuts._at AS _starts", f"_cuts.{order_col} AS _values"
        )
    )


def number_in_blocks(
    df: DataFrame,
    key: str,
    order_col: str,
    step: int,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based `position` by `order_col` within each `key`, and `block`, the start position of the row's block.

    Full rows are shuffled once, by key and block, so grouping by a superset of these needs no further shuffle. A
    non-hot key is a single block. A hot key is split at multiples of `step`; the boundaries are computed from `key`
    and `order_col` alone, and their number depends only on the Spark cluster's size. Passing `key_sizes`, each key's
    estimated `size`, avoids a pass over `df`.
    """
    if hot_keys := (
        find_hot_keys(df, key)
        if key_sizes is None
        else find_hot_keys_from_sizes(key_sizes, key)
    ):
        joined_df = df.join(
            broadcast(_cuts(df, key, order_col, step, hot_keys)), key, "left"
        ).withColumn("_passed", lit(0))
        # Binary search for the number of block boundaries at or before each row.
        stride = max(hot_keys.values())
        while stride := stride // 2:
            boundary_reached = f"get(_values, _passed + {stride - 1}) <= {order_col}"
            joined_df = joined_df.withColumn(
                "_passed", expr(f"_passed + if({boundary_reached}, {stride}, 0)")
            )
        blocks_df = joined_df.select(
            *df.columns, expr("coalesce(get(_starts, _passed - 1), 0) AS block")
        )
    else:
        blocks_df = df.withColumn("block", lit(0).cast("long"))
    window = Window.partitionBy(key, "block").orderBy(order_col)
    return blocks_df.withColumn(
        "position", col("block") + row_number().over(window) - 1
    )


def with_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], **values: Column | str
) -> DataFrame:
    """Add a column per keyword with the exclusive prefix sum of its value, which must be a non-null integer."""
    sorted_df = _sort_into_partitions(df, order_cols)
    sums = sorted(
        sorted_df.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .collect()
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = []
    for name, value in values.items():
        offsets = dict(
            zip(
                (row["_slice"] for row in sums),
                accumulate((row[name] for row in sums), initial=0),
            )
        )
        sum_cols.append(
            (
                coalesce(F.sum(value).over(window), lit(0))
                + _lookup_by_partition(offsets)
            ).alias(name)
        )
    return sorted_df.select(*df.columns, *sum_cols)


def running_max(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the maximum of the integer `value_col` up to and including each row, ignoring nulls."""
    sorted_df = _sort_into_partitions(df, order_cols)
    prefix_maxima, current_max = {}, None
    for partition_id, partition_max in sorted(
        sorted_df.groupBy("_slice").agg(F.max(value_col)).collect()
    ):
        prefix_maxima[partition_id] = current_max
        current_max = max(
            (v for v in (current_max, partition_max) if v is not None), default=None
        )
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.select(
        *df.columns,
        greatest(
            F.max(value_col).over(window), _lookup_by_partition(prefix_maxima)
        ).alias(output_col),
    )


def consecutive_pairs(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Pair each row with the next row of the same `key`, whose columns are added as `next_<name>`.

    Rows are ordered by `order_col`, which must be non-null, and rows without a successor are dropped. Non-hot keys
    use a window. Hot keys are numbered across many tasks and self-joined on adjacent row numbers.
    """

    def pair_by_window(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(order_col)
        next_cols = {
            f"next_{name}": lead(name).over(window)
            for name in df.columns
            if name != key
        }
        return subset_df.withColumns(next_cols).filter(f"next_{order_col} IS NOT NULL")

    def pair_by_self_join(subset_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(subset_df, [key, order_col], "_number")
        next_df = numbered_df.selectExpr(
            "_number - 1 AS _number", *[f"{name} AS next_{name}" for name in df.columns]
        )
        return (
            numbered_df.join(next_df, "_number")
            .filter(f"{key} <=> next_{key}")
            .drop("_number", f"next_{key}")
        )

    if not (hot_keys := find_hot_keys(df, key)):
        return pair_by_window(df)
    is_hot = salt_bucket_count(key, hot_keys) > 1
    return pair_by_window(df.filter(~is_hot)).unionByName(
        pair_by_self_join(df.filter(is_hot))
    )

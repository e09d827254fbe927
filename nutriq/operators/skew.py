"""Hot key detection and salting for skewed joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing downstream
reuses the join's partitioning. Most joins here have an aggregation on one side or downstream, so hot keys are
salted explicitly. The choice of hot keys affects only the partitioning, never the result.
"""

import math
from collections.abc import Hashable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from nutriq.errors import PreconditionError
from nutriq.runtime import broadcast_threshold, estimated_bytes, shuffle_partitions
from nutriq.schema import DEFAULT_SEED

# A key with fewer rows than this fits in a single task, regardless of its share of the data.
HOT_KEY_MIN_ROWS = 20_000
# Fraction of rows sampled to estimate key frequencies.
PROBE_FRACTION = 0.002
# Salt buckets are hash-partitioned across tasks. This many per task keeps the load roughly balanced.
PARTS_PER_TASK = 16

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def find_hot_keys(
    rows: DataFrame, key: str, sizes: DataFrame | None = None
) -> dict[Hashable, int]:
    """Map each value of `key` that would fill over a quarter of a shuffle partition to its salt bucket count.

    There are at most four hot keys per shuffle partition, regardless of data size. Null can be a hot key. Passing
    `sizes`, with each key's approximate `size`, avoids scanning `rows`.
    """
    if sizes is None:
        sample = rows.select(key).sample(PROBE_FRACTION, DEFAULT_SEED)
        sizes = sample.groupBy(key).agg((F.count("*") / PROBE_FRACTION).alias("size"))
    return find_hot_keys_from_sizes(sizes, key)


def find_hot_keys_from_sizes(sizes: DataFrame, key: str) -> dict[Hashable, int]:
    """Find hot keys from a precomputed `size` per key. See `find_hot_keys`."""
    load = try_divide("size", sizes.agg(F.sum("size")).scalar()) * shuffle_partitions(
        sizes.sparkSession
    )
    candidates = sizes.filter(col("size") >= HOT_KEY_MIN_ROWS)
    hot_keys = (
        candidates.select(key, load.alias("load")).filter("load > 0.25").collect()
    )
    return {
        row[key]: 2 ** math.ceil(math.log2(PARTS_PER_TASK * row.load))
        for row in hot_keys
    }


def can_be_hot(size: int) -> bool:
    """Return whether a key with `size` rows is large enough to qualify as a hot key."""
    return size >= HOT_KEY_MIN_ROWS


def sampled_key(key: str, hash_col: str) -> Column:
    """Return `key` for a `PROBE_FRACTION` sample of rows, chosen by hashing `key` and `hash_col`, and null otherwise.

    An existing count aggregation can also group by this column to produce the input for `estimate_key_sizes`.
    """
    is_sampled = pmod(xxhash64(key, hash_col), round(1 / PROBE_FRACTION)) == 0
    return when(is_sampled, col(key)).alias(key)


def estimate_key_sizes(counts: DataFrame, key: str) -> DataFrame:
    """Estimate the `size` of each non-null key from the `count` of rows grouped by `sampled_key`."""
    return (
        counts.filter(isnotnull(key))
        .groupBy(key)
        .agg((F.sum("count") / PROBE_FRACTION).alias("size"))
    )


def salt_bucket_count(key: str, hot_keys: Mapping[Hashable, int]) -> Column:
    """Return the salt bucket count that `find_hot_keys` assigned to a row's key, or 1 if the key is not hot.

    Bucket counts are powers of two, so a few set lookups cover any number of hot keys.
    """
    num_buckets = when(isnull(key), hot_keys.get(None, 1))
    for count in sorted(set(hot_keys.values())):
        num_buckets = num_buckets.when(
            col(key).isin([value for value in hot_keys if hot_keys[value] == count]),
            count,
        )
    return num_buckets.otherwise(1)


def hash_salt(parts: Column, hash_col: str) -> Column:
    """Assign each row to one of `parts` salt buckets by hashing `hash_col`, so task retries are deterministic."""
    return pmod(xxhash64(hash_col), parts).cast("int")


def explode_salts(parts: Column) -> Column:
    """Replicate a row once for each of its key's `parts` salt buckets."""
    return explode(sequence(lit(0), parts - 1))


def _salt_join_sides(
    skewed: DataFrame, replicated: DataFrame, parts: Column, hash_col: str, salt: str
) -> tuple[DataFrame, DataFrame]:
    return skewed.withColumn(salt, hash_salt(parts, hash_col)), replicated.withColumn(
        salt, explode_salts(parts)
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    spread_lookup_by: str | None = None,
    profile: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, key, how)`, salting the hot keys of `rows` to distribute them across tasks.

    `spread_by` is the column hashed for the salt, and should distinguish rows that share a key. If the lookup can
    also be skewed, pass its equivalent column as `spread_lookup_by` (inner joins only). `profile` is a cheaper
    DataFrame with the same key distribution as `rows`, such as its source table. If `sizes` provides each key's
    approximate `size`, neither `rows` nor `profile` is sampled.

    The lookup's size determines the join strategy. Within the session's broadcast threshold, `rows` needs no shuffle
    or salting. If each lookup partition is within that threshold, a shuffle hash join avoids sorting `rows`.
    Otherwise, a sort-merge join is used, spilling as needed.
    """
    if how not in _JOIN_TYPES or (spread_lookup_by and how != "inner"):
        raise PreconditionError(f"salting would change the result of a {how} join")
    lookup_bytes = estimated_bytes(lookup)
    threshold = broadcast_threshold(rows.sparkSession)
    if lookup_bytes <= threshold:
        return rows.join(lookup, key, how)
    hot_keys = find_hot_keys(rows if profile is None else profile, key, sizes)
    lookup_hot_keys = find_hot_keys(lookup, key) if spread_lookup_by else {}
    salt_cols = []
    if hot_keys:
        rows, lookup = _salt_join_sides(
            rows, lookup, salt_bucket_count(key, hot_keys), spread_by, "_salt"
        )
        salt_cols.append("_salt")
    if lookup_hot_keys:
        lookup, rows = _salt_join_sides(
            lookup,
            rows,
            salt_bucket_count(key, lookup_hot_keys),
            spread_lookup_by,
            "_lookup_salt",
        )
        salt_cols.append("_lookup_salt")
    if lookup_bytes <= threshold * shuffle_partitions(rows.sparkSession):
        lookup = lookup.hint("shuffle_hash")
    return rows.join(lookup, [key, *salt_cols], how).drop(*salt_cols)

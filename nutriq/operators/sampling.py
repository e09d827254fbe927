"""Sample sizing and deterministic sampling for training.

Rows are sampled by a seeded hash of the product code rather than by a random number generator. Samples are therefore
independent of partitioning and row order, and a retried task selects the same rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, md5, substring, xxhash64

from nutriq.errors import PreconditionError
from nutriq.functions.rules import finite_or_null
from nutriq.operators.profiling import STANDARD_DEVIATION, aggregate_per_feature
from nutriq.runtime import materialize
from nutriq.schema import DEFAULT_SEED, FEATURES

# Spark's default heap layout: after reserved memory, 60% is unified memory, half of which is storage memory.
RESERVED_MB = 300
CACHE_PERCENT = 30
# Seven doubles, held in three representations during training, with 4x overhead.
BYTES_PER_ROW = len(FEATURES) * 8 * 3 * 4
# Oversampling factor, so that a Bernoulli sample rarely falls short of its target size.
HEADROOM = 1.1
UNLIMITED = ("all", 2**63 - 1)

# Maximum number of rows to sort in a single task when searching for the sample cutoff.
MAX_SORTED_ROWS = 20_000
_HEX_DIGITS_PER_PASS = 3


@dataclass(frozen=True)
class ResourceBudget:
    """CPU, memory and row limits for training. A field left as None imposes no limit."""

    cores: int | None = None
    memory_mb: int | None = None
    max_rows: int | None = None
    rows_per_core: int = 50_000

    def __post_init__(self) -> None:
        if any(
            value is not None and value < 1
            for value in (self.cores, self.max_rows, self.rows_per_core)
        ):
            raise PreconditionError(
                "the row ceiling, the cores and the rows per core must each be at least 1"
            )
        if self.memory_mb is not None and self.memory_mb <= RESERVED_MB:
            raise PreconditionError(
                f"memory must exceed the {RESERVED_MB} MB that Spark reserves"
            )

    def tightest_limit(self) -> tuple[str, int]:
        """Return the name and row count of the smallest limit (the first on ties), or `UNLIMITED` if none is set."""
        cache_bytes = (
            self.memory_mb
            and (self.memory_mb - RESERVED_MB) * 2**20 * CACHE_PERCENT // 100
        )
        limits = {
            "cpu": self.cores and self.cores * self.rows_per_core,
            "memory": cache_bytes and cache_bytes // BYTES_PER_ROW,
            "max_rows": self.max_rows,
        }
        return min(
            (limit for limit in limits.items() if limit[1]),
            key=lambda limit: limit[1],
            default=UNLIMITED,
        )


def sample_sizes(totals: DataFrame, budgets: Iterable[ResourceBudget]) -> DataFrame:
    """Compute the sample size, limiting factor and sampling fraction for each `total_rows` value and budget."""
    limits_sql = ", ".join(
        "struct({} AS cores, {} AS memory_mb, '{}' AS label, {}L AS ceiling)".format(
            budget.cores or "NULL", budget.memory_mb or "NULL", *budget.tightest_limit()
        )
        for budget in budgets
    )
    return totals.selectExpr(f"inline(array({limits_sql}))", "total_rows").selectExpr(
        "cores",
        "memory_mb",
        "total_rows",
        "least(total_rows, ceiling) AS target_rows",
        "if(total_rows <= ceiling, 'all', label) AS limited_by",
        f"least(1D, try_divide({HEADROOM}D * least(total_rows, ceiling), total_rows)) AS draw_fraction",
    )


def default_sample_size(total: int) -> int:
    """Return the default sample size: 10% of `total`, rounded up."""
    return -(-total // 10)


def _in_bottom_k(rows: DataFrame, digest: Column, k: int, total: int) -> Column:
    """Return a predicate matching the `k` rows with the smallest hexadecimal `digest`, breaking ties by code.

    `orderBy().limit(k)` would send the whole sample through a single task. Instead, histograms of the digest
    prefixes narrow down the cutoff, and only the few rows around it are sorted.
    """
    if not 0 < k < total:
        return lit(k > 0)
    sort_key = concat(digest, "code")
    candidates = rows.select(sort_key.alias("key"))
    prefix_length = 0
    while total > MAX_SORTED_ROWS and prefix_length < 4 * _HEX_DIGITS_PER_PASS:
        if prefix_length:
            candidates = materialize(candidates)
        prefix_length += _HEX_DIGITS_PER_PASS
        for prefix, total in sorted(
            candidates.groupBy(substring("key", 1, prefix_length)).count().collect()
        ):
            if k <= total:
                candidates = candidates.filter(col("key").startswith(prefix))
                break
            k -= total
    return sort_key <= candidates.orderBy("key").limit(k).agg(F.max("key")).first()[0]


def in_exact_sample(
    products: DataFrame, sample_size: int, total: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate matching exactly `min(sample_size, total)` of the `total` products.

    Codes must be unique. A smaller sample is a subset of a larger one. `products` is scanned twice.
    """
    return _in_bottom_k(
        products, md5(concat(lit(f"{seed}:"), "code")), sample_size, total
    )


def bernoulli_sample(
    products: DataFrame, sample_size: int, total: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample products with probability slightly above `sample_size / total`, then randomly drop any excess."""
    digest = lpad(F.hex(xxhash64(lit(seed), "code")), 16, "0")
    sampled = products
    if HEADROOM * sample_size < total:
        sampled = products.filter(
            digest < f"{int(HEADROOM * sample_size / total * 2**64):016X}"
        )
    return sampled.filter(_in_bottom_k(sampled, digest, sample_size, sampled.count()))


def compare_sample_stats(products: DataFrame, in_sample: Column) -> DataFrame:
    """Compute the count, mean and standard deviation of each feature's finite values, overall and in the sample."""
    finite_values = products.select(
        in_sample.alias("drawn"), *map(finite_or_null, FEATURES)
    )
    with_sample = finite_values.selectExpr(
        *FEATURES, *[f"if(drawn, {f}, NULL) AS drawn_{f}" for f in FEATURES]
    )
    aggregates = {}
    for scope, column in (("clean", "{0}"), ("sample", "drawn_{0}")):
        aggregates[f"{scope}_count"] = f"count({column})"
        aggregates[f"{scope}_mean"] = f"avg({column})"
        aggregates[f"{scope}_std"] = (
            f"if(count({column}) > 1, {STANDARD_DEVIATION.format(column)}, NULL)"
        )
    return aggregate_per_feature(with_sample, **aggregates)

"""K-means over a `vector` column of equal-length arrays of finite doubles.

A single seeded fit uses Spark ML, which supports neither custom initial centres nor sharing passes over the data
between models. `refine_centres` and `evaluate` support both. Each task aggregates its points into a few sums per
centre, so a pass transfers the same small amount of data regardless of point count or cluster size, and a sweep
over eight values of k scans the points as often as a single fit does.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from nutriq.errors import NoRows, PreconditionError
from nutriq.functions import blocks
from nutriq.functions.geometry import literal
from nutriq.runtime import limit_partitions
from nutriq.schema import DEFAULT_SEED

MAX_ITERATIONS = 20
# A fit has converged once no centre moves farther than this.
TOLERANCE = 1e-4
# A sweep is initialized with this many fine-grained clusters per cluster of its largest k.
FINE_CLUSTERS_PER_CENTRE = 8
# Above this partition count, partial sums are merged by a shuffle before being collected to the driver.
MAX_COLLECTED_PARTITIONS = 256


@dataclass(frozen=True)
class FitResult:
    """Fitted centres, one per row, and the number of iterations run."""

    centres: np.ndarray
    iterations: int


@dataclass(frozen=True)
class ClusterMetrics:
    """Per-cluster point counts and squared errors, and the mean silhouette where defined."""

    sizes: list[int]
    squared_errors: list[float]
    silhouette: float | None = None


def filter_valid_vectors(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Keep rows whose array `column` has exactly `width` elements, all finite, and rename it to `vector`."""
    valid_df = rows.filter(
        f"size({column}) = {width} AND forall({column}, x -> abs(x) < double('Infinity'))"
    )
    return valid_df.withColumn(
        column, col(column).cast("array<double>")
    ).withColumnRenamed(column, "vector")


def fit_seeded(
    vectors: DataFrame,
    k: int,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
    at_least: int | None = None,
) -> tuple[np.ndarray, list[int]]:
    """Fit `k` clusters with Spark ML, and return the centres and cluster sizes.

    Initialization can yield too few centres when a few vectors make up most rows. The fit is then retried with more
    init steps, so there are `at_least` centres (by default `k`) unless there are fewer distinct vectors.
    """
    if k < 2:
        raise PreconditionError("k-means needs at least two clusters")
    features = vectors.select(array_to_vector("vector").alias("features"))
    # Setting the solver explicitly avoids the pass over the data that Spark ML would make to choose one.
    estimator = KMeans(
        k=k, seed=seed, maxIter=max_iterations, tol=TOLERANCE, solver="row"
    )
    model = estimator.fit(features)
    min_centres = at_least or k
    if len(model.clusterCenters()) < min_centres:
        min_centres = vectors.select("vector").distinct().limit(min_centres).count()
        while (
            len(model.clusterCenters()) < min_centres
            and estimator.getInitSteps() < 2 * min_centres
        ):
            model = estimator.setInitSteps(2 * estimator.getInitSteps()).fit(features)
    centres = np.array(model.clusterCenters())
    return centres, model.summary.clusterSizes[: len(centres)]


def first_distinct_vectors(vectors: DataFrame, order_col: str, k: int) -> np.ndarray:
    """Return the first `k` distinct vectors ordered by `order_col`, or as many as exist."""
    seen: dict[tuple[float, ...], None] = {}
    while len(seen) < k:
        seen_sql = ", ".join(
            f"array({', '.join(map(literal, vector))})" for vector in seen
        )
        unseen_df = (
            vectors.filter(f"NOT array_contains(array({seen_sql}), vector)")
            if seen
            else vectors
        )
        batch = (
            limit_partitions(unseen_df).orderBy(order_col).select("vector").take(4 * k)
        )
        if not batch:
            break
        seen.update(dict.fromkeys(tuple(row.vector) for row in batch))
    return np.array(list(seen)[:k])


def sweep_starts(
    vectors: DataFrame, ks: Sequence[int], seed: int = DEFAULT_SEED
) -> list[np.ndarray]:
    """Return initial centres for each k by merging one fine-grained clustering pairwise with Ward's criterion."""
    centres, sizes = fit_seeded(
        vectors,
        FINE_CLUSTERS_PER_CENTRE * max(ks),
        seed,
        max_iterations=1,
        at_least=max(ks),
    )
    weights = np.maximum(sizes, 1.0)
    centres_by_k = {}
    for k in sorted(ks, reverse=True):
        while len(centres) > k:
            merge_costs = blocks.squared_distances(centres.T, centres) / np.add.outer(
                1 / weights, 1 / weights
            )
            np.fill_diagonal(merge_costs, np.inf)
            pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
            merged_centre = np.average(centres[pair], axis=0, weights=weights[pair])
            centres = np.vstack([np.delete(centres, pair, axis=0), merged_centre])
            weights = np.append(np.delete(weights, pair), weights[pair].sum())
        centres_by_k[k] = centres
    return [centres_by_k[k] for k in ks]


@contextmanager
def packed(vectors: DataFrame) -> Iterator[DataFrame]:
    """Yield cached vector blocks for `refine_centres`, `evaluate_clusters` and `evaluate`.

    Blocks lost from the cache are recomputed.
    """
    cached_df = (
        vectors.select("vector")
        .mapInArrow(blocks.pack, "width bigint, block binary")
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _one_pass(
    points: DataFrame, measure: Callable, models: list[tuple], sizes: Sequence[int]
) -> list[np.ndarray]:
    """Sum `measure` over all blocks, for all models at once. `sizes` is the length of each model's result."""
    sum_partition = partial(
        blocks.add_up, partial(blocks.for_each_model, measure, models)
    )
    partial_sums = points.mapInArrow(sum_partition, "sums array<double>")
    total = np.zeros(sum(sizes))
    if points.rdd.getNumPartitions() <= MAX_COLLECTED_PARTITIONS:
        for row in partial_sums.collect():
            total += row.sums
    else:
        for position, value in (
            partial_sums.select(posexplode("sums")).groupBy("pos").sum("col").collect()
        ):
            total[position] = value
    return np.split(total, np.cumsum(sizes)[:-1])


def _compute_cluster_stats(
    points: DataFrame, centres: Sequence[np.ndarray], divisors: Sequence
) -> list[tuple[np.ndarray, ...]]:
    """Return each model's cluster sizes, squared errors and means. An empty cluster uses its centre as its mean."""
    models = [
        (scale, (model_centres,)) for scale, model_centres in zip(divisors, centres)
    ]
    totals = _one_pass(
        points, blocks.moments, models, [c.size + 2 * len(c) for c in centres]
    )
    stats = []
    for model_centres, total in zip(centres, totals):
        sums = total.reshape(len(model_centres), -1)
        sizes = sums[:, :1]
        stats.append(
            (
                sums[:, 0],
                sums[:, 1],
                np.where(sizes > 0, sums[:, 2:] / np.maximum(sizes, 1), model_centres),
            )
        )
    return stats


def refine_centres(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
) -> list[FitResult]:
    """Run Lloyd's algorithm on `packed` points from each set of initial centres, sharing one pass per iteration."""
    fits = [FitResult(np.array(centres, dtype=float), 0) for centres in initial_centres]
    active = list(range(len(fits)))
    for iteration in range(1, max_iterations + 1):
        prev_centres = {index: fits[index].centres for index in active}
        for index, (_, _, means) in zip(
            active,
            _compute_cluster_stats(
                points, list(prev_centres.values()), [None] * len(active)
            ),
        ):
            fits[index] = FitResult(means, iteration)
        active = [
            i
            for i in active
            if np.linalg.norm(fits[i].centres - prev_centres[i], axis=1).max()
            > TOLERANCE
        ]
        if not active:
            break
    return fits


def evaluate_clusters(points: DataFrame, centres: np.ndarray) -> ClusterMetrics:
    """Compute cluster sizes and squared errors for `centres` on `packed` points in one pass."""
    [(sizes, errors, _)] = _compute_cluster_stats(points, [np.asarray(centres)], [None])
    return ClusterMetrics(sizes.astype(int).tolist(), errors.tolist())


def evaluate(
    points: DataFrame, centres: Sequence[np.ndarray], divisors: Sequence | None = None
) -> list[ClusterMetrics]:
    """Evaluate several models on `packed` points in two passes, with optional per-model scaling `divisors`.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the cluster's
    mean squared radius, so the exact silhouette needs no pairwise distances.
    """
    centres = [np.asarray(model_centres) for model_centres in centres]
    scales = (
        [None] * len(centres)
        if divisors is None
        else [np.asarray(scale) for scale in divisors]
    )
    stats = _compute_cluster_stats(points, centres, scales)
    models = []
    for scale, model_centres, (sizes, errors, means) in zip(scales, centres, stats):
        variances = np.maximum(
            errors / np.maximum(sizes, 1)
            - np.square(means - model_centres).sum(axis=1),
            0,
        )
        models.append((scale, (model_centres, sizes, means, variances)))
    totals = _one_pass(points, blocks.silhouette_sum, models, [1] * len(models))
    return [
        ClusterMetrics(
            sizes.astype(int).tolist(),
            errors.tolist(),
            float(total[0] / sizes.sum()) if np.count_nonzero(sizes) > 1 else None,
        )
        for (sizes, errors, _), total in zip(stats, totals)
    ]


def best_k(silhouettes: dict[int, float | None]) -> int | None:
    """Return the k with the highest silhouette, or the smallest such k on ties. Rounding errors count as ties."""
    candidates = [
        (-round(score, 12), k) for k, score in silhouettes.items() if score is not None
    ]
    return min(candidates)[1] if candidates else None


def with_nearest_centre(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Replace `vector` with the `cluster_id` of the nearest centre and the `squared_distance` to it."""
    template_df = vectors.drop("vector").selectExpr(
        "*", "0 AS cluster_id", "0D AS squared_distance"
    )
    return vectors.mapInArrow(
        partial(blocks.label, centres), template_df.schema.toNullable()
    )


def fit_predict_from_first_k(vectors: DataFrame, order_col: str, k: int) -> DataFrame:
    """Fit from the first `k` distinct vectors by `order_col`, and label every row using `with_nearest_centre`."""
    initial_centres = first_distinct_vectors(vectors, order_col, k)
    if not len(initial_centres):
        raise NoRows("there are no vectors to cluster")
    with packed(vectors) as points:
        [fit_result] = refine_centres(points, [initial_centres])
    return with_nearest_centre(vectors, fit_result.centres)

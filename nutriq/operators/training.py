"""Model training and evaluation on product points. Each function scans its input several times."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr

from nutriq.errors import NoRows, PreconditionError
from nutriq.model import Model, Scaler
from nutriq.operators import kmeans, scaling, silhouette
from nutriq.operators.kmeans import ClusterMetrics
from nutriq.operators.scoring import assign
from nutriq.runtime import run_concurrently
from nutriq.schema import DEFAULT_SEED

# Default range of k to sweep: K_MIN inclusive, K_MAX exclusive.
K_MIN, K_MAX = 2, 10


@dataclass(frozen=True)
class Candidate:
    """A model and its evaluation metrics."""

    model: Model
    quality: ClusterMetrics
    iterations: int | None = None


def _fit_scaler(points: DataFrame) -> Scaler:
    scaler = scaling.fit(points)
    if not scaler.point_count:
        raise NoRows(
            "no product has seven finite features; publish features before training"
        )
    return scaler


def fit(
    points: DataFrame, k: int, seed: int = DEFAULT_SEED, scaler: Scaler | None = None
) -> Model:
    """Fit a model with `k` clusters, first fitting a scaler if none is given."""
    scaler = scaler or _fit_scaler(points)
    centres, _ = kmeans.fit_seeded(scaling.with_vector(points, scaler), k, seed)
    return Model.of(scaler, centres)


def evaluate_model(points: DataFrame, model: Model) -> Candidate:
    """Compute each cluster's point count and sum of squared errors in a single pass."""
    clusters = (
        assign(points, model)
        .groupBy("cluster_id")
        .agg(count("*"), F.sum(F.pow("distance", 2)))
    )
    stats_by_cluster = {
        cluster_id: (size, error) for cluster_id, size, error in clusters.collect()
    }
    sizes, errors = zip(
        *[
            stats_by_cluster.get(cluster_id, (0, 0.0))
            for cluster_id in model.cluster_ids
        ]
    )
    return Candidate(model, ClusterMetrics(list(sizes), list(errors)))


def sweep(
    points: DataFrame,
    k_values: Sequence[int] = range(K_MIN, K_MAX),
    seed: int = DEFAULT_SEED,
) -> dict[int, Candidate]:
    """Fit the scaler, then fit and evaluate a model for every k."""
    if not k_values or min(k_values) < 2:
        raise PreconditionError("a sweep needs at least one k, and no k below 2")
    scaler = _fit_scaler(points)
    vectors = scaling.with_vector(points, scaler)
    with kmeans.packed(vectors) as blocks:
        # Centre initialisation does not use the blocks, so materialize them concurrently.
        initial_centres, _ = run_concurrently(
            points.sparkSession,
            partial(kmeans.sweep_starts, vectors, k_values, seed),
            blocks.count,
        )
        results = kmeans.refine_centres(blocks, initial_centres)
        all_metrics = kmeans.evaluate(blocks, [result.centres for result in results])
    return {
        k: Candidate(Model.of(scaler, result.centres), metrics, result.iterations)
        for k, result, metrics in zip(k_values, results, all_metrics)
    }


def select_best_k(candidates: dict[int, Candidate]) -> int | None:
    """Return the k with the highest silhouette score, or None if no model has at least two non-empty clusters."""
    return kmeans.best_k(
        {k: candidate.quality.silhouette for k, candidate in candidates.items()}
    )


def refit(points: DataFrame, model: Model) -> Candidate:
    """Refit a model on `points`, warm-starting from its centres and keeping its scaler and cluster ids."""
    with kmeans.packed(scaling.with_vector(points, model.scaler)) as blocks:
        [result] = kmeans.refine_centres(blocks, [model.centres])
        metrics = kmeans.evaluate_clusters(blocks, result.centres)
    return Candidate(
        Model.of(model.scaler, result.centres, model.cluster_ids),
        metrics,
        result.iterations,
    )


def fit_from_first_points(points: DataFrame, k: int) -> Candidate:
    """Fit a model deterministically, using the first `k` distinct points by product id as initial centres."""
    scaler = _fit_scaler(points)
    return refit(
        points,
        Model.of(
            scaler,
            kmeans.first_distinct_vectors(
                scaling.with_vector(points, scaler), "product_id", k
            ),
        ),
    )


def evaluate_models(points: DataFrame, models: Sequence[Model]) -> list[Candidate]:
    """Evaluate fitted models on `points`, each with its own scaler, in two passes shared by all models."""
    if not models:
        return []
    with kmeans.packed(scaling.with_vector(points)) as blocks:
        all_metrics = kmeans.evaluate(
            blocks, [m.centres for m in models], [m.scaler.divisors for m in models]
        )
    return [Candidate(model, metrics) for model, metrics in zip(models, all_metrics)]


def mean_silhouette(labelled: DataFrame, scaler: Scaler) -> float | None:
    """Return the mean silhouette of any `cluster_id` assignment after scaling, or None if there is only one cluster."""
    members = scaling.with_vector(labelled, scaler).select("cluster_id", "vector")
    return silhouette.score_vectors(members).agg(avg("silhouette")).first()[0]


def compute_seed_stability(
    points: DataFrame, k: int, seeds: tuple[int, int, int]
) -> DataFrame:
    """Cluster with three seeds, marking a point stable if its labels are the most common within its first cluster."""
    scaler = _fit_scaler(points)
    models = run_concurrently(
        points.sparkSession, *[partial(fit, points, k, seed, scaler) for seed in seeds]
    )
    label_cols = ("cluster_a", "cluster_b", "cluster_c")
    labelled = points
    for label_col, model in zip(label_cols, models, strict=True):
        labelled = (
            assign(labelled, model)
            .drop("distance")
            .withColumnRenamed("cluster_id", label_col)
        )
    mode_expr = expr("min(struct(-count, cluster_b, cluster_c)) AS usual")
    # One row per cluster of the first model, so at most k rows are broadcast.
    most_common_labels = (
        labelled.groupBy(*label_cols).count().groupBy("cluster_a").agg(mode_expr)
    )
    return labelled.join(broadcast(most_common_labels), "cluster_a", "left").selectExpr(
        "code",
        *label_cols,
        "cluster_b = usual.cluster_b AND cluster_c = usual.cluster_c AS is_stable"
    )

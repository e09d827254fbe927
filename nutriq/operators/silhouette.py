"""Exact silhouette scores under squared Euclidean distance, computed without pairwise distances.

A point's mean squared distance to a cluster equals its squared distance to the cluster's mean plus the cluster's
variance. A single aggregation summarises the clusters, and each point is then compared only with those summaries.
"""

import math
from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from nutriq.functions import blocks
from nutriq.functions.geometry import feature_fields, squared_distance
from nutriq.functions.reuse import compute_once
from nutriq.model import Scaler
from nutriq.operators import nearest, scaling
from nutriq.operators.skew import (
    explode_salts,
    find_hot_keys_from_sizes,
    hash_salt,
    salt_bucket_count,
)
from nutriq.runtime import broadcast_threshold, materialize, shuffle_partitions
from nutriq.schema import FEATURES

# Approximate maximum number of cluster summaries that `score_vectors` sends to its tasks in each pass.
CLUSTERS_PER_PASS = 1000
# Approximate maximum number of cluster summaries per partition in `score_runs`. Building them takes about 10 MB.
CLUSTERS_PER_TASK = 20_000

# A summary holds the feature means, an id, a size and a variance, plus two words of overhead as an array element.
_SUMMARY_BYTES = 8 * (len(FEATURES) + 5)
# A partial aggregation buffer holds seven values for each value in a member row.
_MEMBERS_PER_PARTIAL_SUMMARY = 7

_UNSCALED = Scaler((1.0,) * len(FEATURES))

# Constant values get an exact mean and zero variance, so that duplicate points stay at distance 0 from each other.
_MEAN = "if(min({0}) < max({0}), avg({0}), min({0}))"
_VARIANCE = "if(min({0}) < max({0}), var_pop({0}), 0D)"
# `within` is null for a singleton cluster, and `between` is null if there is no other cluster.
_SILHOUETTE = """CASE WHEN between IS NULL THEN NULL
    WHEN within != between THEN (between - within) / greatest(within, between) ELSE 0D END AS silhouette"""


def _mean_squared_distance_sql(cluster: str) -> str:
    """Return SQL for a row's mean squared distance to the points of a cluster, given the cluster's summary."""
    return (
        f"({squared_distance(FEATURES, feature_fields(cluster))} + {cluster}.variance)"
    )


def _summarise_clusters_by_run(members: DataFrame, counted: str) -> DataFrame:
    """Collect each cluster's size, variance and mean into one `clusters` array per run, of length k."""
    summaries = members.groupBy("cluster_id", "run_id").agg(
        count(counted).alias("size"),
        expr(" + ".join(map(_VARIANCE.format, FEATURES))).alias("variance"),
        *[expr(_MEAN.format(feature)).alias(feature) for feature in FEATURES],
    )
    summary_array = sort_array(
        collect_list(struct("cluster_id", "size", "variance", *FEATURES))
    )
    return summaries.groupBy("run_id").agg(summary_array.alias("clusters"))


def _with_silhouette(members: DataFrame, max_k: int) -> DataFrame:
    """Add `silhouette` and `nearest_other` to members joined to their run's `clusters` (at most `max_k` elements)."""

    def distance_to_other_cluster(cluster: str) -> str:
        return f"if({cluster}.cluster_id != cluster_id, {_mean_squared_distance_sql(cluster)}, NULL)"

    own_cluster = expr(
        "element_at(clusters, int(array_position(clusters.cluster_id, cluster_id)))"
    )
    with_nearest = nearest.assign_nearest_from_array(
        members, "clusters", max_k, distance_to_other_cluster
    ).withColumn("own", own_cluster)
    within_sql = f"try_divide({_mean_squared_distance_sql('own')} * own.size, own.size - 1) AS within"
    distances = with_nearest.selectExpr(
        "*", within_sql, "nearest_gap AS between", "nearest_id AS nearest_other"
    )
    return distances.selectExpr("*", _SILHOUETTE)


def _run_sizes(counts: DataFrame) -> DataFrame:
    """Return each run's row count (`size`) and cluster count (`k`)."""
    clusters = counts.groupBy("run_id", "cluster_id").agg(F.sum("count").alias("count"))
    return materialize(
        clusters.groupBy("run_id").agg(
            F.sum("count").alias("size"), count("*").alias("k")
        )
    )


def _repartition_by_run(members: DataFrame, cluster_count: int) -> DataFrame:
    """Repartition by run, using more partitions than the session default if there are many clusters to summarise."""
    num_partitions = math.ceil(cluster_count / CLUSTERS_PER_TASK)
    if num_partitions > shuffle_partitions(members.sparkSession):
        return members.repartition(num_partitions, "run_id")
    return members.repartition("run_id")


def _should_broadcast_summaries(
    spark: SparkSession, cluster_count: int, member_count: int, point_count: int
) -> bool:
    """Return whether the summaries fit in a broadcast that moves less data than shuffling the members.

    Broadcasting costs one partial summary per cluster per task, plus extra scans of the points for the members' join.
    """
    aggregation_cost = (
        cluster_count * shuffle_partitions(spark) * _MEMBERS_PER_PARTIAL_SUMMARY
    )
    return (
        cluster_count * _SUMMARY_BYTES <= broadcast_threshold(spark)
        and aggregation_cost + point_count < member_count
    )


def score_runs(
    members: DataFrame,
    counts: DataFrame | None = None,
    with_codes: bool = True,
    scaler: Scaler = _UNSCALED,
) -> DataFrame:
    """Compute each prediction's `silhouette` and `nearest_other` cluster, scoring every run independently.

    `members` holds predictions joined to their features. Both outputs are null for a run with a single cluster.
    Passing `counts` avoids a scan of `members`. It needs one or more rows per run and cluster, whose `count` values
    sum to the approximate cluster size. `scaler`, fitted on the source points, is applied only after the shuffles,
    because the short decimals on nutrition labels compress better than scaled values.

    A regular run is shuffled to a single task, which both summarises and scores it. Large runs are not shuffled, and
    their summaries are broadcast instead. If broadcasting is too costly, all runs are shuffled and large ones salted.

    The aggregation and the scoring reuse one shuffle only if they read the same columns, so callers that do not need
    product codes should pass `with_codes=False`.
    """
    sizes = _run_sizes(
        members.groupBy("run_id", "cluster_id").count() if counts is None else counts
    )
    hot_keys = find_hot_keys_from_sizes(sizes, "run_id")
    is_large = col("run_id").isin([run_id for run_id in hot_keys if run_id is not None])
    totals = sizes.agg(
        F.max("k"),
        F.sum("k"),
        F.sum(when(is_large, sizes.k)),
        F.sum(when(is_large, sizes.size)),
    )
    max_k, total_clusters, large_run_clusters, large_run_members = (
        total or 0 for total in totals.first()
    )
    keys = ["run_id", "code"] if with_codes else ["run_id"]
    summarise = partial(_summarise_clusters_by_run, counted=keys[-1])
    num_buckets = salt_bucket_count("run_id", hot_keys)

    def join_and_score(
        df: DataFrame, summaries: DataFrame, *join_keys: str
    ) -> DataFrame:
        scored = _with_silhouette(df.join(summaries, list(join_keys), "left"), max_k)
        return scored.select(
            *keys, "cluster_id", compute_once("silhouette", "nearest_other")
        )

    members = members.select(
        *keys, "cluster_id", *FEATURES, hash_salt(num_buckets, "code").alias("part")
    )
    # Spark would otherwise infer this filter on the summary side only, which would prevent shuffle reuse.
    members = members.filter("run_id IS NOT NULL")
    if hot_keys and not _should_broadcast_summaries(
        members.sparkSession,
        large_run_clusters,
        large_run_members,
        scaler.point_count or 0,
    ):
        salted = scaling.scale(members.repartition("run_id", "part"), scaler)
        return join_and_score(
            salted,
            summarise(salted).withColumn("part", explode_salts(num_buckets)),
            "run_id",
            "part",
        )

    regular_runs = scaling.scale(
        _repartition_by_run(
            members.filter(~is_large), total_clusters - large_run_clusters
        ),
        scaler,
    )
    large_runs = scaling.scale(members.filter(is_large), scaler)
    regular_scores = join_and_score(
        regular_runs, summarise(regular_runs).hint("shuffle_hash"), "run_id"
    )
    return regular_scores.unionByName(
        join_and_score(large_runs, broadcast(summarise(large_runs)), "run_id")
    )


def score_vectors(members: DataFrame) -> DataFrame:
    """Return each row's `cluster_id` and `silhouette` for a single clustering of high-dimensional `vector` arrays."""
    summary = (
        Summarizer.metrics("count", "mean", "variance")
        .summary(array_to_vector("vector"))
        .alias("summary")
    )
    moments = (
        members.groupBy("cluster_id").agg(summary).select("cluster_id", "summary.*")
    )
    sample_variance = aggregate(
        vector_to_array("variance"), lit(0.0), lambda acc, x: acc + x
    )
    pop_variance = (sample_variance * (1 - 1 / col("count"))).alias("spread")
    clusters = materialize(
        moments.select(
            "cluster_id", "count", vector_to_array("mean").alias("mean"), pop_variance
        )
    )

    num_passes = 1 + clusters.count() // CLUSTERS_PER_PASS
    distances = members.selectExpr(
        "cluster_id", "vector", "double(NULL) AS within", "double(NULL) AS between"
    )
    for pass_index in range(num_passes):
        if summaries := clusters.filter(
            f"pmod(hash(cluster_id), {num_passes}) = {pass_index}"
        ).collect():
            update_distances = partial(
                blocks.compare_with_clusters, *map(np.array, zip(*summaries))
            )
            distances = (
                materialize(distances) if pass_index else distances
            ).mapInArrow(update_distances, distances.schema.toNullable())
    return distances.selectExpr("cluster_id", _SILHOUETTE)


def aggregate_by_cluster(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the point count and mean silhouette of each cluster."""
    return scores.groupBy(*group_cols, "cluster_id").agg(
        count("*").alias("point_count"), avg("silhouette").alias("silhouette")
    )


def aggregate_overall(cluster_scores: DataFrame, *group_cols: str) -> DataFrame:
    """Roll up `aggregate_by_cluster` output into the point count, cluster count and mean silhouette of each group."""
    return cluster_scores.groupBy(*group_cols).agg(
        expr("sum(point_count) AS point_count"),
        expr("int(count(*)) AS cluster_count"),
        expr("sum(silhouette * point_count) / sum(point_count) AS silhouette"),
    )

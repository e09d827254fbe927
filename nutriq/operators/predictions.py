"""Queries that join the prediction table, the largest table, with features, runs and itself.

Both of its keys can be skewed: one run may have scored every product, and one product may be in every run. It is
therefore either aggregated before a join or joined through `skew_join`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    lit,
    max_by,
    xxhash64,
)

from nutriq.operators import scaling, silhouette
from nutriq.operators.ordering import consecutive_pairs
from nutriq.operators.run_log import with_model_path, with_training_run
from nutriq.operators.skew import can_be_hot, sampled_key, estimate_key_sizes, skew_join
from nutriq.runtime import materialize, get_observed_metrics, create_local_df
from nutriq.schema import FEATURES


@dataclass(frozen=True)
class JoinStats:
    """Statistics for planning the join of predictions and features, and the per-run processing that follows.

    `counts` holds, per run and code sampled by `sampled_key`, the prediction `count` and the join `size` assuming no
    product is missing. `most_copies` is the maximum number of feature rows that share a code.
    """

    counts: DataFrame
    most_copies: int


def join_by_code(
    predictions: DataFrame,
    products: DataFrame,
    how: str = "inner",
    code_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join predictions with a table that has one row per code. Passing `code_sizes` avoids a scan for hot codes."""
    return skew_join(
        predictions, products, "code", how, spread_by="run_id", sizes=code_sizes
    )


def join_by_run(
    predictions: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join predictions with a table that has one row per run."""
    return skew_join(predictions, runs, "run_id", how, spread_by="code")


def compute_join_stats(predictions: DataFrame, features: DataFrame) -> JoinStats:
    """Compute statistics on both tables once, for reuse by `with_features` and `run_size_bounds`.

    Only duplicate codes are joined, by hash to save memory. A hash collision only overestimates a size.
    """
    code_hash = xxhash64("code").alias("code")
    observation = Observation()
    code_counts = features.groupBy(code_hash).agg(count("*").alias("copies"))
    duplicate_codes = materialize(
        code_counts.filter("copies > 1").observe(
            observation, F.max("copies").alias("most")
        )
    )
    hashed_df = predictions.select(
        "run_id", code_hash, sampled_key("code", "run_id").alias("drawn")
    )
    groups = join_by_code(hashed_df, duplicate_codes, "left").groupBy(
        "run_id", col("drawn").alias("code")
    )
    counts = groups.agg(
        count("*").alias("count"), expr("sum(coalesce(copies, 1)) AS size")
    )
    return JoinStats(
        materialize(counts), get_observed_metrics(observation).get("most") or 1
    )


def with_features(
    predictions: DataFrame, features: DataFrame, stats: JoinStats | None = None
) -> DataFrame:
    """Join each prediction with every current feature row for its code, dropping predictions without a match.

    Passing `stats` avoids scanning both tables for hot codes, unless a code is heavily duplicated in `features`.
    """
    code_sizes = estimate_key_sizes(stats.counts, "code") if stats else None
    salt_col = None if stats and not can_be_hot(stats.most_copies) else "product_id"
    joined = skew_join(
        predictions,
        features,
        "code",
        spread_by="run_id",
        spread_lookup_by=salt_col,
        sizes=code_sizes,
    )
    return joined.select("run_id", "product_id", "code", "cluster_id", *FEATURES)


def run_size_bounds(
    predictions: DataFrame, features: DataFrame, stats: JoinStats | None = None
) -> DataFrame:
    """Return each run's `size` in `with_features`, assuming no product is missing. `stats` avoids the table scans."""
    counts = (stats or compute_join_stats(predictions, features)).counts
    return counts.groupBy("run_id").agg(F.sum("size").alias("size"))


def find_orphaned_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Return the predictions with no matching feature row, which `with_features` drops."""
    return join_by_code(
        predictions, features.select("code").distinct(), "left_anti"
    ).select(*predictions.columns)


def sizes(predictions: DataFrame) -> DataFrame:
    """Return each cluster's product count and its share of the run."""
    counts = predictions.groupBy("run_id", "cluster_id").agg(
        count("*").alias("product_count")
    )
    run_total = F.sum("product_count").over(Window.partitionBy("run_id"))
    return counts.withColumn("share", col("product_count") / run_total)


def profile_clusters(predictions: DataFrame, points: DataFrame) -> DataFrame:
    """Return each cluster's product count and feature means, over the products still present in `points`."""
    clusters = join_by_code(predictions, points).groupBy("run_id", "cluster_id")
    # The means share one count, which halves the partial aggregates that are shuffled.
    means = [expr(f"sum({feature}) / count(*) AS {feature}") for feature in FEATURES]
    return clusters.agg(count("*").alias("product_count"), *means)


def silhouettes(
    predictions: DataFrame, points: DataFrame, with_codes: bool = True
) -> DataFrame:
    """Compute each prediction's silhouette within its run, on the current points scaled to unit standard deviation."""
    points = materialize(points.select("code", *FEATURES))
    counts = materialize(
        predictions.groupBy(
            "run_id", "cluster_id", sampled_key("code", "run_id")
        ).count()
    )
    members = join_by_code(
        predictions, points, code_sizes=estimate_key_sizes(counts, "code")
    )
    return silhouette.score_runs(members, counts, with_codes, scaling.fit(points))


def filter_by_successful_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the predictions of successful runs and add the run's `finished_at`."""
    return join_by_run(
        predictions, runs.filter("status = 'SUCCESS'").select("run_id", "finished_at")
    )


def latest_per_product(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each code's cluster in the latest successful run that scored it, and the number of such runs."""
    by_code = filter_by_successful_runs(predictions, runs).groupBy("code")
    return by_code.agg(
        F.max("run_id").alias("run_id"),
        max_by("cluster_id", "run_id").alias("cluster_id"),
        max_by("finished_at", "run_id").alias("finished_at"),
        count("*").alias("run_count"),
    )


def find_unscored_points(
    points: DataFrame, predictions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the points whose code has not been scored by any successful run."""
    return points.join(
        filter_by_successful_runs(predictions, runs).select("code").distinct(),
        "code",
        "left_anti",
    )


def count_cluster_transitions(predictions: DataFrame) -> DataFrame:
    """Count the products that moved from each cluster of one run to each cluster of the next run that scored them."""
    transitions = consecutive_pairs(predictions, "code", "run_id").selectExpr(
        "run_id AS from_run_id",
        "cluster_id AS from_cluster_id",
        "next_run_id AS to_run_id",
        "next_cluster_id AS to_cluster_id",
    )
    return transitions.groupBy(*transitions.columns).agg(
        count("*").alias("product_count")
    )


def get_largest_run_id(predictions: DataFrame) -> int | None:
    """Return the id of the run with the most predictions, breaking ties by smallest id."""
    largest_run = (
        predictions.groupBy("run_id").count().orderBy(desc("count"), "run_id").first()
    )
    return largest_run and largest_run.run_id


def compute_rand_indices(
    predictions: DataFrame, baseline_run_id: int | None
) -> DataFrame:
    """Compute the Rand index and adjusted Rand index of every other run against a baseline, over their shared codes.

    Pairs of codes are counted without being generated. Each code pairs with every other member of its group, and group
    sizes come from the contingency table of cluster against baseline cluster. Sums use decimals to avoid 64-bit
    overflow.
    """
    run_col = "run_id"
    baseline_id = lit(baseline_run_id).cast("bigint")
    baseline = predictions.filter(col(run_col) == baseline_id).selectExpr(
        "code", "cluster_id AS baseline_cluster"
    )
    matched_df = join_by_code(
        predictions.filter(col(run_col) != baseline_id), materialize(baseline)
    )
    contingency = (
        matched_df.groupBy(run_col, "cluster_id", "baseline_cluster")
        .agg(count("*").alias("in_both"))
        .repartition(run_col)
    )
    group_sizes = contingency.selectExpr(
        "*",
        "sum(in_both) OVER (PARTITION BY run_id, cluster_id) AS in_run",
        "sum(in_both) OVER (PARTITION BY run_id, baseline_cluster) AS in_baseline",
        "sum(in_both) OVER (PARTITION BY run_id) AS total",
    )
    pair_count_sql = (
        "sum(CAST(in_both AS decimal(18, 0)) * CAST({0} - 1 AS decimal(18, 0))) AS {0}"
    )
    pair_counts = group_sizes.groupBy(run_col).agg(
        F.max("total").alias("shared_count"),
        *[
            expr(pair_count_sql.format(group))
            for group in ("in_both", "in_run", "in_baseline", "total")
        ],
    )
    # Pair confusion matrix: pairs clustered together in both runs, in only one, or in neither.
    pair_confusion = pair_counts.filter("shared_count > 1").selectExpr(
        run_col,
        "shared_count",
        "double(in_both) AS joined",
        "double(in_run - in_both) AS run_only",
        "double(in_baseline - in_both) AS baseline_only",
        "double(total - in_run - in_baseline + in_both) AS apart",
    )
    adjusted_rand_sql = """try_divide(2 * (joined * apart - run_only * baseline_only),
        (joined + run_only) * (run_only + apart) + (joined + baseline_only) * (baseline_only + apart))"""
    return pair_confusion.select(
        run_col,
        baseline_id.alias("baseline_run_id"),
        "shared_count",
        expr(
            "(joined + apart) / (joined + run_only + baseline_only + apart) AS rand_index"
        ),
        expr(f"coalesce({adjusted_rand_sql}, 1D) AS adjusted_rand"),
    )


def compute_cluster_drift(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the total variation distance of each successful scoring run's cluster shares from its training run's."""
    shares_map = expr(
        "map_from_entries(collect_list(struct(cluster_id, share))) AS shares"
    )
    shares = materialize(sizes(predictions).groupBy("run_id").agg(shares_map))
    scoring_runs = with_model_path(
        runs.filter("command = 'predict' AND status = 'SUCCESS'")
    ).select("run_id", "model_path")
    scoring_shares = materialize(
        with_training_run(scoring_runs, runs, "train_run_id").join(shares, "run_id")
    )
    training_shares = shares.selectExpr(
        "run_id AS train_run_id", "shares AS trained_shares"
    )
    diffs_sql = "map_zip_with(shares, trained_shares, (id, p, q) -> abs(coalesce(p, 0) - coalesce(q, 0)))"
    return skew_join(
        scoring_shares, training_shares, "train_run_id", spread_by="run_id"
    ).selectExpr(
        "run_id",
        "train_run_id",
        f"least(aggregate(map_values({diffs_sql}), 0D, (a, b) -> a + b) / 2, 1D) AS drift",
    )


def monthly_coverage(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the prediction count and approximate distinct code count per run start month, plus an `all` total.

    Each month has a HyperLogLog sketch with a standard error under 1%, and the overall estimate uses their union.
    """
    run_months = runs.selectExpr(
        "run_id", "date_format(date(started_at), 'yyyy-MM') AS period"
    )
    sketches = (
        join_by_run(predictions, run_months)
        .groupBy("period")
        .agg(
            # Codes are hashed because the sketch would skip the empty string.
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("code"), 14).alias("sketch"),
        )
    )
    exploded_df = sketches.withColumn("period", expr("explode(array(period, 'all'))"))
    default_total_df = create_local_df(
        predictions.sparkSession, [("all", 0, None)], sketches.schema
    )
    return (
        exploded_df.unionByName(default_total_df)
        .groupBy("period")
        .agg(
            expr("sum(rows) AS prediction_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_codes"),
        )
    )

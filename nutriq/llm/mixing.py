"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first contributes two full copies of every document. For the remaining 0.4,
each document gets an inclusion probability proportional to its preference, and the rank

    odds of a uniform random number / odds of its inclusion probability.

Documents are selected in ascending rank order until the next would exceed the word quota; the remaining gap is filled
greedily with later ones that fit. So only a few ranks have to be found for each source, and texts are never sorted.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    nanvl,
    pmod,
    struct,
    when,
    xxhash64,
)

from nutriq.errors import PreconditionError
from nutriq.llm.documents import text_or_empty, word_count
from nutriq.llm.scratch import Store, lasting, scratch
from nutriq.operators.ordering import with_prefix_sums
from nutriq.operators.skew import skew_join
from nutriq.runtime import estimated_bytes, shuffle_partitions, create_local_df
from nutriq.schema import DEFAULT_SEED

Weights = Mapping[str | None, float] | Sequence[float]

_RANDOM_STEPS = 1 << 52
# Number of documents tried per greedy fill pass, starting at the cutoff. Affects only the number of passes.
_MAX_FILL_CANDIDATES = 64
_BYTES_PER_SUMMARY_FILE = 16 << 20


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts by code point, with the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _make_summary_store(store: Store, doc_stats: DataFrame) -> Store:
    """Wrap `store` so that a summary's file count scales with the size of `doc_stats`, not the shuffle partitions."""
    num_files = 1 + estimated_bytes(doc_stats) // _BYTES_PER_SUMMARY_FILE
    return lambda summary: store(summary.repartition(num_files))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_key(), "weight"), "source_key", "left"
        ).fillna({"weight": 0.0})
    return sources.withColumn(
        "weight",
        lit([float(weight) for weight in weights])[col("number") % len(weights)],
    )


def _target_word_counts(sources: DataFrame, total: float, max_copies: int) -> Column:
    """Allocate `total` times the corpus word count by weight, redistributing any excess over a source's copy limit."""
    size = col("source_size")
    weight = col("weight")
    capacity = max_copies * size
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight >= capacity
        num_capped, corpus_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(words_per_weight * weight, capacity.cast("double"))
        words_per_weight = max(
            words_per_weight,
            (total * corpus_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _compute_quotas(
    doc_stats: DataFrame, weights: Weights, total: float, max_copies: int, store: Store
) -> DataFrame:
    """Compute each source's `target` word count, number of full copies (`whole`) and words left to sample (`rest`)."""
    # Decimal sums are order-independent, so reruns give bit-identical results.
    mass = F.sum((col("preference") * col("size")).cast("decimal(38, 12)")).cast(
        "double"
    )
    source_totals = store(
        doc_stats.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), mass.alias("mass")
        )
    )
    numbered = with_prefix_sums(source_totals, ["source_key"], number=lit(1))
    sources = store(_with_weights(numbered, weights))
    return (
        sources.withColumn("target", _target_word_counts(sources, total, max_copies))
        .withColumn(
            "whole", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", expr("target - whole * source_size"))
    )


def _pareto_rank() -> Column:
    """Return the Pareto rank: 0 for a document that is certain to be sampled, and infinity for one that cannot be."""
    probability = expr("try_divide(rest * preference, mass)")
    uniform = col("random")
    odds_ratio = (uniform / (1 - uniform)) / (probability / (1 - probability))
    return (
        when(probability >= 1, 0.0)
        .when(probability > 0, odds_ratio)
        .otherwise(math.inf)
    )


def _rank_group_key() -> Column:
    """Return a join key for a rank group: the documents of one source that tie in rank and are sampled together."""
    return concat_ws(" ", "rank", "source_key").alias("step_key")


def _group_by_rank(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("source_key", "rank", "rest").agg(F.sum("size").alias("size"))


def _sum_before(value: Column, order_by: str) -> Column:
    preceding_rows = (
        Window.partitionBy("source_key")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _overflow_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Return the rows whose running size exceeds their source's `rest`, with the quota left before each as `gap`."""
    return df.withColumn(
        "gap", col("rest") - _sum_before(col("size"), order_by)
    ).filter("size > gap")


def _rows_near_cutoff(ranked: DataFrame, spread_by: str, store: Store) -> DataFrame:
    """Return the rows in the rank bands that contain each source's cutoff and fill candidates, with `rest` updated.

    The log odds of a uniform number have a density of at most 1/4. So a band holds up to about a quarter of one task's
    share of a source's rank groups, and the number of bands grows only logarithmically with the source size.
    """
    band = floor(
        log(greatest("rank", lit(math.ulp(0))))
        * shuffle_partitions(ranked.sparkSession)
    )
    banded = ranked.withColumn("band", band)
    band_totals = banded.groupBy("source_key", "band", "rest").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    candidates_before = _sum_before(when(col("gap") < 0, col("rows")), "band")
    cutoff_bands = (
        _overflow_rows(band_totals, "band")
        .withColumn("runners_up", candidates_before)
        .filter(col("runners_up") < _MAX_FILL_CANDIDATES)
    )
    range_aggs = (
        F.min("band").alias("low"),
        F.max("band").alias("high"),
        F.max("gap").alias("rest"),
    )
    band_ranges = store(cutoff_bands.groupBy("source_key").agg(*range_aggs))
    return skew_join(
        banded.drop("rest"), band_ranges, "source_key", spread_by=spread_by
    ).filter("band BETWEEN low AND high")


def _greedy_fill(candidates: Column) -> Column:
    """Greedily fill the gap before the first candidate. Return the rank groups `taken` and the remaining `gap`."""

    def make_state(gap: Column, taken: Column) -> Column:
        return struct(gap.alias("gap"), taken.alias("taken"))

    def add_if_fits(acc: Column, candidate: Column) -> Column:
        updated = make_state(
            acc["gap"] - candidate["size"], array_append(acc["taken"], candidate)
        )
        return when(candidate["size"] <= acc["gap"], updated).otherwise(acc)

    empty_array = array().cast("array<struct<rank: double, size: bigint, gap: double>>")
    return aggregate(
        candidates, make_state(candidates[0]["gap"], empty_array), add_if_fits
    )


def _find_cutoffs(ranked: DataFrame, spread_by: str, store: Store) -> DataFrame:
    """Find each source's `first` rank group over quota, its greedy fill result (`filled`) and the `last` rank tried."""
    overflow = _overflow_rows(
        _group_by_rank(_rows_near_cutoff(ranked, spread_by, store)), "rank"
    )
    near_cutoff = overflow.withColumn("place", _sum_before(lit(1), "rank")).filter(
        col("place") < _MAX_FILL_CANDIDATES
    )
    candidates = near_cutoff.groupBy("source_key").agg(
        expr("sort_array(collect_list(struct(rank, size, gap))) AS steps")
    )
    filled = candidates.withColumn("filled", _greedy_fill(col("steps")))
    return store(
        filled.selectExpr(
            "source_key", "steps[0] AS first", "filled", "array_max(steps.rank) AS last"
        )
    )


def _fill_remaining_quota(
    ranked: DataFrame, cutoffs: DataFrame, store: Store
) -> DataFrame:
    """Greedily select, in rank order, every rank group after a source's cutoff that fits its remaining quota.

    Each pass skips the groups that are larger than the remaining quota and continues the running total, until none fit.
    """
    selected = []
    while True:
        selected.append(cutoffs.select("source_key", inline("filled.taken")))
        unfilled = cutoffs.selectExpr(
            "source_key", "last", "filled.gap AS rest"
        ).filter("rest >= 1")
        if unfilled.isEmpty():
            return reduce(
                DataFrame.unionByName,
                (df.select("source_key", "rank", "size") for df in selected),
            )
        remaining = skew_join(
            ranked.drop("rest"), unfilled, "source_key", spread_by="random"
        ).filter("rank > last")
        rank_groups = _group_by_rank(remaining).filter("size <= rest")
        cutoffs = _find_cutoffs(rank_groups, "rank", store)
        cutoff_ranks = cutoffs.selectExpr("source_key", "first.rank AS cut")
        selected.append(
            skew_join(
                rank_groups, cutoff_ranks, "source_key", "left", spread_by="rank"
            ).filter("cut IS NULL OR rank < cut")
        )


def _cuts(
    doc_stats: DataFrame, quotas: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each source's cutoff rank and the keys of the rank groups that fill its remaining quota.

    The cutoff, `cut`, is the first rank that does not fit into `rest`. The quota is filled with all later groups that
    fit, or with the group at the cutoff if overshooting comes closer to the target.
    """
    ranked = skew_join(doc_stats, quotas, "source_key", spread_by="random").withColumn(
        "rank", _pareto_rank()
    )
    eligible = ranked.filter((col("size") > 0) & (col("rank") < math.inf))
    cutoffs = _find_cutoffs(eligible, "random", store)
    fill_groups = store(_fill_remaining_quota(eligible, cutoffs, store))
    fill_totals = cutoffs.join(
        fill_groups.groupBy("source_key").agg(F.sum("size").alias("words")),
        "source_key",
        "left",
    )
    overshoot_sources = fill_totals.filter(
        "first.size - first.gap < first.gap - nvl(words, 0)"
    )
    overshoot_groups = store(overshoot_sources.select("source_key", "first.rank"))
    within_quota_groups = skew_join(
        fill_groups,
        overshoot_groups.drop("rank"),
        "source_key",
        "left_anti",
        spread_by="rank",
    )
    fill_keys = overshoot_groups.select(_rank_group_key()).unionByName(
        within_quota_groups.select(_rank_group_key())
    )
    return cutoffs.selectExpr("source_key", "first.rank AS cut"), fill_keys


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the number of copies of each document so that each `source` contributes its share of the words.

    `weights` maps sources to weights, defaulting to 0, or is a sequence that is cycled over the sources in code point
    order. The overall target is `total` times the corpus word count. No document appears more than `max_copies` times;
    a capped source's shortfall is redistributed to the others by weight. Beyond the full copies, documents are sampled
    with probability proportional to `preference`, by default the logarithm of their size, which favours documents over
    fragments. A source usually misses its target by a few words, and never by more than half a document. The result is
    deterministic for a given `seed`.

    Returns one row per input row: the struct `document` with all input columns, whatever their names, its `size` in
    words, its source's `source_size` and `target`, and its number of `copies`.

    A null source is treated as a separate source and sorts last. A null, empty or blank text has size 0 and no copies,
    and very long texts are not truncated. Ids may be null or duplicated. Rows with the same id, text and source tie in
    rank, and are sampled together as one document. A document with a null or non-positive preference gets only the
    full copies. Empty input gives an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or total < 0 or max_copies < 1:
        raise PreconditionError(
            "a mix needs weights and a total that are not negative, and at least one copy"
        )
    uniform = (
        pmod(xxhash64(lit(seed), "doc_id", text_or_empty()), lit(_RANDOM_STEPS)) + 0.5
    ) / _RANDOM_STEPS
    raw_preference = (
        log1p(word_count())
        if preference is None
        else nanvl(preference.cast("double"), lit(0.0))
    )
    keyed_docs = docs.select(
        struct("*").alias("document"),
        _source_key(),
        word_count().alias("size"),
        greatest(raw_preference, lit(0.0)).alias("preference"),
        uniform.alias("random"),
    )
    with scratch(docs.sparkSession) as store:
        doc_stats = store(keyed_docs.drop("document"))
        store_summary = _make_summary_store(store, doc_stats)
        persist_summary = _make_summary_store(lasting, doc_stats)
        quotas = _compute_quotas(doc_stats, weights, total, max_copies, store_summary)
        cutoff_ranks, fill_keys = _cuts(doc_stats, quotas, store_summary)
        sources = persist_summary(quotas.join(cutoff_ranks, "source_key", "left"))
        fill_keys = persist_summary(fill_keys.withColumn("closes_gap", lit(True)))
    ranked = skew_join(
        keyed_docs,
        sources,
        "source_key",
        spread_by="random",
        profile=docs.select(_source_key()),
    )
    ranked = ranked.withColumn("rank", _pareto_rank()).withColumn(
        "step_key", _rank_group_key()
    )
    plan = skew_join(ranked, fill_keys, "step_key", "left", spread_by="random")
    is_sampled = "rank < nvl(cut, double('Infinity')) OR closes_gap"
    copies_expr = f"int(if(size > 0, whole + if({is_sampled}, 1, 0), 0)) AS copies"
    return plan.selectExpr("document", "size", "source_size", "target", copies_expr)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result into `copies` rows per document, with the original columns."""
    return plan.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )

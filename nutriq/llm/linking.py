"""Candidate generation for finding all connected components of similar sets, using only DataFrame operations.

With tokens ordered by ascending frequency, two sets that meet a Jaccard threshold share one of the first few tokens of
each (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). A large cluster of near-duplicates
also shares these *prefix* tokens, and is too expensive to compare pairwise. So there are two passes:

1. Each set is compared with its own group and with one lead group of its prefix tokens. This takes linear time
   and merges a cluster of near-duplicates into one component.
2. For each token, the sets outside its largest component are compared with every group that contains the token in
   another component. Connectivity is preserved, since the skipped pairs are already in the same component.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    min_by,
    mode,
    posexplode,
    size,
    struct,
)

from nutriq.errors import PreconditionError
from nutriq.llm.components import connected_components
from nutriq.llm.scratch import Store

# Takes rows of (group_id, other_group, set_ids), and compares those sets of the first group with all sets of the other.
# Returns enough (node, peer) edges to connect every similar pair that it finds.
Compare = Callable[[DataFrame], DataFrame]


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to an exact fraction, such as 9/10 for 0.9, so that pairs exactly at it are linked."""
    if not 0 < threshold <= 1:
        raise PreconditionError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def ceil_size_fraction(share: Fraction) -> Column:
    """Return the `size` column multiplied by `share`, rounded up."""
    return expr(
        f"(bigint(size) * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def build_prefixes(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Sort each set's `tokens` by ascending frequency and add its `prefix` for prefix filtering.

    `sets` must be a materialized table of distinct sets with `set_id`, `size` and `tokens`. Tokens that occur in only
    one set are dropped, as are sets with too few shared tokens to meet the threshold. `short` is a tighter prefix
    length: the smaller set of a similar pair has a common token among its first `short` tokens.
    """
    postings = sets.select("set_id", "size", explode("tokens").alias("token"))
    # Materialize the counts so that adaptive query execution can split join partitions skewed by frequent tokens.
    with_counts = postings.join(
        store(postings.groupBy("token").count().filter("count > 1")), "token"
    )
    shared_tokens = with_counts.groupBy("set_id", "size").agg(
        expr("sort_array(collect_list(struct(count, token))) AS ranked")
    )

    def prefix_length(min_overlap: Fraction) -> Column:
        return (size("ranked") - ceil_size_fraction(min_overlap) + 1).cast("int")

    return shared_tokens.filter(prefix_length(threshold) > 0).select(
        "set_id",
        "size",
        col("ranked.token").alias("tokens"),
        F.slice("ranked.token", 1, prefix_length(threshold)).alias("prefix"),
        prefix_length(2 * threshold / (1 + threshold)).alias("short"),
    )


def build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode the output of `build_prefixes`, with a `group_id` added, into one row per prefix `token`."""
    unshared_count = (col("size") - size("tokens")).alias("own_tokens")
    exploded = prefixes.select(
        "*", unshared_count, posexplode("prefix").alias("place", "token")
    )
    return exploded.selectExpr(
        "token", "set_id", "group_id", "size", "own_tokens", "place < short AS early"
    )


def _build_comparison_requests(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("group_id", "other_group").agg(
        collect_set("set_id").alias("set_ids")
    )


def _cross_group_postings(postings: DataFrame, store: Store) -> DataFrame:
    """Return the postings of tokens that could link two groups, with the `lead` group where each is most frequent."""
    per_group = postings.groupBy("token", "group_id").agg(
        expr("struct(-count(*), min(own_tokens), group_id) AS standing"),
        bool_or("early").alias("early"),
    )
    per_token = per_group.groupBy("token").agg(
        min_by("group_id", "standing").alias("lead"),
        expr("count(*) > 1 AND bool_or(early) AS contested"),
    )
    return store(
        postings.join(
            store(per_token.filter("contested").select("token", "lead")), "token"
        )
    )


def _cross_component_candidates(
    postings: DataFrame, components: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Pair each set with the other groups that could still contain a match outside its component."""
    joined = postings.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labelled = store(
        joined.selectExpr(
            "token", "set_id", "group_id", "size", "early", "nvl(peer, set_id) AS class"
        )
    )
    counts_by_token = labelled.groupBy("token", "class").count().groupBy("token")
    token_stats = counts_by_token.agg(
        expr("max_by(class, struct(count, class)) AS largest"),
        count("*").alias("classes"),
    )
    cross_component = store(
        labelled.join(store(token_stats.filter("classes > 1")), "token")
    )
    group_stats = cross_component.groupBy(
        "token", col("group_id").alias("other_group")
    ).agg(
        expr("if(min(class) = max(class), min(class), NULL) AS only_class"),
        bool_or("early").alias("any_early"),
        F.min(ceil_size_fraction(threshold)).alias("least_overlap"),
        F.max("size").alias("greatest_size"),
    )
    return (
        cross_component.filter("class != largest")
        .join(store(group_stats), "token")
        .filter(
            "group_id != other_group AND NOT class <=> only_class AND (early OR any_early)"
        )
        .filter(
            (col("size") >= col("least_overlap"))
            & (col("greatest_size") >= ceil_size_fraction(threshold))
        )
    )


def find_similarity_components(
    postings: DataFrame, threshold: Fraction, compare: Compare, store: Store
) -> DataFrame:
    """Map each `set_id` to the smallest id in its component, as `class_id`. The smallest set itself is omitted."""
    cross_group = _cross_group_postings(postings, store)
    within_group = postings.selectExpr("set_id", "group_id", "group_id AS other_group")
    leads_by_set = cross_group.filter("lead != group_id").groupBy("set_id", "group_id")
    first_pass = within_group.unionByName(
        leads_by_set.agg(mode("lead", deterministic=True).alias("other_group"))
    )
    components = connected_components(
        compare(store(_build_comparison_requests(first_pass))), store
    )
    second_pass = store(
        _build_comparison_requests(
            _cross_component_candidates(cross_group, components, threshold, store)
        )
    )
    if not second_pass.isEmpty():
        components = connected_components(
            components.unionByName(compare(second_pass)), store
        )
    return components.selectExpr("node AS set_id", "peer AS class_id")


def with_canonical_document(
    doc_sets: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Add the struct `first`: the key and `doc_id` of the canonical (lowest-key) document in each row's component.

    A document with an empty set (`size` 0) is its own canonical document.
    """
    doc_struct = struct("doc_key", "text_key", "doc_id")
    labelled = doc_sets.join(components, "set_id", "left").withColumn(
        "class_id", coalesce("class_id", "set_id")
    )
    labelled = store(labelled)
    canonical_docs = store(
        labelled.filter("size > 0")
        .groupBy("class_id")
        .agg(F.min(doc_struct).alias("first"))
    )
    return labelled.join(canonical_docs, "class_id", "left").withColumn(
        "first", coalesce("first", doc_struct)
    )

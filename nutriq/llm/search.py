"""Exact top-k maximum inner product search, using cover trees over both the queries and the candidates.

Vectors are sorted by nearest pivot and split into equal-sized blocks, so that each block holds nearby vectors
regardless of data skew. Each block is indexed as a cover tree. The top level of the dual-tree search is then a join
of the tree roots:

1. Each query block searches the candidate block with the highest-scoring center. Each query's k-th best score becomes
   its lower bound.
2. The other block pairs are pruned using their covering radii and the minimum of those lower bounds. The remaining
   pairs are searched in parallel.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    row_number,
    transform,
    when,
    xxhash64,
)

from nutriq.errors import PreconditionError
from nutriq.llm.arrays import Batches
from nutriq.llm.cover_tree import (
    NO_SCORE,
    TOLERANCE,
    DualTreeSearch,
    build_tree,
    load_tree,
)
from nutriq.llm.scratch import Store, lasting, scratch
from nutriq.operators.ordering import number_rows
from nutriq.runtime import limit_partitions, shuffle_partitions

# Pivots only affect partitioning. At most this many are sampled from the candidates and sent to every task.
MAX_PIVOTS = 1024
_PIVOTS_PER_BLOCK = 4


def quantize(vector: Column, scale: int) -> Column:
    """Scale and floor each component. Return null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _dot(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> nvl(double(x) * y, 0)), 0D, (sum, x) -> sum + x)"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    has_no_nulls = expr("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return typed_vectors.filter(has_no_nulls & (_dot("vector", "vector") < 2.0**62))


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _index_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("row")
    tree = build_tree(
        block["vec_id"].to_numpy(), _to_padded_matrix(block["vector"].combine_chunks())
    )
    centre = tree.points[0].astype(float)
    summary = {
        "size": len(block),
        "centre": centre,
        "norm": np.linalg.norm(centre),
        "radius": tree.radius[0],
    }
    return pa.Table.from_pylist(
        [{"block": block["block"][0].as_py(), **summary, "tree": tree.to_bytes()}]
    )


def _build_trees(
    vectors: DataFrame, pivots: np.ndarray, max_block_rows: int, store: Store
) -> DataFrame:
    @arrow_udf("bigint")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch)[:, : pivots.shape[1]].astype(np.float32)
        return pa.array(
            (
                points @ pivots[:, : points.shape[1]].T
                - np.square(pivots).sum(axis=1) / 2
            ).argmax(axis=1)
        )

    clustered = store(vectors.withColumn("cell", find_nearest_pivot("vector")))
    num_rows = max(1, clustered.count())
    rows_per_block = math.ceil(num_rows / math.ceil(num_rows / max_block_rows))
    numbered = number_rows(clustered, ["cell", "vec_id"], "row", 0)
    blocks = numbered.withColumn("block", expr(f"row div {rows_per_block}")).groupBy(
        "block"
    )
    schema = "block bigint, size bigint, centre array<double>, norm double, radius double, tree binary"
    return store(blocks.applyInArrow(_index_block, schema))


def _search_pairs(batches: Batches, k: int) -> Batches:
    for pair in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        query_tree = load_tree(pair["query_tree"])
        lower_bounds = np.full(len(query_tree.ids), NO_SCORE)
        for entry in pair["floors"] or ():
            lower_bounds[entry["place"]] = entry["score"]
        query_idx, ids, scores = map(
            np.array,
            DualTreeSearch(query_tree, load_tree(pair["tree"]), k, lower_bounds).run(),
        )
        columns = [
            np.full(len(query_idx), pair["query_block"]),
            query_idx,
            query_tree.ids[query_idx],
            ids,
            scores,
        ]
        yield pa.record_batch(
            columns, ["query_block", "place", "query_id", "vec_id", "score"]
        )


def _search(
    pairs: DataFrame, query_trees: DataFrame, data_trees: DataFrame, k: int
) -> DataFrame:
    tree_pairs = pairs.join(
        query_trees.select("query_block", "query_tree"), "query_block"
    )
    tree_pairs = tree_pairs.join(data_trees.select("block", "tree"), "block")
    # Searching a pair is expensive relative to its size in bytes, so set the partition count explicitly.
    partitioned = tree_pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "query_block", "block"
    )
    return partitioned.select("query_block", "query_tree", "tree", "floors").mapInArrow(
        partial(_search_pairs, k=k),
        "query_block bigint, place bigint, query_id bigint, vec_id bigint, score bigint",
    )


def _root_pairs(
    query_trees: DataFrame, data_trees: DataFrame, num_blocks: int
) -> DataFrame:
    """Return all query/candidate block pairs with their centers' inner `product` and an upper `bound` on scores."""
    pairs = query_trees.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    ).join(data_trees, "block")
    margin = expr(
        f"{1 + TOLERANCE}D * (query_norm + query_radius) * (norm + radius) - query_norm * norm"
    )
    scored = pairs.withColumn("product", _dot("query_centre", "centre"))
    return scored.select(
        "query_block",
        "query_size",
        "block",
        "product",
        (col("product") + margin).alias("bound"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_rows: int = 2048,
    candidate_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all candidates if there are fewer.

    Both DataFrames need a `vec_id` and an integer `vector`; other columns are ignored. `query_rows` and
    `candidate_rows` set the maximum number of vectors per block. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`. Ties are broken by ascending id.

    A candidate with the same id as the query is skipped. Duplicate candidates and queries are not deduplicated. Rows
    are dropped if their id, vector or any component is null, or if the vector's norm is at least 2 ** 31, where scores
    could overflow. Vectors with fewer dimensions, including empty ones, are zero-padded. If either input is empty, the
    result is empty.
    """
    if min(k, query_rows, candidate_rows) < 1:
        raise PreconditionError("k and the sizes of blocks must be positive")
    with scratch(queries.sparkSession) as store:
        data = store(_filter_valid_vectors(candidates))
        num_blocks = max(1, math.ceil(data.count() / candidate_rows))
        sample = (
            limit_partitions(data)
            .orderBy(xxhash64("vec_id"))
            .limit(min(MAX_PIVOTS, _PIVOTS_PER_BLOCK * num_blocks))
        )
        pivots = _to_padded_matrix(
            pa.array(
                [row.vector for row in sample.collect()] or [[]], pa.list_(pa.int64())
            )
        )
        data_trees = _build_trees(
            data, pivots.astype(np.float32), candidate_rows, store
        )
        query_trees = _build_trees(
            _filter_valid_vectors(queries), pivots.astype(np.float32), query_rows, store
        )
        query_trees = query_trees.toDF(
            *[f"query_{name}" for name in query_trees.columns]
        )

        pairs = _root_pairs(query_trees, data_trees, num_blocks)
        seeds = store(
            pairs.groupBy("query_block").agg(
                expr("max_by(block, struct(product, -block)) AS home")
            )
        )
        seed_pairs = seeds.selectExpr(
            "query_block", "home AS block", "boolean(NULL) AS floors"
        )
        seed_hits = store(_search(seed_pairs, query_trees, data_trees, k))

        per_query = seed_hits.groupBy("query_block", "place").agg(
            F.min("score").alias("score"), count("*").alias("n")
        )
        bounds = per_query.filter(col("n") == k).groupBy("query_block")
        bounds = bounds.agg(
            expr("collect_list(struct(place, score)) AS floors"),
            F.min("score").alias("worst"),
        )
        other_pairs = pairs.join(
            seeds.join(bounds, "query_block", "left"), "query_block"
        ).filter("block != home")
        unpruned_pairs = other_pairs.filter(
            "floors IS NULL OR size(floors) < query_size OR bound >= worst"
        )
        hits = seed_hits.unionByName(
            _search(unpruned_pairs, query_trees, data_trees, k)
        )

        rank_window = Window.partitionBy("query_block", "place").orderBy(
            desc("score"), "vec_id"
        )
        ranked = hits.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return lasting(ranked.filter(col("rank") <= k))

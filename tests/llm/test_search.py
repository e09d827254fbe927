"""Tests for exact top-k search with cover trees."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col

from nutriq.errors import PreconditionError
from nutriq.llm.cover_tree import NO_SCORE, DualTreeSearch, build_tree, load_tree
from nutriq.llm.search import quantize, top_inner_products
from tests.llm.brute_force import top_k_dot_products
from tests.llm.corpus import (
    documents,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import as_at_scale

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(count, dimensions, seed, spread=6):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (12, dimensions))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, dimensions)
    )


def test_nodes_cover_their_points_and_are_nested():
    points = np.vstack([make_clustered_vectors(1500, 5, 0), np.full((200, 5), 128)])
    tree = load_tree(build_tree(np.arange(len(points)), points).to_bytes())
    assert (tree.points == points[tree.ids]).all() and sorted(tree.ids) == list(
        range(len(points))
    )
    for first, stop, radius, child, degree in zip(
        tree.first, tree.stop, tree.radius, tree.child, tree.degree
    ):
        node_points = points[tree.ids[first:stop]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(radius)
        if degree:
            assert [*tree.first[child : child + degree], stop] == [
                first,
                *tree.stop[child : child + degree],
            ]


def test_dual_tree_search_is_exact_and_prunes_most_pairs():
    points = make_clustered_vectors(4000, 4, 1)
    ids = np.arange(len(points))
    query_tree = build_tree(ids[::10], points[::10])
    search = DualTreeSearch(
        query_tree, build_tree(ids, points), 5, np.full(400, NO_SCORE)
    )
    query_indices, match_ids, scores = search.run()
    vectors = list(enumerate(points.tolist()))
    expected = [
        (qid, match_id, score)
        for qid, _, match_id, score in top_k_dot_products(vectors[::10], vectors, 5)
    ]
    assert sorted(
        zip(query_tree.ids[query_indices].tolist(), match_ids.tolist(), scores.tolist())
    ) == sorted(expected)
    assert search.scored_pairs < 0.3 * 400 * 4000


def test_search_over_identical_vectors_uses_bounded_memory():
    ids = np.arange(8000)[::-1]
    query_tree, candidate_tree = (
        build_tree(vec_ids, np.ones((len(vec_ids), 8), int))
        for vec_ids in (ids[::4], ids)
    )
    tracemalloc.start()
    _, match_ids, _ = DualTreeSearch(
        query_tree, candidate_tree, 2, np.full(2000, NO_SCORE)
    ).run()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert match_ids.tolist() == [0, 1] * 2000 and peak_bytes < 30e6


@pytest.mark.parametrize(("dimensions", "spread", "k"), [(3, 1, 7), (24, 80, 90)])
def test_blockwise_search_matches_brute_force(spark, dimensions, spread, k):
    points = make_clustered_vectors(600, dimensions, 2, spread).tolist()
    # A third of the rows share the same vector, so many scores tie.
    rows = [(i * 7 % 900, points[min(i, 599)]) for i in range(900)]
    vectors = with_conflicting_columns(documents(spark, rows, VECTOR_SCHEMA))
    with as_at_scale(spark):
        result = top_inner_products(
            vectors.filter("vec_id % 10 = 0"),
            vectors,
            k,
            query_rows=16,
            candidate_rows=80,
        )
    assert collect_sorted(result) == sort_rows(
        top_k_dot_products([row for row in rows if row[0] % 10 == 0], rows, k)
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    large = 2**30 + 1
    valid = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0, 5]),
        (-5, [large, 1]),
        (6, [large, 2]),
    ]
    vectors = documents(
        spark,
        [*valid, (None, [1, 1]), (7, None), (8, [1, None]), (9, [2**62, 1])],
        VECTOR_SCHEMA,
    )
    assert collect_sorted(top_inner_products(vectors, vectors, 20)) == sort_rows(
        top_k_dot_products(valid, valid, 20)
    )


def test_handles_empty_input_and_rejects_invalid_k(spark):
    df = documents(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    assert (
        top_inner_products(df, empty_df, 3).collect()
        == top_inner_products(empty_df, df, 3).collect()
        == []
    )
    with pytest.raises(PreconditionError):
        top_inner_products(df, df, 0)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [math.nan],
        [-math.inf],
        [1.0, None],
        None,
        [3e38],
    ]
    df = documents(
        spark, enumerate(embeddings), "no int, embedding array<float>"
    ).orderBy("no")
    actual = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert actual == [[32, -1, 0], None, None, None, None, [2**63 - 1]]

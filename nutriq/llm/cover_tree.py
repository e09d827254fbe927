"""Cover trees over a block of vectors, and dual-tree top-k inner product search between a query and a candidate tree.

For a query within `a` of the centre `p`, and a candidate within `b` of the centre `q`, the inner product is at most

    <p, q> + a |q| + b |p| + a b

(Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014). A pair of nodes is pruned if this upper bound is below
the lowest k-th score among the queries of its query node.
"""

import io
from typing import NamedTuple

import numpy as np

from nutriq.llm.arrays import concat_ranges

# Sentinel for the k-th score of a query that has fewer than k candidates so far.
NO_SCORE = -(2**63)

# The covering radius shrinks by this factor from a node to its children. In high dimensions that can require one child
# per point, so a node is capped at `_FAN_OUT` children, which are then split further.
_BASE = 1.3
_FAN_OUT = 8
_LEAF_POINTS = 48
# Upper bounds are padded by this fraction of their maximum magnitude, which far exceeds their rounding error.
TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Node `n` covers `points[first[n]:stop[n]]`, all within `radius[n]` of its centre, `points[first[n]]`. Its
    `degree[n]` children are numbered from `child[n]`, and the first child has the same centre as its parent.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    degree: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the tree in NumPy's `.npz` format."""
        np.savez(archive := io.BytesIO(), **self._asdict())
        return archive.getvalue()


def load_tree(serialized: bytes) -> CoverTree:
    """Deserialize a tree written by `CoverTree.to_bytes`."""
    return CoverTree(**np.load(io.BytesIO(serialized)))


def _split_node(points: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the radius around the first point, each point's child index, and its distance from that child's centre.

    Centres are chosen by farthest-first traversal, so they are further apart than any point is from its own centre.
    """
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    radius = distances.max()
    for child in range(1, _FAN_OUT if len(points) > _LEAF_POINTS else 1):
        if distances.max() <= radius / _BASE:
            break
        new_distances = np.linalg.norm(points - points[distances.argmax()], axis=1)
        assignments[new_distances < distances] = child
        distances = np.minimum(distances, new_distances)
    return radius, assignments, distances


def build_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree over the rows of `points`, which must be one or more integer vectors."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    nodes = []
    while len(nodes) < len(spans):
        start, stop = spans[len(nodes)]
        radius, assignments, distances = _split_node(
            points[order[start:stop]].astype(float)
        )
        order[start:stop] = order[start:stop][np.lexsort([distances, assignments])]
        child_stops = (
            (start + np.cumsum(np.bincount(assignments))).tolist()
            if assignments.any()
            else []
        )
        nodes.append((start, stop, radius, len(spans), len(child_stops)))
        spans += zip([start, *child_stops], child_stops)
    min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
    return CoverTree(
        ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
    )


class DualTreeSearch:
    """Finds each query's top `k` candidates that score at least its entry in `min_scores`, excluding its own id."""

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, min_scores: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._query_norms, self._data_norms = (
            np.linalg.norm(tree.points, axis=1) for tree in (queries, data)
        )
        # Doubles multiply much faster, and represent integers exactly up to 2 ** 53.
        dtype = (
            float
            if self._query_norms.max() * self._data_norms.max() < 2**52
            else np.int64
        )
        shared_dims = min(queries.points.shape[1], data.points.shape[1])
        self._left, self._right = (
            tree.points[:, :shared_dims].astype(dtype) for tree in (queries, data)
        )
        # The top k scores of each query, with the lowest in column 0.
        self._best = np.repeat(min_scores[:, None], k, axis=1)
        self._found = [np.empty((3, 0), np.int64)]
        self.scored_pairs = 0

    def _members(self, query_node: int) -> slice:
        return slice(self._queries.first[query_node], self._queries.stop[query_node])

    def _unpruned(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that could improve the top k of a query in `query_node`, by descending upper bound."""
        query_centre = self._queries.first[query_node]
        data_centres = self._data.first[data_nodes]
        query_norm = self._query_norms[query_centre]
        data_norms = self._data_norms[data_centres]
        max_products = (query_norm + self._queries.radius[query_node]) * (
            data_norms + self._data.radius[data_nodes]
        )
        bounds = (
            self._right[data_centres] @ self._left[query_centre]
            + (1 + TOLERANCE) * max_products
            - query_norm * data_norms
        )
        keep_mask = bounds >= self._best[self._members(query_node), 0].min()
        return data_nodes[keep_mask][np.argsort(-bounds[keep_mask])]

    def _children(self, data_nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self._data.child[data_nodes], self._data.degree[data_nodes]
        )

    def _score(self, query_node: int, leaves: np.ndarray) -> None:
        """Score every query in a query leaf against every point in the given data leaves.

        A leaf of identical vectors can be arbitrarily large, so queries are scored in batches, and at most k ties are
        recorded per query.
        """
        candidates = concat_ranges(
            self._data.first[leaves], self._data.stop[leaves] - self._data.first[leaves]
        )
        candidates = candidates[np.argsort(self._data.ids[candidates])]
        ids = self._data.ids[candidates]
        points = self._right[candidates].T
        for start in range(
            self._queries.first[query_node],
            self._queries.stop[query_node],
            _LEAF_POINTS,
        ):
            batch = slice(
                start, min(start + _LEAF_POINTS, self._queries.stop[query_node])
            )
            scores = (self._left[batch] @ points).astype(np.int64)
            scores[self._queries.ids[batch, None] == ids] = NO_SCORE
            self._best[batch] = np.partition(
                np.hstack([self._best[batch], scores]), -self._k
            )[:, -self._k :]
            kth = np.maximum(self._best[batch, :1], NO_SCORE + 1)
            rows, columns = np.nonzero(
                (scores > kth)
                | ((tied := scores == kth) & (tied.cumsum(axis=1) <= self._k))
            )
            self._found.append(
                np.stack([start + rows, ids[columns], scores[rows, columns]])
            )
            self.scored_pairs += scores.size

    def _search_leaf(self, query_node: int, data_nodes: np.ndarray) -> None:
        """Traverse the data tree best-first for one query leaf, doubling the batch of nodes on each iteration."""
        batch_size = 2
        while len(data_nodes := self._unpruned(query_node, data_nodes)):
            batch = data_nodes[:batch_size]
            data_nodes = data_nodes[batch_size:]
            if len(leaves := batch[self._data.degree[batch] == 0]):
                self._score(query_node, leaves)
            data_nodes = np.concatenate([data_nodes, self._children(batch)])
            batch_size *= 2

    def run(self) -> np.ndarray:
        """Return the matches as three rows: query index in its tree, candidate id and score. Ties go to smaller ids."""
        pending = [(0, np.zeros(1, np.int64))]
        while pending:
            query_node, data_nodes = pending.pop()
            if not (degree := self._queries.degree[query_node]):
                self._search_leaf(query_node, data_nodes)
            elif len(data_nodes := self._unpruned(query_node, data_nodes)):
                expand = (self._data.degree[data_nodes] > 0) & (
                    self._data.radius[data_nodes] >= self._queries.radius[query_node]
                )
                data_nodes = np.concatenate(
                    [data_nodes[~expand], self._children(data_nodes[expand])]
                )
                pending += [
                    (self._queries.child[query_node] + offset, data_nodes)
                    for offset in range(degree)
                ]
        matches = np.concatenate(self._found, axis=1)
        matches = matches[:, matches[2] >= self._best[matches[0], 0]]
        matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
        return matches[
            :,
            np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
            < self._k,
        ]

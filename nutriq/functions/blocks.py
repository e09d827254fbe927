"""Per-partition NumPy operations for a k-means iteration.

Points are stored as matrices of shape (n_dimensions, n_points). Distances are computed from coordinate differences,
which keeps ties exact and is numerically stable for points far from the origin.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_VALUES_PER_BLOCK = 1 << 15


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def pack(batches: Batches) -> Batches:
    """Pack vectors into binary matrix blocks that fit in the CPU cache, one block per row."""
    for batch in batches:
        points = _to_matrix(batch.column(0))
        block_size = max(1, _VALUES_PER_BLOCK // len(points))
        blocks = [
            points[:, start : start + block_size].tobytes()
            for start in range(0, len(batch), block_size)
        ]
        yield pa.record_batch({"width": [len(points)] * len(blocks), "block": blocks})


def add_up(measure: Callable[[np.ndarray], np.ndarray], batches: Batches) -> Batches:
    """Sum `measure` over a partition's blocks, and emit the flattened total as a single row."""
    total = None
    for batch in batches:
        for n_dimensions, block in zip(
            batch.column("width").to_pylist(), batch.column("block")
        ):
            partial_sum = measure(
                np.frombuffer(block.as_buffer()).reshape(n_dimensions, -1)
            )
            total = partial_sum if total is None else total + partial_sum
    if total is not None:
        yield pa.record_batch({"sums": [total.ravel()]})


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as a matrix of shape (n_centres, n_points)."""
    distances = np.empty((len(centres), points.shape[1]))
    diffs = np.empty_like(points)
    for centre, row in zip(centres, distances):
        np.subtract(points, centre[:, None], out=diffs)
        np.square(diffs, out=diffs).sum(axis=0, out=row)
    return distances


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it. Ties go to the lowest index."""
    distances = squared_distances(points, centres)
    min_distances = distances.min(axis=0)
    # Counting the centres before the first match is several times faster than `argmin` along this axis.
    labels = np.zeros(len(min_distances), np.min_scalar_type(len(centres)))
    unmatched = np.ones(len(min_distances), bool)
    for row in distances[:-1]:
        unmatched &= row != min_distances
        labels += unmatched
    return labels.astype(np.intp), min_distances


def label(centres: np.ndarray, batches: Batches) -> Batches:
    """Replace the `vector` column with the nearest centre's `cluster_id` and `squared_distance`."""
    for batch in batches:
        labels, distances = find_nearest_centres(
            _to_matrix(batch.column("vector")), centres
        )
        labelled = batch.append_column("cluster_id", pa.array(labels, pa.int32()))
        yield labelled.append_column(
            "squared_distance", pa.array(distances)
        ).drop_columns("vector")


def moments(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster with its point count, sum of squared errors and coordinate sums."""
    labels, distances = find_nearest_centres(points, centres)
    return np.column_stack(
        [
            np.bincount(labels, weights, len(centres))
            for weights in (None, distances, *points)
        ]
    )


def silhouette_sum(
    points: np.ndarray,
    centres: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    spreads: np.ndarray,
) -> np.ndarray:
    """Sum the points' silhouette scores, given each cluster's global size, mean and mean squared radius."""
    labels, _ = find_nearest_centres(points, centres)
    own_cluster_idx = (labels, np.arange(len(labels)))
    mean_distances = (
        squared_distances(points, means) + np.where(sizes > 0, spreads, np.inf)[:, None]
    )
    intra_dist = (
        mean_distances[own_cluster_idx] * (sizes / np.maximum(sizes - 1, 1))[labels]
    )
    mean_distances[own_cluster_idx] = np.inf
    inter_dist = mean_distances.min(axis=0)
    score_mask = (
        (sizes[labels] > 1) & (intra_dist != inter_dist) & np.isfinite(inter_dist)
    )
    intra_dist = intra_dist[score_mask]
    inter_dist = inter_dist[score_mask]
    return ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).sum(
        keepdims=True
    )


def compare_with_clusters(
    ids: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    spreads: np.ndarray,
    batches: Batches,
) -> Batches:
    """Update each row's mean squared distance to its own cluster (`within`) and the nearest other one (`between`)."""
    # Exclude the point itself from the intra-cluster mean, which is undefined (NaN) for singleton clusters.
    self_correction = (sizes / np.where(sizes > 1, sizes - 1, np.nan))[:, None]
    for batch in batches:
        mean_distances = (
            squared_distances(_to_matrix(batch.column("vector")), means)
            + spreads[:, None]
        )
        is_member = ids[:, None] == batch.column("cluster_id").to_numpy()
        candidates_by_column = {
            "within": np.where(is_member, mean_distances * self_correction, np.nan),
            "between": np.where(is_member, np.nan, mean_distances),
        }
        for name, candidates in candidates_by_column.items():
            min_distances = np.fmin(
                batch.column(name).to_numpy(zero_copy_only=False),
                np.fmin.reduce(candidates),
            )
            batch = batch.set_column(
                batch.schema.get_field_index(name),
                name,
                pa.array(min_distances, from_pandas=True),
            )
        yield batch


def for_each_model(
    measure: Callable[..., np.ndarray],
    models: list[tuple[np.ndarray | None, tuple]],
    points: np.ndarray,
) -> np.ndarray:
    """Apply `measure` once per (divisors, args) pair and concatenate the flattened results."""
    results = []
    for divisors, args in models:
        scaled = (
            points
            if divisors is None
            else points / np.where(divisors == 0, np.inf, divisors)[:, None]
        )
        results.append(measure(scaled, *args).ravel())
    return np.concatenate(results)

"""Reference implementations of scaling, k-means and silhouette scores, on a matrix with one point per row."""

import numpy as np


def scaled(points, divisors=None):
    divisors = points.std(axis=0, ddof=1) if divisors is None else np.asarray(divisors)
    return np.divide(points, divisors, out=np.zeros_like(points), where=divisors != 0)


def nearest_centres(points, centres):
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = np.square(points[:, None, :] - np.asarray(centres)[None, :, :]).sum(
        axis=2
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points, labels, centres):
    """Return the mean of each cluster. Empty clusters keep their current centre."""
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centres)
        ]
    )


def lloyd(points, centres):
    """Run Lloyd's algorithm and return the final centres and the number of iterations."""
    for iteration in range(1, 21):
        previous_centres = centres
        centres = means(points, nearest_centres(points, centres)[0], centres)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    return centres, iteration


def first_distinct(points, k):
    return np.array(list(dict.fromkeys(map(tuple, points)))[:k])


def silhouettes(points, labels):
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    features = np.ascontiguousarray(points.T)
    for i, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(
            labels, np.square(features - point[:, None]).sum(axis=0)
        )
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[i] = 0 if a == b else (b - a) / max(a, b)
    return scores


def share_nearest_own_mean(points, labels, fit_mask=True):
    """Return the fraction of points nearest their own cluster's mean, computed over the points in `fit_mask`."""
    cluster_ids = np.unique(labels)
    nearest, _ = nearest_centres(
        points,
        [points[(labels == label) & fit_mask].mean(axis=0) for label in cluster_ids],
    )
    return (cluster_ids[nearest] == labels).mean()


def next_step_error_reduction(points, centres):
    """Return the relative reduction in squared error from moving each centre to its cluster's mean."""
    labels, errors = nearest_centres(points, centres)
    return (
        1
        - np.square(points - means(points, labels, centres)[labels]).sum()
        / errors.sum()
    )

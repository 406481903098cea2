"""Lloyd's k-means algorithm for the points within a single task."""

from __future__ import annotations

import numpy as np

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-9
DISTANCES_PER_BATCH = 2**15


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_centres, n_points)``."""
    distances = np.zeros((len(centres), len(points)))
    for coordinates, centre_coordinates in zip(points.T, centres.T):
        distances += (coordinates - centre_coordinates[:, None]) ** 2
    return distances


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance, computed in batches."""
    labels = np.empty(len(points), np.int64)
    costs = np.empty(len(points))
    batch_size = max(1, DISTANCES_PER_BATCH // len(centres))
    for start in range(0, len(points), batch_size):
        distances = squared_distances(points[start : start + batch_size], centres)
        labels[start : start + batch_size] = distances.argmin(axis=0)
        costs[start : start + batch_size] = distances.min(axis=0)
    return labels, costs


def cluster_sums(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Return the column sums of ``values`` for each of the ``k`` clusters."""
    return np.column_stack([np.bincount(labels, column, k) for column in values.T])


def fit_weighted(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``k`` centres to a small weighted point set, using one k-means++ initialization."""
    points = np.asfortranarray(points)
    weighted = np.asfortranarray(np.column_stack([weights, points * weights[:, None]]))
    centres = _init_kmeans_plus_plus(points, weights, k, rng)
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(points, centres).argmin(axis=0)
        sums = cluster_sums(weighted, labels, len(centres))
        weight_sums, prev_centres = sums[:, :1], centres
        centres = np.divide(
            sums[:, 1:], weight_sums, out=prev_centres.copy(), where=weight_sums > 0
        )
        if ((centres - prev_centres) ** 2).sum() < CONVERGENCE_TOLERANCE:
            break
    return centres


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each centre is the best candidate sampled by weighted squared distance."""
    centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
    min_distances = squared_distances(points, centres)[0]
    while len(centres) < k and (costs := min_distances * weights).any():
        candidates = points[
            rng.choice(len(points), 2 + int(np.log(k)), p=costs / costs.sum())
        ]
        candidate_distances = np.minimum(
            min_distances, squared_distances(points, candidates)
        )
        best = (candidate_distances @ weights).argmin()
        centres = np.vstack([centres, candidates[best]])
        min_distances = candidate_distances[best]
    return centres

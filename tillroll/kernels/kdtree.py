"""A balanced k-d tree, used to partition space across tasks and to index points within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillroll.kernels.arrays import top_n_per_group

MIN_LEAF_POINTS = 16
QUERIES_PER_SLICE = 1024


class KdTree(NamedTuple):
    """Tree splits stored in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - 2**self.depth

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray, axis_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indices for the leaves within each point's squared radius.

        ``axis_distances`` holds each point's squared distance, per axis, to the tree's bounding box.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            near_children = 2 * nodes + (offsets >= 0)
            far_distances = axis_distances.copy()
            far_distances[np.arange(len(rows)), axes] = offsets**2
            crosses_split = far_distances.sum(axis=1) <= sq_radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            axis_distances = np.concatenate(
                [axis_distances, far_distances[crosses_split]]
            )
        return rows, nodes - 2**self.depth


def build_tree(points: np.ndarray, depth: int) -> tuple[KdTree, list[np.ndarray]]:
    """Build a tree by splitting each node at the median of its highest-variance axis.

    Requires at least ``2 ** depth`` points. Returns the tree and the row indices in each leaf.
    """
    axes, split_values = [0], [0.0]
    leaves = [np.arange(len(points))]
    for _ in range(depth):
        children = []
        for rows in leaves:
            axis = points[rows].var(axis=0).argmax()
            middle = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], middle)]
            axes.append(axis)
            split_values.append(points[rows[middle], axis])
            children += [rows[:middle], rows[middle:]]
        leaves = children
    return KdTree(depth, np.array(axes), np.array(split_values)), leaves


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, sq_radii: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the ``k`` nearest neighbours within each query's squared radius.

    Yields batches of query indices, point indices and squared distances.
    """
    depth = max(0, (len(points) // max(k, MIN_LEAF_POINTS)).bit_length() - 1)
    tree, leaves = build_tree(points, depth)
    # Pad leaves to equal length with a sentinel point at infinity, which never matches a query.
    leaf_rows = np.full((len(leaves), max(k, *map(len, leaves))), len(points))
    for leaf, rows in enumerate(leaves):
        leaf_rows[leaf, : len(rows)] = rows
    leaf_coords = (
        np.vstack([points, np.full(points.shape[1], np.inf)]).T[:, leaf_rows].copy()
    )
    low, high = points.min(axis=0), points.max(axis=0)

    def compute_leaf_distances(
        leaf: np.ndarray, query_points: np.ndarray
    ) -> np.ndarray:
        return sum(
            (coords[leaf] - q[:, None]) ** 2
            for coords, q in zip(leaf_coords, query_points.T)
        )

    for start in range(0, len(queries), QUERIES_PER_SLICE):
        batch = queries[start : start + QUERIES_PER_SLICE]
        kth_distances = np.partition(
            compute_leaf_distances(tree.home_leaves(batch), batch), k - 1
        )[:, k - 1]
        upper_bounds = np.minimum(
            sq_radii[start : start + QUERIES_PER_SLICE], kth_distances
        )
        rows, leaf = tree.leaves_within(
            batch, upper_bounds, (batch - batch.clip(low, high)) ** 2
        )
        distances = compute_leaf_distances(leaf, batch[rows])
        pair_idx, slot = np.nonzero(
            (distances <= upper_bounds[rows, None]) & np.isfinite(distances)
        )
        nearest = top_n_per_group(rows[pair_idx], [distances[pair_idx, slot]], k)
        pair_idx, slot = pair_idx[nearest], slot[nearest]
        yield start + rows[pair_idx], leaf_rows[leaf[pair_idx], slot], distances[
            pair_idx, slot
        ]

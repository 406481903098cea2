"""Array utilities shared by the text kernels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Compute a well-distributed, element-wise 64-bit hash of equal-length integer arrays."""
    hashes = np.ones(len(arrays[0]), np.uint64)
    for array in arrays:
        hashes += array.astype(np.uint64)
        for _ in range(2):
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
    return hashes


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most ``limit``, or a single oversized element."""
    cumulative_weights, start = np.cumsum(weights), 0
    while start < len(weights):
        cutoff = cumulative_weights[start] - weights[start] + limit
        end = max(
            start + 1, int(np.searchsorted(cumulative_weights, cutoff, side="right"))
        )
        yield slice(start, end)
        start = end

"""Array utilities shared by the kernels."""

from __future__ import annotations

import numpy as np


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def top_n_per_group(
    groups: np.ndarray, order_by: list[np.ndarray], n: int
) -> np.ndarray:
    """Return the indices of each group's first ``n`` entries, sorted ascending by ``order_by``."""
    order = np.lexsort([*reversed(order_by), groups])
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < n
    ]

"""Minimum covariance determinant (MCD) estimation from moments that Spark can sum.

The *moments* of a set of vectors are the upper triangle of the sum of ``[1, x]' [1, x]``: the
count, the sums and the cross products.
"""

from __future__ import annotations

import math

import numpy as np

BINS_PER_DOUBLING, LAST_BIN = 16, 255


def moment_vector_length(n_features: int) -> int:
    """Return the length of the moment vector for ``n_features`` features."""
    return (n_features + 1) * (n_features + 2) // 2


def binned_moments(
    vectors: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty bins and the moments of the vectors in each."""
    order = np.argsort(bins, kind="stable")
    unique_bins, starts = np.unique(bins[order], return_index=True)
    augmented = np.column_stack([np.ones(len(vectors)), vectors[order]])
    rows, columns = np.triu_indices(augmented.shape[1])
    return unique_bins, np.add.reduceat(
        augmented[:, rows] * augmented[:, columns], starts
    )


def distance_bins(sq_distances: np.ndarray) -> np.ndarray:
    """Assign squared distances to logarithmic bins in steps of about 4%."""
    return np.minimum(np.log2(1 + sq_distances) * BINS_PER_DOUBLING, LAST_BIN).astype(
        np.uint8
    )


def estimate_mean_covariance(
    moments: np.ndarray, fraction: float, min_scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate mean and covariance from the moments of the central ``fraction`` of a population.

    A consistency correction for normal data is applied to the covariance. Its eigenvalues are
    then floored at 1, in units of ``min_scales``, so a constant feature cannot make it singular.
    """
    n_features = len(min_scales)
    products = np.zeros((n_features + 1, n_features + 1))
    products[np.triu_indices(n_features + 1)] = moments / moments[0]
    products += np.triu(products, 1).T
    mean = products[0, 1:]
    correction = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )
    scale = np.outer(min_scales, min_scales)
    eigvals, eigvecs = np.linalg.eigh(
        (products[1:, 1:] - np.outer(mean, mean)) * correction / scale
    )
    return mean, (eigvecs * np.maximum(eigvals, 1)) @ eigvecs.T * scale


def squared_distances(
    vectors: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Compute squared Mahalanobis distances."""
    whitened = np.linalg.solve(np.linalg.cholesky(covariance), (vectors - mean).T)
    return (whitened**2).sum(axis=0)


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF by recurrence, in steps of two degrees of freedom."""
    cdf = math.erf(math.sqrt(x / 2)) if dof % 2 else 1.0
    for k in range(dof % 2, dof, 2):
        cdf -= (x / 2) ** (k / 2) * math.exp(-x / 2) / math.gamma(k / 2 + 1)
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high

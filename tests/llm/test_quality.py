"""Test text statistics and robust outlier detection. All low-quality samples are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from tillroll.llm.kernels import covariance
from tillroll.llm.quality import drop_low_quality, evaluate_quality

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    stats = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *stats, fails_rules


def reference_mcd_distances(points: np.ndarray, support_fraction: float) -> np.ndarray:
    """Compute squared Mahalanobis distances via reweighted MCD (random starts, exact trimming)."""
    rng, (n, p) = np.random.default_rng(0), points.shape

    def squared_distances(subset: np.ndarray, fraction: float = 0.5) -> np.ndarray:
        quantile = covariance.chi_square_quantile(fraction, p)
        cov = (
            np.cov(subset.T, ddof=0)
            * fraction
            / covariance.chi_square_cdf(quantile, p + 2)
        )
        centered = points - subset.mean(axis=0)
        return (centered @ np.linalg.inv(cov) * centered).sum(axis=1)

    subsets = []
    for _ in range(30):
        subset = rng.choice(points, p + 1, replace=False)
        for _ in range(30):
            subset = points[
                np.argsort(squared_distances(subset))[
                    : int(np.ceil(n * support_fraction))
                ]
            ]
        subsets.append(subset)
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    is_inlier = squared_distances(
        best_subset, support_fraction
    ) <= covariance.chi_square_quantile(0.975, p)
    return squared_distances(points[is_inlier], 0.975)


def test_chi_square_quantiles_match_published_values():
    for probability, dof, expected in (
        (0.975, 5, 12.833),
        (0.5, 2, 1.386),
        (0.999, 1, 10.828),
    ):
        assert covariance.chi_square_quantile(probability, dof) == pytest.approx(
            expected, abs=1e-3
        )

"""Biterm topic model (Yan et al., 2013), in which both words of a pair share one topic.

A model is an array of expected counts with shape ``(n_words, n_restarts, n_topics)``.
"""

from __future__ import annotations

import numpy as np

from tillroll.kernels.arrays import run_starts

PRIOR_COUNT = 0.01
PAIRS_PER_BATCH = 2**10


def expected_counts(
    model: np.ndarray,
    topic_totals: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pair_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM step on word pairs sorted by ``left``.

    ``topic_totals`` is the model summed over all words. Returns the expected counts that the pairs
    contribute to each left word, and their log-likelihood by left word and restart.
    """
    scaled = model / np.sqrt(topic_totals * topic_totals.sum(axis=1, keepdims=True))
    counts = np.zeros_like(model)
    log_likelihoods = np.zeros(model.shape[:2])
    for offset in range(0, len(pair_counts), PAIRS_PER_BATCH):
        batch = slice(offset, offset + PAIRS_PER_BATCH)
        joint = scaled[left[batch]] * scaled[right[batch]]
        pair_probs = np.einsum("pst->ps", joint)
        weights = pair_counts[batch, None]
        joint *= (weights / pair_probs)[:, :, None]
        runs = run_starts(left[batch])
        counts[left[batch][runs]] += np.add.reduceat(joint, runs)
        log_likelihoods[left[batch][runs]] += np.add.reduceat(
            weights * np.log(pair_probs), runs
        )
    return counts, log_likelihoods

"""Minimizers (Roberts et al., 2004), which map identical windows to the same anchor."""

from __future__ import annotations

import numpy as np

from tillroll.llm.kernels.arrays import HASH_MULTIPLIER, change_mask, hash_arrays


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions in concatenated texts whose window fits in one text."""
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - window_size + 1, 0)
    run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start position and length of each run of windows sharing an anchor.

    A window's anchor is derived from the minimum hash of its byte n-grams. ``ngram_size`` must be
    at least 8, and ``data`` must contain at least one window.
    """
    words = np.ndarray(
        len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)
    ).copy()
    hashes = np.full(len(data) - ngram_size + 1, seed, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes ^= hashes >> np.uint64(29)
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER

    n_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step

    is_valid = valid_window_mask(offsets, window_size)[: len(hashes)]
    starts = np.flatnonzero(change_mask(hashes, is_valid))
    sizes = np.diff(starts, append=len(hashes))
    is_valid_run = is_valid[starts]
    return (
        hash_arrays(hashes[starts[is_valid_run]]),
        starts[is_valid_run],
        sizes[is_valid_run],
    )

"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays.

Only the first ``depth`` bytes of each suffix are compared, so long repeats cost no more than other
text. The text is treated as zero-padded at the end.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.kernels.arrays import change_mask, concat_ranges

ALPHABET, WORD_BYTES = 256, 8


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a non-empty byte array, ordered by the first ``depth`` bytes.

    Suffixes are bucketed by first byte. S-type suffixes (smaller than their successor) go at the
    end of each bucket and are the only ones sorted by comparison. The position of each L-type
    suffix is induced when an ascending scan of the buckets reaches its successor.
    """
    run_starts = np.flatnonzero(change_mask(text))
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    s_type = _sort_directly(
        text, np.flatnonzero(np.repeat(is_s_type_run, run_lengths)), depth
    )

    sizes = np.bincount(text, minlength=ALPHABET)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    suffix_array = np.empty(len(text), np.int64)
    _scatter_to_buckets(
        suffix_array,
        ends - np.bincount(text[s_type], minlength=ALPHABET),
        s_type,
        text[s_type],
    )

    heads = _scatter_to_buckets(
        suffix_array, starts, np.array([len(text) - 1]), text[-1:]
    )
    prev_bytes = np.append(np.uint8(0), text[:-1])
    run_offsets = concat_ranges(0, run_lengths)
    for byte in np.flatnonzero(sizes):
        induced = _extend_runs(suffix_array[starts[byte] : heads[byte]], run_offsets)
        suffix_array[heads[byte] : heads[byte] + len(induced)] = induced
        bucket = suffix_array[starts[byte] : ends[byte]]
        preceding = prev_bytes[bucket]
        l_type = np.flatnonzero(preceding > byte)
        l_type = l_type[np.argsort(preceding[l_type], kind="stable")]
        heads = _scatter_to_buckets(
            suffix_array, heads, bucket[l_type] - 1, preceding[l_type]
        )
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    words = _overlapping_view(text, "<u8", len(text) + depth)
    lcp = np.full(len(suffix_array), depth)
    lcp[0] = 0
    ranks = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for offset in range(0, depth, WORD_BYTES):
        diff = words[offset:][left] ^ words[offset:][right]
        equal = diff == 0
        nonzero_diff = diff[~equal]
        trailing_zeros = np.bitwise_count(~nonzero_diff & (nonzero_diff - np.uint64(1)))
        lcp[ranks[~equal]] = np.minimum(
            offset + trailing_zeros.astype(np.int64) // 8, depth
        )
        ranks = ranks[equal]
        left = left[equal]
        right = right[equal]
    return lcp


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes, presorting numerically on the first word to reduce full-prefix comparisons."""
    first_words = _overlapping_view(text, ">u8", len(text))[suffixes].astype(np.uint64)
    suffixes = suffixes[np.argsort(first_words)]
    prefixes = _overlapping_view(text, f"S{depth}", len(text))[suffixes]
    return suffixes[np.argsort(prefixes, kind="stable")]


def _extend_runs(suffixes: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Induce same-bucket suffixes by stepping back through runs of equal bytes, ordered by step."""
    n_steps = run_offsets[suffixes]
    suffixes = suffixes[n_steps > 0]
    n_steps = n_steps[n_steps > 0]
    steps = concat_ranges(1, n_steps)
    return (np.repeat(suffixes, n_steps) - steps)[np.argsort(steps, kind="stable")]


def _scatter_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    first_bytes: np.ndarray,
) -> np.ndarray:
    """Write suffixes, grouped by first byte, at their bucket heads and return the new heads."""
    sizes = np.bincount(first_bytes, minlength=ALPHABET)
    suffix_array[concat_ranges(heads, sizes)] = suffixes
    return heads + sizes


def _overlapping_view(text: np.ndarray, dtype: str, n: int) -> np.ndarray:
    """Return a strided view with a ``dtype`` value starting at each of the first ``n`` bytes."""
    padded = np.zeros(n + np.dtype(dtype).itemsize, np.uint8)
    padded[: len(text)] = text
    return np.ndarray(n, dtype, padded, strides=(1,))

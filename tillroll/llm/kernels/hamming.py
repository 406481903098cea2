"""Bit-sliced search for 64-bit fingerprints within a Hamming radius.

Fingerprints are stored transposed: a *block* of 64 fingerprints occupies one machine word in each
of 64 bit planes, so a single bitwise operation updates 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillroll.llm.kernels.arrays import concat_ranges, slices_by_weight

BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)
LOWER_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)
PLANES_PER_CHECK = 8
BLOCKS_PER_BATCH = 2**13


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices ``i`` and ``j`` within ``radius`` bits, where ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    n_blocks = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for batch in slices_by_weight(n_blocks, BLOCKS_PER_BATCH):
        queries = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        blocks = concat_ranges(starts[batch] // LANES, n_blocks[batch])
        low, high = (
            np.clip(bound[queries] - blocks * LANES, 0, LANES)
            for bound in (starts, ends)
        )
        active = LOWER_LANE_MASKS[high] & ~LOWER_LANE_MASKS[low]
        matches, lane_masks = _within_radius(
            planes, fingerprints[queries], blocks, active, radius
        )
        match_idx, lane = np.nonzero(_bits(lane_masks))
        yield queries[matches[match_idx]], blocks[matches[match_idx]] * LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose bit ``p`` of fingerprint ``64 * block + lane`` to bit ``lane`` of ``[p, block]``."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs in place, so ``roots`` maps each node to the lowest index in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the indices and lane masks of the matches.

    The distance counters are also bit-sliced, with one word per binary digit. They are biased to
    overflow as soon as the distance exceeds the radius, which deactivates the lane. Blocks with
    no active lanes are pruned.
    """
    n_digits = max(1, radius.bit_length())
    bias = 2**n_digits - 1 - radius
    digits = [
        np.full(len(blocks), ALL_LANES_MASK * (bias >> k & 1)) for k in range(n_digits)
    ]
    indices = np.arange(len(blocks))
    for plane in range(0, BITS, 2):
        a, b = (
            planes[p][blocks] ^ ALL_LANES_MASK * (queries >> p & 1)
            for p in (plane, plane + 1)
        )
        # A carry-save adder consumes two planes and propagates a single carry word.
        partial_sum = a ^ b
        carry = a & b | digits[0] & partial_sum
        digits[0] ^= partial_sum
        for k in range(1, n_digits):
            digits[k], carry = digits[k] ^ carry, digits[k] & carry
        active = active & ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(active)
            state = (indices, queries, blocks, active, *digits)
            indices, queries, blocks, active, *digits = (
                values[remaining] for values in state
            )
    return indices, active


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )

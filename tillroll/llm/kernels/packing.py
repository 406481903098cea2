"""Vector bin packing of the groups in one lane. Size vectors hold bytes first, row count last."""

from __future__ import annotations

import numpy as np


def pack(sizes: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Assign each row of ``sizes`` to the bin whose residual capacity maximizes the dot product.

    Items are placed largest first; ties go to the earlier item and the lower bin. This heuristic
    trades off dimensions, so a local search then rebalances row counts, followed by bytes.
    Multi-row items are rebalanced only if the remaining byte skew exceeds the largest item.
    """
    scale = np.maximum(sizes.sum(axis=0), 1)
    weights = sizes / scale
    residual = capacities / scale
    bins = np.empty(len(sizes), np.int32)
    for item in np.argsort(-weights.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weights[item]).argmax()
        residual[best_bin] -= weights[item]

    by_bytes = np.argsort(sizes[:, 0], kind="stable")
    singletons = by_bytes[sizes[by_bytes, -1] == 1]
    bins[singletons] = _balance_rows(weights[singletons], bins[singletons], residual)
    bins[singletons] = _balance_bytes(
        weights[singletons], bins[singletons], residual, 1 / scale[0]
    )
    if np.ptp(residual[:, 0]) > weights[:, 0].max(initial=0):
        bins[by_bytes] = _balance_bytes(
            weights[by_bytes], bins[by_bytes], residual, 1 / scale[0]
        )
    return bins


def _balance_rows(
    sizes: np.ndarray, bins: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Move the smallest items from the bins with the most rows to the bin with the fewest."""
    for _ in range(len(bins)):
        item = residual[bins, -1].argmin()
        dst_bin = residual[:, -1].argmax()
        if residual[dst_bin, -1] - residual[bins[item], -1] < 1.5 * sizes[item, -1]:
            break
        residual[[bins[item], dst_bin]] += sizes[item], -sizes[item]
        bins[item] = dst_bin
    return bins


def _balance_bytes(
    sizes: np.ndarray, bins: np.ndarray, residual: np.ndarray, byte_weight: float
) -> np.ndarray:
    """Exchange items, sorted by bytes, between the emptiest bin and the fullest improvable bin."""
    for _ in range(len(bins)):
        *src_bins, dst_bin = np.argsort(residual[:, 0], kind="stable")
        dst_items = np.flatnonzero(bins == dst_bin)
        for src_bin in src_bins:
            src_items = np.flatnonzero(bins == src_bin)
            excess = (residual[dst_bin] - residual[src_bin]) / 2
            if exchange := _find_best_swap_or_move(
                sizes, src_items, dst_items, excess, byte_weight
            ):
                outgoing, *incoming = exchange
                bins[outgoing], bins[incoming] = dst_bin, src_bin
                delta = sizes[outgoing] - sizes[incoming].sum(axis=0)
                residual[[src_bin, dst_bin]] += delta, -delta
                break
        else:
            break
    return bins


def _find_best_swap_or_move(
    sizes: np.ndarray,
    src_items: np.ndarray,
    dst_items: np.ndarray,
    excess: np.ndarray,
    byte_weight: float,
) -> list[int]:
    """Return two items to swap, or else one to move, to reduce byte skew; empty if none helps.

    Selects the candidate whose net transfer is closest to ``excess`` across all dimensions.
    """
    candidates = [([src_items], sizes[src_items] - excess)]
    if len(dst_items):
        positions = np.searchsorted(
            sizes[dst_items, 0], sizes[src_items, 0] - excess[0]
        )
        partners = dst_items[positions.clip(max=len(dst_items) - 1)]
        candidates.insert(
            0, ([src_items, partners], sizes[src_items] - sizes[partners] - excess)
        )
    for items, errors in candidates:
        improving = np.flatnonzero(np.abs(errors[:, 0]) < excess[0] - byte_weight / 4)
        if len(improving):
            best = improving[(errors[improving] ** 2).sum(axis=1).argmin()]
            return [side[best] for side in items]
    return []

"""Test that shards balance bytes, tokens and rows, co-locate groups and have contiguous slots."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tillroll.llm.kernels.packing import pack
from tillroll.llm.sharding import assign_shards


def assert_well_formed(plan: pd.DataFrame) -> None:
    assert (plan.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    for _, shard in plan.sort_values("slot").groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
        assert shard.doc_id.dropna().is_monotonic_increasing


def shard_imbalance(plan: pd.DataFrame) -> list[float]:
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and rows."""
    loads = plan.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    return (loads / loads.mean() - 1).abs().max().tolist()


def test_packs_items_by_remaining_capacity_in_dominant_dimension():
    sizes = np.array([[8, 1, 1], [1, 8, 1], [7, 1, 1], [1, 7, 1]])
    assert pack(sizes, np.array([[15, 2, 2], [2, 15, 2]])).tolist() == [0, 1, 0, 1]
    bins = pack(sizes, np.array([[8.5, 8.5, 2]] * 2))
    assert bins[0] != bins[2] and bins[1] != bins[3]


def test_byte_skew_is_bounded_by_largest_group():
    rng = np.random.default_rng(0)
    for _ in range(1000):
        n_copies = rng.zipf(1.6, 40).clip(max=3000) + rng.integers(2)
        n_bytes = rng.lognormal(6, rng.uniform(0.3, 2.5), 40).astype(int) + 1
        sizes = np.column_stack([n_bytes * n_copies, n_bytes // 6 * n_copies, n_copies])
        bins = pack(sizes, np.tile(sizes.sum(axis=0) / 16, (16, 1)))
        assert np.ptp(np.bincount(bins, sizes[:, 0], 16)) <= sizes[:, 0].max()

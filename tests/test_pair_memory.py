"""Test that co-occurrence counting returns exact results with bounded memory."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.comparing import assert_rows_equal
from tillroll.kernels.basket_algebra import factorize_ids
from tillroll.operators import cooccurrence, graph, recommend
from tillroll.operators.cooccurrence import ShardLimits, PairFilter, count_shared_buyers

N_KITS, KIT_SIZE, N_BUYERS = 1100, 24, 50
N_ITEMS = N_KITS * KIT_SIZE


@pytest.fixture
def kits(spark) -> DataFrame:
    """Return 1.3 million purchases where each customer buys one kit of consecutive product ids."""
    return spark.range(N_ITEMS * N_BUYERS).selectExpr(
        f"id div {KIT_SIZE} AS customer_id", f"id % {N_ITEMS} AS item"
    )


@pytest.fixture
def allow_entries(monkeypatch) -> Callable[[int], None]:
    """Make a task fail when it is handed more basket entries at once than the given number."""
    count_tiles = cooccurrence._count_tiles

    def set_limit(max_entries: int) -> None:
        def count_tiles_with_limit(tiles, *args):
            n_entries = len(tiles["partners_item"].combine_chunks().flatten())
            if n_entries > max_entries:
                raise MemoryError(f"{n_entries} basket entries at once")
            return count_tiles(tiles, *args)

        monkeypatch.setattr(cooccurrence, "_count_tiles", count_tiles_with_limit)

    return set_limit


def test_product_grouping_stays_within_entry_limit(kits, allow_entries):
    allow_entries(1_000_000)
    expected = [(item, item - item % KIT_SIZE, KIT_SIZE) for item in range(N_ITEMS)]
    assert_rows_equal(graph.find_product_groups(kits), expected)


def test_product_centrality_stays_within_entry_limit(kits, allow_entries):
    allow_entries(1_000_000)
    ranks = graph.product_centrality(kits).toPandas()
    assert sorted(ranks["item"]) == list(range(N_ITEMS))
    assert set(ranks.n_links) == {KIT_SIZE - 1}
    assert ranks.centrality.to_numpy() == pytest.approx(1 / N_ITEMS)


def test_item_similarity_fit_stays_within_entry_limit(kits, allow_entries):
    allow_entries(1_000_000)
    similarities = recommend.fit_item_similarity_model(kits, 1).selectExpr(
        "target", "inline(ballot)"
    )
    kit_starts = [item - item % KIT_SIZE for item in range(N_ITEMS)]
    assert_rows_equal(
        similarities,
        [(item, start + (item == start), 1.0) for item, start in enumerate(kit_starts)],
    )


def test_product_in_few_large_baskets_is_split_across_shards(spark, allow_entries):
    n_baskets, basket_size = 400, 20
    # Product 0 is in every basket, and each other product in just one.
    purchases = spark.range(n_baskets * basket_size).selectExpr(
        f"id div {basket_size} AS customer_id",
        f"IF(id % {basket_size} = 0, 0, id) AS item",
    )
    allow_entries(6000)
    top_pairs = count_shared_buyers(
        purchases, top_n=1, limits=ShardLimits(shard_entries=4000)
    )
    other_rows = [
        (item, 0, 1, item // basket_size, 1)
        for item in range(n_baskets * basket_size)
        if item % basket_size
    ]
    assert_rows_equal(top_pairs, [(0, 1, 1, 0, 1), *other_rows])


def make_single_product_shard(n_baskets: int, basket_size: int) -> pa.Table:
    """Build a shard targeting product 0, where baskets ``2k`` and ``2k + 1`` are identical."""
    partners = 1 + np.arange(n_baskets // 2 * basket_size).reshape(
        basket_size, -1
    ).T.repeat(2, axis=0)
    return pa.table(
        {
            "customer_id": np.arange(n_baskets),
            "targets_item": [[0]] * n_baskets,
            "partners_item": pa.ListArray.from_arrays(
                np.arange(n_baskets + 1) * basket_size, partners.ravel()
            ),
        }
    )


def test_popular_product_pairs_are_counted_in_bounded_batches():
    tiles = make_single_product_shard(10_000, 100)
    no_large_baskets = np.empty(0, dtype=np.int64)
    batches = list(
        cooccurrence._count_tiles(
            tiles, no_large_baskets, PairFilter(min_shared=2), True
        )
    )
    assert max(batch.num_rows for batch in batches) < 150_000
    pairs = pa.Table.from_batches(batches).sort_by("item")
    assert np.array_equal(pairs["item"], 1 + np.arange(500_000))
    assert pairs["n_ordinary"].unique().to_pylist() == [2]
    assert np.array_equal(pairs["first_customer"], np.arange(500_000) % 5000 * 2)


def test_shard_sized_best_sellers_are_assigned_to_separate_shards(spark, allow_entries):
    n_best_sellers, n_buyers, basket_size = 40, 190, 2
    n_baskets = n_best_sellers * n_buyers
    # Each basket holds one best seller, and one product that nobody else buys.
    purchases = spark.range(n_baskets).selectExpr(
        "id AS customer_id",
        f"explode(array(id % {n_best_sellers}, id + {n_best_sellers})) AS item",
    )
    limits = ShardLimits(shard_entries=n_buyers * basket_size + 20)
    allow_entries(limits.shard_entries * 3 // 2)
    top_pairs = count_shared_buyers(purchases, top_n=1, limits=limits)
    best_seller_rows = [
        (item, item + n_best_sellers, 1, item, 1) for item in range(n_best_sellers)
    ]
    other_rows = [
        (basket + n_best_sellers, basket % n_best_sellers, 1, basket, 1)
        for basket in range(n_baskets)
    ]
    assert_rows_equal(top_pairs, best_seller_rows + other_rows)


def test_factorize_ids_has_bounded_peak_memory():
    items = np.random.default_rng(0).integers(-200_000, 200_000, 500_000) * 2**40
    baskets = pa.ListArray.from_arrays(np.arange(0, len(items) + 1, 50), items)
    tracemalloc.start()
    try:
        ids, parts = factorize_ids(baskets[:100], baskets[100:])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * items.nbytes
    assert np.array_equal(ids, np.unique(items))
    for part, expected in zip(parts, np.split(items, [5000]), strict=True):
        assert np.array_equal(ids[part.items], expected) and set(part.sizes) == {50}

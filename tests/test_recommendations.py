"""Test co-purchase counts, product graphs and recommendations against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    run_query,
    collect_rows,
)
from tillroll.operators import baskets, cooccurrence, graph, itemsets
from tillroll.operators.cooccurrence import ShardLimits, count_shared_buyers
from tillroll.plans import recommendations, recommendations_sql
from tillroll.plans.inputs import product_sales
from tillroll.plans.inputs_sql import ORDER_LINES_CTE
from tillroll.sources.store import Store

PURCHASES_SCHEMA = "customer_id bigint, item bigint"


def skewed_purchases() -> list[tuple[int, int]]:
    """Generate many small baskets skewed towards product 0, and four with most of the catalogue."""
    rng = random.Random(3)
    small = {
        (customer, rng.randrange(-5, 55)) for customer in range(70) for _ in range(2)
    }
    large = {
        (buyer, item)
        for buyer in (-4, 20, 50, 99)
        for item in rng.sample(range(60), 40)
    }
    return sorted(small | large | {(customer, 0) for customer in range(0, 70, 2)})


def buyers_by_item(purchases) -> dict[int, set[int]]:
    return {
        item: {c for c, purchased_item in purchases if purchased_item == item}
        for _, item in purchases
    }


parametrize_limits = pytest.mark.parametrize(
    "limits",
    [
        ShardLimits(),
        ShardLimits(block_items=8, popular_buyers=10, shard_terms=50),
        ShardLimits(block_items=8, giants=2, popular_buyers=10),
        ShardLimits(block_items=8, giants=0),
    ],
    ids=["plain", "masks", "masks_and_blocks", "blocks"],
)


def test_full_catalogue_baskets_avoid_pair_explosion_for_popular_products(
    spark, monkeypatch
):
    workloads = []
    original_workload = cooccurrence._workload
    monkeypatch.setattr(
        cooccurrence,
        "_workload",
        lambda df: workloads.append(original_workload(df)) or workloads[-1],
    )
    n_items, n_buyers = 20_000, 30
    # Products form consecutive pairs, each with 30 buyers who buy nothing else.
    small_baskets = spark.range(n_items * n_buyers).selectExpr(
        f"id div {2 * n_buyers} * {n_buyers} + id % {n_buyers} AS customer_id",
        f"id div {n_buyers} AS item",
    )
    large_baskets = spark.range(3 * n_items).selectExpr("-1 - id % 3", "id div 3")
    product_groups = graph.find_product_groups(small_baskets.union(large_baskets))
    assert_rows_equal(
        product_groups, [(item, item - item % 2, 2) for item in range(n_items)]
    )
    assert workloads[-1].terms == 2 * n_items * n_buyers


def test_top_n_avoids_pair_explosion_for_full_catalogue_basket(spark):
    n_items = 200_000
    purchases = spark.range(n_items).selectExpr("1L AS customer_id", "id AS item")
    item_counts = count_shared_buyers(purchases, top_n=2).groupBy("item").count()
    assert_rows_equal(item_counts, [(0, n_items - 1), (1, n_items - 1), (2, 2)])


@pytest.mark.parametrize("budget", [3, 100, 1200])
def test_frequent_itemsets_match_sql_when_candidates_exceed_limit(
    spark, small_shop, budget
):
    baskets_df = baskets.customer_baskets(product_sales(spark, small_shop))
    itemsets_df = itemsets.frequent_label_sets(baskets_df, max_candidates=budget)
    assert_matches_sql(itemsets_df, small_shop, recommendations_sql.FREQUENT_LABEL_SETS)


def offers_and_purchases(spark, data_dir, output_dir):
    """Return validated recommendations, training purchases and holdout purchases per customer."""
    lines = run_query(
        data_dir,
        f"""WITH {ORDER_LINES_CTE} SELECT DISTINCT customer_id, product_id,
            sale_date <= max(sale_date) OVER () - 90 AS is_early FROM lines""",
    ).dropna()
    train, holdout = (
        lines[lines.is_early == is_train].groupby("customer_id").product_id.apply(set)
        for is_train in (True, False)
    )
    result = recommendations.collaborative_recommendations(
        spark, data_dir, output_dir
    ).toPandas()
    catalogue = set().union(*train)
    recommended = dict.fromkeys(train.index, set())
    for customer, rows in result.sort_values("item_rank").groupby("customer_id"):
        assert rows.item_rank.tolist() == list(range(1, rows.product_id.nunique() + 1))
        assert rows.score.is_monotonic_decreasing
        recommended[customer] = set(rows.product_id)
    for customer, items in recommended.items():
        candidates = catalogue - train[customer]
        assert items <= candidates and len(items) == min(10, len(candidates))
    return recommended, train, holdout


def test_recommendations_beat_best_seller_baseline_on_holdout(
    spark, medium_shop, tmp_path
):
    recommended, train, holdout = offers_and_purchases(spark, medium_shop, tmp_path)
    n_buyers = Counter(item for basket in train for item in basket)
    ranked_items = sorted(n_buyers, key=lambda item: (-n_buyers[item], item))
    baseline = {
        c: set([i for i in ranked_items if i not in basket][:10])
        for c, basket in train.items()
    }
    hits = [
        sum(
            bool(items & holdout.get(customer, set()))
            for customer, items in predictions.items()
        )
        for predictions in (recommended, baseline)
    ]
    assert hits[0] >= 2 * hits[1]
    reported = dict(collect_rows(Store(spark, tmp_path).read("collaborative_hits")))
    assert reported == {"collaborative": hits[0], "best_sellers": hits[1]}

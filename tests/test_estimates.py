"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, make_date, when

from tests import shops
from tests.comparing import assert_rows_equal, run_query, collect_rows
from tillroll.operators import sketches
from tillroll.plans import estimates


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def join_with_exact(result, data_dir: str, sql: str) -> pd.DataFrame:
    """Join estimates to exact results on their shared columns and assert that row counts match."""
    estimated = result.toPandas()
    exact = run_query(data_dir, sql)
    joined = estimated.merge(exact)
    assert len(joined) == len(estimated) == len(exact) > 0
    return joined


def test_large_audience_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    sales = spark.range(300_000).select(
        (col("id") % 200_000).alias("customer_id"),
        when(col("id") < 150_000, "A").otherwise("B").alias("product_name"),
        lit("Hat").alias("category"),
        make_date(lit(2025), col("id") % 2 + 1, lit(1)).alias("sale_date"),
    )
    overlap = sketches.estimate_audience_overlap(sales).first()
    assert overlap[2:] == pytest.approx((100_000, 200_000), abs=0.03 * 200_000)

    buyers = sketches.estimate_distinct_buyers(sales).drop("category", "n_orders")
    expected = {"2025-01": 100_000, "2025-02": 100_000, "all": 200_000}
    assert dict(collect_rows(buyers)) == pytest.approx(expected, rel=0.03)
    with_duplicates = sketches.estimate_distinct_buyers(
        sales.union(sales).repartition(3)
    )
    assert_rows_equal(with_duplicates.select(buyers.columns), collect_rows(buyers))


def test_quantiles_stay_accurate_after_two_level_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 4)
    sales = spark.range(0, 400_000, numPartitions=16).selectExpr(
        "'Hat' AS category",
        "1 AS quantity",
        "id AS total_amount_paid",
        "id AS total_revenue",
    )
    ((_, n_orders, *quantiles),) = sketches.estimate_order_value_quantiles(
        sales, ["category"]
    ).collect()
    assert n_orders == 400_000
    assert [int(value) / n_orders for value in quantiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    paid = "1234567890123456.78"
    transactions = [shops.line(1, paid=paid), shops.line(2, customer_id=2, paid="0.07")]
    shop_dir = shops.write_shop(
        tmp_path, **shops.SAMPLE_SHOP | {"shop_transactions": transactions}
    )
    quantiles = estimates.approx_order_value_quantiles(spark, shop_dir).select(
        "p50", "p90", "p99"
    )
    assert_rows_equal(quantiles, [[Decimal(paid)] * 3, [Decimal("0.07")] * 3])


def test_detects_phrase_at_threshold_when_long_tail_exceeds_sketch_capacity(spark):
    word = when(col("id") % 1000 == 0, "again").otherwise(col("id").cast("string"))
    reviews = spark.range(1_000_000).select(
        concat(lit("said "), word).alias("review_text")
    )
    ((phrase, count, total),) = sketches.estimate_frequent_bigrams(reviews).collect()
    assert (phrase, total) == ("said again", 1_000_000) and abs(count - 1000) <= 100

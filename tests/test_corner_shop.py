"""Test the main analytics jobs against hand-computed results on a small sample dataset."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests import shops
from tests.comparing import assert_rows_equal
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import customers, forecasts, recommendations, reviews, sales
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table


def test_sales_report_returns_kpis_and_writes_chart_tables(
    spark, corner_shop, tmp_path
):
    kpis = sales.sales_overview_report(spark, corner_shop, tmp_path)
    assert_rows_equal(
        kpis, [(674.5, 7, 11, 674.5 / 7, "Miami", 384.5, "Bargain_Hunter", 312.5)]
    )

    store = Store(spark, tmp_path)
    categories = [("Jacket", 370, 1), ("Dress", 192.5, 2), ("Jeans", 112, 3)]
    assert_rows_equal(store.read("revenue_by_category"), categories)
    assert_rows_equal(
        store.read("monthly_revenue"), [("2025-01", 364.5), ("2025-02", 310)]
    )
    units = store.read("city_category_pivot").select(
        "city", "dress", "jacket", "jeans", "sneakers"
    )
    assert_rows_equal(units, [("Delhi", 3, 1, 1, None), ("Miami", 1, 3, 2, None)])
    bins = store.read("age_histogram")
    assert bins.count() == 80
    assert_rows_equal(
        bins.filter("n_customers = 1").select("bin_no"), [(1,), (2,), (11,), (20,)]
    )


def test_age_histogram_centers_range_on_single_age(spark, tmp_path):
    data_dir = shops.write_shop(tmp_path, shop_customers=[(1, 30, None, None, "A")])
    nonempty_bins = sales.age_histogram(spark, data_dir).filter("n_customers > 0")
    assert_rows_equal(nonempty_bins, [("A", 11, 30.0, 30.05, 1)])


def test_daily_series_fills_gaps_and_includes_unknown_customers(spark, corner_shop):
    series = (
        forecasts.daily_revenue_series(spark, corner_shop)
        .orderBy("sale_date")
        .collect()
    )
    assert series[0].sale_date == date(2025, 1, 30)
    assert [day.total_revenue for day in series] == [192.5, 172, 0, 310, 0, 40]


def test_anomaly_thresholds_are_exclusive(spark, tmp_path):
    revenues = ["100"] * 55 + ["999", "150", "150.01", "50", "49.99"]
    transactions = [
        shops.line(i, day=str(date(2025, 1, 1) + timedelta(i)), paid=paid)
        for i, paid in enumerate(revenues)
    ]
    data_dir = shops.write_shop(
        tmp_path, **shops.SAMPLE_SHOP | {TRANSACTIONS: transactions}
    )
    anomalies = forecasts.daily_revenue_anomalies(spark, data_dir).drop(
        "category", "sale_date"
    )
    assert_rows_equal(
        anomalies, [(Decimal("150.01"), 100, "spike"), (Decimal("49.99"), 100, "drop")]
    )


def test_rfm_features(spark, corner_shop):
    assert_rows_equal(
        customers.rfm_features(spark, corner_shop),
        [
            (1, 2, 3, 312.5, 0.8 / 3),
            (2, 2, 3, 290, 0),
            (3, 4, 1, 72, 0.1),
            (99, 0, 1, 40, 0),
        ],
    )


def test_recommends_copurchased_labels(spark, corner_shop):
    result = recommendations.recommend_for_labels(
        spark, corner_shop, ["Jeans (Sport)", "Hat (Odd)"]
    )
    assert_rows_equal(
        result.drop("target"), [(1, "Dress (Formal)", 1), (2, "Jacket (Casual)", 1)]
    )


def test_recommendations_break_ties_by_lowest_customer_id(spark, tmp_path):
    products = [(i, name, "s", Decimal(1)) for i, name in enumerate("XYZ")]
    purchases = [(1, 0), (1, 2), (2, 0), (2, 1)]
    transactions = [shops.line(i, *purchase) for i, purchase in enumerate(purchases)]
    data_dir = shops.write_shop(
        tmp_path, shop_products=products, shop_transactions=transactions
    )
    result = recommendations.recommend_for_labels(spark, data_dir, ["X (s)"])
    assert_rows_equal(result.select("item_rank", "item"), [(1, "Z (s)"), (2, "Y (s)")])


def test_review_report_returns_summary_and_writes_scored_reviews(
    spark, corner_shop, tmp_path
):
    assert_rows_equal(
        reviews.review_analysis_report(spark, corner_shop, tmp_path),
        [
            ("sentiment", "Negative", 1, None, 2, None),
            ("sentiment", "Neutral", 1, None, 1, None),
            ("sentiment", "Positive", 1, None, 1, None),
            ("complaint", "Jacket", 1, "bad zip", 2, None),
            ("complaint", "Jacket", 2, "zip bad", 1, None),
            ("complaint", "Jacket", 3, "not good", 1, None),
            ("satisfaction", "Dress", 1, None, 1, 95.0),
            ("satisfaction", "Jeans", 1, None, 1, 50.0),
            ("satisfaction", "Jacket", 1, None, 2, 25.0),
        ],
    )
    scores = (
        Store(spark, tmp_path)
        .read("scored_reviews")
        .select("review_id", "sentiment_score")
    )
    assert_rows_equal(scores, [(1, -0.7), (2, -0.3), (3, 0.9), (4, 0)])


def test_filters_negative_reviews_by_category(spark, corner_shop):
    assert reviews.negative_reviews(spark, corner_shop, ["Jacket"]).count() == 2
    assert reviews.negative_reviews(spark, corner_shop, ["Dress"]).count() == 0


def test_numeric_discount_is_treated_as_fraction(spark, corner_shop):
    transactions = read_table(spark, corner_shop, TRANSACTIONS).withColumn(
        "discount_applied", lit(0.15)
    )
    rates = (
        clean_transactions(transactions)
        .select("discount_rate", "is_malformed")
        .distinct()
    )
    assert_rows_equal(rates, [(0.15, False)])

"""Test additional jobs against hand-calculated results. All reviews are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests import shops
from tests.comparing import assert_rows_equal
from tillroll.plans import customers, recommendations, reviews, sales
from tillroll.sources.schemas import PRODUCTS, REVIEWS, TRANSACTIONS
from tillroll.streaming.reviews import stream_verified_reviews

JANUARY_END = date(2025, 1, 31)
FEBRUARY_END = date(2025, 2, 28)


def write_sample_shop(folder, **tables) -> str:
    return shops.write_shop(folder, **shops.SAMPLE_SHOP | tables)


def test_revenue_cube_counts_distinct_buyers_per_cell(spark, corner_shop):
    cube = (
        sales.revenue_cube(spark, corner_shop)
        .filter("rolled_up IN (6, 13, 15)")
        .drop("persona")
    )
    expected = [
        (15, None, None, None, 7, 3, 11, 674.5),
        (13, None, "Jacket", None, 3, 2, 4, 370),
        (13, None, "Dress", None, 2, 2, 4, 192.5),
        (13, None, "Jeans", None, 2, 2, 3, 112),
        (6, "Miami", None, "2025-01", 3, 2, 5, 264.5),
        (6, "Miami", None, "2025-02", 1, 1, 1, 120),
        (6, "Delhi", None, "2025-01", 1, 1, 1, 100),
        (6, "Delhi", None, "2025-02", 2, 1, 4, 190),
    ]
    assert_rows_equal(cube, expected)


def test_customer_overview(spark, corner_shop):
    expected = [
        (
            1,
            "Miami",
            "Bargain_Hunter",
            3,
            312.5,
            date(2025, 2, 2),
            "Jacket",
            1,
            1,
            -0.7,
        ),
        (2, "Delhi", "Premium_Loyalist", 3, 290, date(2025, 2, 2), "Dress", 2, 1, 0.3),
        (3, "Miami", "Practical_Buyer", 1, 72, JANUARY_END, "Jeans", 1, 0, 0),
        (4, "Boston", "Trend_Setter", 0, 0, None, None, 0, 0, None),
    ]
    assert_rows_equal(customers.customer_overview(spark, corner_shop), expected)


def test_product_scorecard(spark, corner_shop):
    expected = [
        (1, "Jacket", 3, 250, 2, 1, 2, 2, -0.5, 1.5),
        (2, "Dress", 4, 192.5, 2, 1, 1, 0, 0.9, 5),
        (3, "Jacket", 1, 120, 1, 2, 0, 0, None, None),
        (4, "Jeans", 4, 152, 3, 1, 1, 0, 0, 3),
    ]
    assert_rows_equal(sales.product_scorecard(spark, corner_shop), expected)


def test_cohort_retention(spark, corner_shop):
    expected = [
        ("2025-01", 0, 3, 3, 1, 364.5),
        ("2025-01", 1, 3, 2, 2 / 3, 310),
        ("2025-02", 0, 1, 1, 1, 40),
    ]
    assert_rows_equal(customers.cohort_retention(spark, corner_shop), expected)


def test_monthly_snapshots_include_inactive_months(spark, corner_shop):
    expected = [
        (1, JANUARY_END, 1, 2, 192.5, 0.2),
        (1, FEBRUARY_END, 26, 3, 312.5, 0.8 / 3),
        (2, JANUARY_END, 0, 1, 100, 0),
        (2, FEBRUARY_END, 26, 3, 290, 0),
        (3, JANUARY_END, 0, 1, 72, 0.1),
        (3, FEBRUARY_END, 28, 1, 72, 0.1),
        (99, FEBRUARY_END, 24, 1, 40, 0),
    ]
    assert_rows_equal(customers.rfm_monthly_snapshots(spark, corner_shop), expected)


def test_equal_values_get_equal_quintile_scores(spark, corner_shop):
    expected = [
        (1, 2, 3, 4, "234"),
        (2, 2, 3, 3, "233"),
        (3, 1, 1, 2, "112"),
        (99, 4, 1, 1, "411"),
    ]
    assert_rows_equal(customers.rfm_quintile_scores(spark, corner_shop), expected)


def test_association_rules(spark, corner_shop):
    jacket = "Jacket (Casual)"
    dress = "Dress (Formal)"
    jeans = "Jeans (Sport)"
    expected = [(jacket, dress, 2, 0.5, 1, 2), (dress, jacket, 2, 0.5, 1, 2)]
    for label in (jacket, dress):
        expected += [
            (label, jeans, 1, 0.25, 1 / 2, 2 / 3),
            (jeans, label, 1, 0.25, 1 / 3, 2 / 3),
        ]
    assert_rows_equal(recommendations.association_rules(spark, corner_shop), expected)


def test_backtest_evaluates_only_customers_with_new_items_in_holdout(spark, tmp_path):
    # Customers who bought only A later buy B, its co-purchased item. One customer who bought
    # C, D and E later buys the best seller, A.
    histories = [("AB", "A"), ("A", "B"), ("A", "B"), ("CDE", "A")]
    histories += [("CDE", ""), ("C", "F"), ("", "A")]
    purchases = [
        (customer, ord(label), day)
        for customer, history in enumerate(histories)
        for labels, day in zip(history, ("2025-01-01", "2025-04-01"))
        for label in labels
    ]
    tables = {
        PRODUCTS: [(ord(label), label, "s", Decimal(1)) for label in "ABCDEF"],
        TRANSACTIONS: [
            shops.line(line_id, *purchase) for line_id, purchase in enumerate(purchases)
        ],
    }
    result = recommendations.recommendation_backtest(
        spark, write_sample_shop(tmp_path, **tables)
    )
    assert_rows_equal(
        result, [("bought_together", 4, 2, 0.5), ("best_sellers", 4, 1, 0.25)]
    )


def test_complaint_signal_requires_three_distinct_reviews_and_twice_baseline_rate(
    spark, tmp_path
):
    texts = [
        (1, "bad zip bad zip"),
        (1, "bad zip"),
        (1, "Bad zip!"),
        (1, "bad"),
        (1, "good zip"),
    ]
    texts += [(2, "bad"), (2, "bad"), (2, "bad dye"), (2, "bad dye")]
    review_rows = [
        (review_id, None, product, 1, text)
        for review_id, (product, text) in enumerate(texts)
    ]
    data_dir = write_sample_shop(tmp_path, **{REVIEWS: [*review_rows, review_rows[-1]]})
    assert_rows_equal(
        reviews.product_complaint_signals(spark, data_dir), [(1, "bad zip", 3, 4, 2)]
    )


def test_monthly_satisfaction_groups_by_purchase_month(spark, tmp_path):
    review_rows = [*shops.SAMPLE_SHOP[REVIEWS], (5, 3, 3, 4, "good")]
    data_dir = write_sample_shop(tmp_path, **{REVIEWS: review_rows})
    expected = [
        ("Jacket", "2025-01", 2, 1, 25, None),
        ("Jacket", "2025-02", 1, 0, 80, 25),
        ("Dress", "2025-02", 1, 0, 95, None),
        ("Jeans", "2025-01", 1, 0, 50, None),
    ]
    assert_rows_equal(reviews.monthly_satisfaction(spark, data_dir), expected)


def test_verified_reviews_match_latest_order_line_version_and_product(spark, tmp_path):
    reloaded = shops.line(1, 3, 1, "2025-01-29", loaded_at=datetime(2025, 3, 2))
    review_keys = [
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 5, 2),
        (4, 5, 1),
        (5, 77, 1),
        (6, None, None),
    ]
    tables = {
        TRANSACTIONS: [reloaded, *shops.SAMPLE_SHOP[TRANSACTIONS]],
        REVIEWS: [(*keys, 4, "good") for keys in review_keys],
    }
    expected = [(n, 1, 1, 4, 3, date(2025, 1, 29)) for n in (1, 2)]
    expected += [(3, 5, 2, 4, 2, date(2025, 2, 2))]
    assert_rows_equal(
        stream_verified_reviews(spark, write_sample_shop(tmp_path, **tables)), expected
    )


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(spark, tmp_path):
    # Daylight saving time starts at this midnight in the test Spark session's time zone.
    events = [("06", "23:40:00", 1), ("07", "00:10:00", 1), ("07", "00:10:00", None)]
    events += [("07", "00:40:00", 2), ("07", "01:10:01", 2), ("07", "24:00:00", 3)]
    lines = [
        (
            line_id,
            1,
            product,
            f"2025-09-{day}",
            time,
            1,
            Decimal(10),
            "0%",
            shops.LOADED_AT,
        )
        for line_id, (day, time, product) in enumerate(events)
    ]
    last_event_time = datetime(2025, 9, 7, 1, 10, 1)
    expected = [
        (
            1,
            1,
            datetime(2025, 9, 6, 23, 40),
            datetime(2025, 9, 7, 0, 40),
            4,
            2,
            40,
            None,
        ),
        (1, 2, last_event_time, last_event_time, 1, 1, 10, 1801),
    ]
    data_dir = write_sample_shop(tmp_path, **{TRANSACTIONS: lines})
    assert_rows_equal(customers.shopping_sessions(spark, data_dir), expected)

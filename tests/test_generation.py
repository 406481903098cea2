"""Test the size, distribution and determinism of samples and random assignments."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, timedelta

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tillroll.operators import assignment, sampling
from tillroll.plans import generation
from tillroll.sources.tables import read_table

DISCOUNT_WEIGHTS = {
    "Bargain_Hunter": {"15%": 1, "25%": 1, "40%": 1},
    "Premium_Loyalist": {"0%": 1},
}
DEFAULT_DISCOUNT_WEIGHTS = {"0%": 2, "10%": 1, "20%": 1}


def assert_matches_distribution(values: Iterable, weights: Mapping) -> None:
    """Assert that each value's count is within about five standard deviations of expected."""
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = counts.total() * weight / sum(weights.values())
        assert abs(counts[value] - expected) <= 5 * expected**0.5 + 3, value


def uniform_weights(values: Iterable) -> dict:
    return dict.fromkeys(values, 1)


@pytest.mark.parametrize(
    ("n_rows", "n_chosen"), [(1, 0), (10, 4), (30, 10), (200_000, 70_000)]
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n_rows, n_chosen):
    assert sampling.sample_exact(spark.range(n_rows), "id").count() == n_chosen


def test_sample_depends_only_on_ids_and_seed(spark, monkeypatch):
    ids = spark.range(50_000)
    sampled = collect_rows(sampling.sample_exact(ids, "id"))
    assert_matches_distribution(
        (row_id // 5000 for (row_id,) in sampled), uniform_weights(range(10))
    )
    assert set(collect_rows(sampling.sample_exact(ids, "id", seed=1))) != set(sampled)
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 0)
    assert_rows_equal(sampling.sample_exact(ids.repartition(5), "id"), sampled)


def test_synthetic_order_times_favour_weekends_within_opening_hours(spark, medium_shop):
    result = generation.assign_order_time(spark, medium_shop)
    ids_sql = "SELECT DISTINCT transaction_id FROM shop_transactions"
    assert_matches_sql(result.select("transaction_id"), medium_shop, ids_sql)
    _, days, times = zip(*collect_rows(result))
    all_days = [date(2025, 1, 1) + timedelta(offset) for offset in range(366)]
    assert set(days) == set(all_days)
    assert_matches_distribution(
        days, {day: 1 if day.weekday() >= 5 else 0.7 for day in all_days}
    )
    assert_matches_distribution(
        (day.weekday() >= 5 for day in days), {True: 104, False: 262 * 0.7}
    )
    assert_matches_distribution(
        times,
        uniform_weights(f"{h:02}:{m:02}:00" for h in range(8, 24) for m in range(60)),
    )


def test_persona_assignment_is_weighted_by_age_and_deterministic(spark):
    customers_df = spark.range(20_000).selectExpr(
        "id AS customer_id", "18 + id % 52 AS age", "string(null) AS persona"
    )
    assigned = collect_rows(assignment.assign_persona(customers_df))
    young, older = (
        [row[2] for row in assigned if (row[1] < 30) == is_young]
        for is_young in (True, False)
    )
    assert_matches_distribution(young, {"Trend_Setter": 6, "Bargain_Hunter": 4})
    assert_matches_distribution(older, {"Premium_Loyalist": 7, "Practical_Buyer": 3})
    assert_rows_equal(assignment.assign_persona(customers_df.repartition(3)), assigned)

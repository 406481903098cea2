"""Test that training, iterative, sampling and sketch jobs handle empty input without failing."""

from __future__ import annotations

import pytest

from tillroll.plans import (
    customers,
    estimates,
    forecasts,
    generation,
    predictions,
    recommendations,
    reviews,
)
from tillroll.streaming import orders


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_segments,
        customers.lookalike_customers,
        customers.rfm_quintile_scores,
        customers.shopping_sessions,
        estimates.approx_order_value_quantiles,
        estimates.approx_frequent_phrases,
        forecasts.revenue_forecast,
        generation.exact_transaction_sample,
        orders.stream_daily_revenue,
        predictions.customer_value_forecast,
        predictions.product_demand_forecast,
        recommendations.copurchase_groups,
        recommendations.copurchase_rank,
        recommendations.frequent_label_sets,
        reviews.complaint_topics,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []

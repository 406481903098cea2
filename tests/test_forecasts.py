"""Test SARIMA forecasts against a day-by-day reference implementation of the model equation."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.polynomial.polynomial import polymul

from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal, run_query
from tillroll.kernels import sarima
from tillroll.operators import forecast, series
from tillroll.plans import forecasts
from tillroll.plans.forecasts_sql import DAILY_REVENUE_SERIES
from tillroll.plans.inputs import read_transactions
from tillroll.plans.inputs_sql import SALES_CTE
from tillroll.sources.store import Store

FORECAST_COLUMNS = ["forecast", "lower_bound", "upper_bound"]


def lag_polynomial(daily_coef: float, weekly_coef: float) -> np.ndarray:
    return polymul([1, daily_coef], [1, 0, 0, 0, 0, 0, 0, weekly_coef])


def solve_recurrence(
    inputs, input_coefs, output_coefs, initial_values=()
) -> np.ndarray:
    """Solve output_coefs(B) out = input_coefs(B) inputs, continuing from ``initial_values``."""
    convolved = np.convolve(inputs, input_coefs)
    out = list(initial_values)
    for day in range(len(out), len(inputs)):
        out.append(
            convolved[day] - sum(c * x for c, x in zip(output_coefs[1:], reversed(out)))
        )
    return np.array(out)


def compute_residuals(y: np.ndarray, model) -> np.ndarray:
    ar, ma, sar, sma = model
    return solve_recurrence(
        np.convolve(y, lag_polynomial(-1, -1), "valid"),
        lag_polynomial(-ar, -sar),
        lag_polynomial(ma, sma),
    )


def simulate_series(errors: np.ndarray, model, initial_values=(0,) * 8) -> np.ndarray:
    ar, ma, sar, sma = model
    differenced = solve_recurrence(
        errors, lag_polynomial(ma, sma), lag_polynomial(-ar, -sar)
    )
    return solve_recurrence(
        np.pad(differenced, (8, 0)), [1], lag_polynomial(-1, -1), initial_values
    )


def clipped_forecast_interval(y: np.ndarray, model) -> np.ndarray:
    residuals = compute_residuals(y, model)
    mean = simulate_series(np.pad(residuals, (0, 30)), model, y[:8])[-30:]
    impulse_response = simulate_series(np.eye(30)[0], model)[-30:]
    margin = 1.959964 * np.sqrt(np.mean(residuals**2) * np.cumsum(impulse_response**2))
    return np.column_stack([mean.clip(0), (mean - margin).clip(0), mean + margin])


def assert_forecast_interval(rows: pd.DataFrame, y: pd.Series, model) -> None:
    rows = rows.sort_values("sale_date")
    expected = clipped_forecast_interval(y.to_numpy(), model)
    assert rows.sale_date.tolist() == [
        y.index[-1].date() + timedelta(n) for n in range(1, 31)
    ]
    np.testing.assert_allclose(
        rows[FORECAST_COLUMNS], expected, atol=1e-6 * np.abs(expected).max()
    )


def load_daily_series(
    data_dir: str, keys: list[str], source: str
) -> dict[tuple, pd.Series]:
    sql = f"""WITH {SALES_CTE} SELECT {", ".join(keys)}, sale_date, coalesce(sum(revenue), 0) AS y
        FROM {source} GROUP BY ALL ORDER BY sale_date"""
    daily_totals = run_query(data_dir, sql).dropna().set_index("sale_date")
    return {
        key: rows.y.asfreq("D", fill_value=0)
        for key, rows in daily_totals.groupby(keys)
    }


@pytest.mark.parametrize(
    "model", [(0.3, -0.8, 0.1, -0.9), (-0.5, -0.3, 0.6, 0.3), (0.8, 0.4, -0.5, -0.4)]
)
def test_fit_recovers_known_coefficients(model):
    y = simulate_series(np.random.default_rng(0).normal(scale=20, size=4000), model)
    estimates, variance = sarima.fit(y, 7)
    np.testing.assert_allclose(estimates, model, atol=0.06)
    assert variance == pytest.approx(400, rel=0.06)
    assert variance <= np.mean(compute_residuals(y, model) ** 2)


def test_prediction_interval_covers_about_95_percent_of_holdout():
    rng, covered = np.random.default_rng(1), []
    for _ in range(100):
        y = simulate_series(rng.normal(size=400), (0.3, -0.8, 0.1, -0.7))
        mean, std_error = sarima.forecast(y[:-30], sarima.fit(y[:-30], 7)[0], 7, 30)
        covered.append(np.abs(y[-30:] - mean) <= 1.96 * std_error)
    assert np.mean(covered) == pytest.approx(0.95, abs=0.03)


def test_forecast_is_exact_for_noiseless_trend_with_weekly_seasonality():
    y = np.round(
        0.1 * np.arange(90) + np.resize([5.1, 0.3, 2.2, 7.7, 1.9, 9.4, 3.3], 90), 2
    )
    model, variance = sarima.fit(y[:60], 7)
    assert not model.any() and variance == 0
    mean, std_error = sarima.forecast(y[:60], model, 7, 30)
    np.testing.assert_allclose(mean, y[60:])
    assert not std_error.any()


def test_revenue_forecast_returns_90_days_of_actuals_and_forecast(
    spark, small_shop, tmp_path
):
    result = forecasts.revenue_forecast(spark, small_shop, tmp_path)
    actuals_sql = f"""SELECT sale_date, total_revenue AS actual_revenue
        FROM ({DAILY_REVENUE_SERIES}) ORDER BY sale_date DESC LIMIT 90"""
    assert_matches_sql(
        result.where("kind = 'actual'").drop("kind", *FORECAST_COLUMNS),
        small_shop,
        actuals_sql,
    )

    y = (
        run_query(small_shop, DAILY_REVENUE_SERIES)
        .set_index("sale_date")
        .total_revenue.sort_index()
    )
    forecast_pdf = result.where("kind = 'forecast'").toPandas()
    assert_forecast_interval(forecast_pdf, y, sarima.fit(y.to_numpy(), 7)[0])
    (summary,) = Store(spark, tmp_path).read("revenue_forecast_summary").collect()
    assert summary.projected_total == pytest.approx(forecast_pdf.forecast.sum())


def test_short_series_returns_only_actuals(spark, corner_shop):
    assert_rows_equal(
        forecasts.revenue_forecast(spark, corner_shop).select("kind"), [("actual",)] * 6
    )


def test_forecast_summary_breaks_ties_by_earliest_date(spark, tmp_path):
    lines = [
        shops.line(1, day="2025-01-01", paid="0"),
        shops.line(2, day="2025-01-30", paid="0"),
    ]
    data_dir = shops.write_shop(tmp_path, shop_transactions=lines)
    flat_forecast = forecast.forecast_sarima(
        series.daily_revenue(read_transactions(spark, data_dir))
    )
    (summary,) = forecast.forecast_summary(flat_forecast).collect()
    assert str(summary.best_date) == str(summary.worst_date) == "2025-01-31"

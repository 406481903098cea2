"""Daily revenue series and 30-day forecasts: shop-wide, per category, and per city and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import forecast, series
from tillroll.operators.forecast import Coefficients, clip_forecast, forecast_sarima
from tillroll.plans.inputs import read_transactions, read_enriched_sales, product_sales
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store

BY_PRODUCT = ("product_id",)
BY_CATEGORY = ("category",)
BY_CITY_AND_CATEGORY = ("city", "category")
TYPICAL_COEFFICIENTS = Coefficients(ar=0.3, ma=-0.8, sar=0.1, sma=-0.9)


def revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the shop-wide revenue forecast and its summary.

    The result covers 90 days of history and a 30-day forecast with a 95% prediction interval.
    """
    store = Store(spark, output_dir)
    daily_revenue = materialize(
        series.daily_revenue(read_transactions(spark, data_dir))
    )
    history_and_forecast = forecast.union_history_and_forecast(
        series.get_recent_history(daily_revenue),
        clip_forecast(forecast_sarima(daily_revenue)),
    )
    published = store.publish("revenue_forecast", history_and_forecast)
    forecast_rows = published.filter(published.kind == "forecast")
    store.publish("revenue_forecast_summary", forecast.forecast_summary(forecast_rows))
    return published


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all order lines to daily revenue, filling days without sales with 0."""
    return series.fill_gaps(
        series.daily_revenue(read_transactions(spark, data_dir))
    ).drop("units")


def product_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's last 90 days of units and revenue, for trend charts."""
    daily_revenue = series.daily_revenue(read_transactions(spark, data_dir), BY_PRODUCT)
    return series.get_recent_history(daily_revenue, BY_PRODUCT)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a category's revenue deviates from its weekday baseline by more than 50%."""
    filled = series.fill_gaps(
        _load_daily_category_revenue(spark, data_dir), BY_CATEGORY
    )
    return series.detect_revenue_anomalies(filled, BY_CATEGORY)


def series_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish one SARIMA model per city and category."""
    models = forecast.fit_sarima(
        _load_daily_city_category_revenue(spark, data_dir), BY_CITY_AND_CATEGORY
    )
    return Store(spark, output_dir).publish("series_models", models)


def city_category_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per city and category, fitting a separate model to each series."""
    daily_revenue = _load_daily_city_category_revenue(spark, data_dir)
    return clip_forecast(forecast_sarima(daily_revenue, BY_CITY_AND_CATEGORY))


def forecast_from_coefficients(
    spark: SparkSession,
    data_dir: str,
    coefficients: Coefficients | DataFrame = TYPICAL_COEFFICIENTS,
) -> DataFrame:
    """Forecast each category's revenue from the given coefficients, without refitting."""
    daily_revenue = _load_daily_category_revenue(spark, data_dir)
    return clip_forecast(forecast_sarima(daily_revenue, BY_CATEGORY, coefficients))


def forecast_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each category's daily forecast, and return its total and highest and lowest days."""
    daily_forecast = clip_forecast(
        forecast_sarima(_load_daily_category_revenue(spark, data_dir), BY_CATEGORY)
    )
    published = Store(spark, output_dir).publish("category_forecasts", daily_forecast)
    return forecast.forecast_summary(published, BY_CATEGORY)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest category forecasts at three cutoffs against a weekly seasonal naive baseline."""
    return forecast.backtest(_load_daily_category_revenue(spark, data_dir), BY_CATEGORY)


def _load_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_revenue(product_sales(spark, data_dir, "category"), BY_CATEGORY)


def _load_daily_city_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_revenue(
        read_enriched_sales(spark, data_dir), BY_CITY_AND_CATEGORY
    )

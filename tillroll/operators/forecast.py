"""Revenue forecasts with weekly seasonality for any number of series in parallel.

Sales are aggregated to one row per series, whose size is bounded by the date range. These rows are
distributed across tasks that fit and forecast each series independently. Missing days count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    min_by,
    pandas_udf,
    posexplode,
    struct,
    unix_date,
    when,
)

from tillroll.functions.money import money_sum
from tillroll.kernels import sarima
from tillroll.operators.partitioning import get_target_partition_count
from tillroll.operators.series import fill_gaps
from tillroll.sources.scratch import materialize

DAYS_PER_WEEK = 7
HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 30


class Coefficients(NamedTuple):
    """Daily and weekly autoregressive and moving-average terms; see ``kernels.sarima``."""

    ar: float
    ma: float
    sar: float
    sma: float


def fit_sarima(
    daily_sales: DataFrame, keys: Sequence[str] = (), period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Fit coefficients and ``sigma2`` per series; ``status`` is ``too_short`` under 30 days."""
    status = when(col("n_days") >= _min_history_days(period), "ok").otherwise(
        "too_short"
    )
    fitted = _collect_series(daily_sales, keys).withColumn(
        "model", _fit_model_column(period)
    )
    return fitted.select(*keys, "n_days", status.alias("status"), "model.*")


def forecast_sarima(
    daily_sales: DataFrame,
    keys: Sequence[str] = (),
    coefficients: Coefficients | DataFrame | None = None,
    horizon: int = HORIZON_DAYS,
    confidence_level: float = 0.95,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast the mean and prediction interval per ``step``, skipping series that are too short.

    ``coefficients`` is one set for all series, a table from ``fit_sarima``, or ``None`` to fit them.
    """
    series = _collect_series(daily_sales, keys).where(
        col("n_days") >= _min_history_days(period)
    )
    if coefficients is None:
        series = series.withColumn("model", _fit_model_column(period))
    else:
        series = _with_coefficients(series, keys, coefficients)

    @pandas_udf("mean array<double>, error array<double>")
    def forecast_series(
        days: pd.Series, revenues: pd.Series, models: pd.DataFrame
    ) -> pd.DataFrame:
        coefficient_rows = models[list(Coefficients._fields)].to_numpy()
        forecasts = [
            sarima.forecast(_to_dense_series(*observed), model, period, horizon)
            for *observed, model in zip(days, revenues, coefficient_rows)
        ]
        return pd.DataFrame(forecasts, columns=["mean", "error"])

    margin = get("path.error", "index") * NormalDist().inv_cdf(
        (1 + confidence_level) / 2
    )
    step = col("index") + 1
    return (
        series.select(
            *keys,
            "last_date",
            forecast_series("days", "revenues", "model").alias("path"),
        )
        .select("*", posexplode("path.mean").alias("index", "forecast"))
        .select(
            *keys,
            step.alias("step"),
            date_add("last_date", step).alias("sale_date"),
            "forecast",
            (col("forecast") - margin).alias("lower_bound"),
            (col("forecast") + margin).alias("upper_bound"),
        )
    )


def clip_forecast(forecast: DataFrame) -> DataFrame:
    """Clip negative forecasts and lower bounds to 0, leaving the upper bound unchanged."""
    clipped = {name: greatest(name, lit(0.0)) for name in ("forecast", "lower_bound")}
    return forecast.withColumns(clipped)


def forecast_summary(forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each series' forecast total and best and worst day, breaking ties by earliest date."""
    value = col("forecast")
    summary = forecast.groupBy(*keys).agg(
        date_sub(F.min("sale_date"), 1).alias("last_date"),
        F.sum(value).alias("projected_total"),
        min_by("sale_date", struct(-value, "sale_date")).alias("best_date"),
        F.max(value).alias("best_value"),
        min_by("sale_date", struct(value, "sale_date")).alias("worst_date"),
        F.min(value).alias("worst_value"),
    )
    return summary.where(isnotnull("last_date"))


def union_history_and_forecast(
    history: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union actual and forecast rows, labelling each in the ``kind`` column."""
    actual_rows = history.select(
        *keys,
        "sale_date",
        lit("actual").alias("kind"),
        col("total_revenue").alias("actual_revenue"),
    )
    forecast_rows = forecast.drop("step").withColumn("kind", lit("forecast"))
    return actual_rows.unionByName(forecast_rows, allowMissingColumns=True)


def backtest(
    daily_sales: DataFrame,
    keys: Sequence[str] = (),
    days_back: Sequence[int] = (30, 60, 90),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast from cutoffs ``days_back`` days before each series ends, and compare with actuals.

    The baseline is a seasonal naive forecast that repeats the last week before the cutoff.
    """
    sale_date = col("sale_date")
    revenue = col("total_revenue")
    series = materialize(fill_gaps(daily_sales, keys).select(*keys, sale_date, revenue))
    training_data = (
        series.withColumn("last_date", F.max(sale_date).over(Window.partitionBy(*keys)))
        .withColumn("days_back", explode(lit(list(days_back))))
        .withColumn("cutoff_date", date_sub("last_date", "days_back"))
        .where(sale_date <= col("cutoff_date"))
    )
    fold_keys = [*keys, "cutoff_date"]
    baseline_date = date_add(
        "cutoff_date", (col("step") - 1) % DAYS_PER_WEEK + 1 - DAYS_PER_WEEK
    )
    return (
        clip_forecast(forecast_sarima(training_data, fold_keys, horizon=horizon))
        .withColumn("repeated_day", baseline_date)
        .join(series, [*keys, "sale_date"])
        .join(series.toDF(*keys, "repeated_day", "naive"), [*keys, "repeated_day"])
        .groupBy(fold_keys)
        .agg(
            money_sum(revenue).alias("actual_total"),
            avg(F.abs(revenue - col("naive")).cast("double")).alias("naive_mae"),
            avg(F.abs(revenue - col("forecast"))).alias("model_mae"),
            count_if(revenue.between(col("lower_bound"), col("upper_bound")))
            .cast("int")
            .alias("n_covered"),
        )
    )


def _min_history_days(period: int) -> int:
    return max(MIN_HISTORY_DAYS, 4 * period + 2)


def _collect_series(daily_sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    observation = struct(
        unix_date("sale_date").alias("days"),
        col("total_revenue").cast("double").alias("revenues"),
    )
    series = daily_sales.groupBy(*keys).agg(
        F.max("sale_date").alias("last_date"),
        (datediff(F.max("sale_date"), F.min("sale_date")) + 1).alias("n_days"),
        collect_list(observation).alias("observed"),
    )
    if keys:
        # These rows are so small that adaptive execution would coalesce them into one partition.
        series = series.repartition(
            get_target_partition_count(daily_sales.sparkSession)
        )
    return series.select(
        *keys, "last_date", "n_days", "observed.days", "observed.revenues"
    )


def _with_coefficients(
    series: DataFrame, keys: Sequence[str], coefficients: Coefficients | DataFrame
) -> DataFrame:
    if isinstance(coefficients, Coefficients):
        coefficient_cols = [
            lit(float(value)).alias(name)
            for name, value in coefficients._asdict().items()
        ]
        return series.withColumn("model", struct(*coefficient_cols))
    fitted = coefficients.where(col("status") == "ok")
    models = fitted.select(*keys, struct(*Coefficients._fields).alias("model"))
    if keys:
        return series.join(models, list(keys))
    model_row = models.first()
    if model_row is None:
        raise ValueError("The coefficient table holds no fitted model")
    return _with_coefficients(series, keys, Coefficients(*model_row.model))


def _fit_model_column(period: int) -> Column:
    field_names = [*Coefficients._fields, "sigma2"]
    min_days = _min_history_days(period)

    @pandas_udf(", ".join(f"{name} double" for name in field_names))
    def fit(days: pd.Series, revenues: pd.Series) -> pd.DataFrame:
        estimates = np.full((len(days), len(field_names)), np.nan)
        for row_index, series in enumerate(map(_to_dense_series, days, revenues)):
            if len(series) >= min_days:
                estimates[row_index] = np.append(*sarima.fit(series, period))
        return pd.DataFrame(estimates, columns=field_names)

    return fit("days", "revenues")


def _to_dense_series(days: np.ndarray, revenues: np.ndarray) -> np.ndarray:
    return np.bincount(days - days.min(), revenues) if len(days) else np.empty(0)

"""Daily time series with one row per key and date. Empty keys produce one shop-wide series.

Sales are aggregated by day first, so each window partition has at most one row per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    date_sub,
    explode,
    get,
    greatest,
    isnotnull,
    lead,
    sequence,
    size,
    sort_array,
    unix_date,
    weekday,
    when,
)

from tillroll.functions.money import money_or_zero, money_sum
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.cleaning import filter_valid_dates

RECENT_DAYS = 90


def daily_revenue(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``units`` and ``total_revenue`` for each day with sales, excluding null keys."""
    valid_sales = filter_valid_dates(transactions)
    for key in keys:
        valid_sales = valid_sales.filter(isnotnull(key))
    return valid_sales.groupBy(*keys, "sale_date").agg(
        sum_or_zero("quantity").alias("units"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def fill_gaps(
    daily_sales: DataFrame, keys: Sequence[str] = (), last_n_days: int | None = None
) -> DataFrame:
    """Zero-fill missing dates within each series' date range and flag them with ``is_filled``.

    If ``last_n_days`` is set, only that many days at the end of each series are returned.
    """
    sale_date = col("sale_date")
    series_window = Window.partitionBy(*keys)
    end_date = coalesce(
        date_sub(lead(sale_date).over(series_window.orderBy(sale_date)), 1), sale_date
    )
    start_date = sale_date
    if last_n_days is not None:
        start_date = greatest(
            sale_date, date_sub(F.max(sale_date).over(series_window), last_n_days - 1)
        )
    is_filled = col("day") != sale_date
    return (
        daily_sales.withColumns({"since": start_date, "until": end_date})
        .filter(col("since") <= col("until"))
        .withColumn("day", explode(sequence(unix_date("since"), unix_date("until"))))
        .withColumn("day", date_from_unix_date("day"))
        .select(
            *keys,
            col("day").alias("sale_date"),
            when(is_filled, 0).otherwise(col("units")).alias("units"),
            money_or_zero(when(~is_filled, col("total_revenue"))).alias(
                "total_revenue"
            ),
            is_filled.alias("is_filled"),
        )
    )


def get_recent_history(
    daily_sales: DataFrame, keys: Sequence[str] = (), days: int = RECENT_DAYS
) -> DataFrame:
    """Return the last ``days`` days of each series, with gaps filled."""
    return fill_gaps(daily_sales, keys, days).drop("is_filled")


def detect_revenue_anomalies(
    series: DataFrame,
    keys: Sequence[str] = (),
    lookback_weeks: int = 8,
    spike_pct: int = 150,
    drop_pct: int = 50,
) -> DataFrame:
    """Return the days with a revenue spike or drop in a gap-filled series.

    The baseline is the median for the same weekday over the previous ``lookback_weeks`` weeks.
    """
    revenue = col("total_revenue")
    weekday_window = Window.partitionBy(*keys, weekday("sale_date")).orderBy(
        "sale_date"
    )
    prior_revenues = sort_array(
        collect_list(revenue).over(weekday_window.rowsBetween(-lookback_weeks, -1))
    )
    # Twice the median stays in whole cents, which keeps the comparisons exact.
    twice_median = get("earlier", (lookback_weeks - 1) // 2) + get(
        "earlier", lookback_weeks // 2
    )
    direction = when(revenue * 200 > twice_median * spike_pct, "spike").when(
        revenue * 200 < twice_median * drop_pct, "drop"
    )
    return (
        series.withColumn("earlier", prior_revenues)
        .filter(
            (size("earlier") == lookback_weeks)
            & (twice_median > 0)
            & direction.isNotNull()
        )
        .select(
            *keys,
            "sale_date",
            revenue,
            (twice_median.cast("double") / 2).alias("baseline"),
            direction.alias("direction"),
        )
    )

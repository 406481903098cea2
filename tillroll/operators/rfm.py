"""Recency, frequency and monetary (RFM) features, monthly snapshots, quintiles and cohorts.

Windows run over one row per customer and month, so high-volume buyers do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    isnotnull,
    last_day,
    lead,
    lit,
    sequence,
    when,
)

from tillroll.functions.money import MONEY_TYPE, money_or_zero, money_sum
from tillroll.functions.numbers import safe_divide
from tillroll.functions.parsing import month_label, month_index, month_start
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.ranking import compute_cumulative_counts
from tillroll.sources.scratch import materialize

PURCHASE_FEATURES = ("recency", "frequency", "monetary", "avg_discount")
CUSTOMER_FEATURES = (*PURCHASE_FEATURES, "age")


def buyer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate last sale date, row count, spend and mean discount per ``customer_id``.

    Rows with a null ``customer_id`` are kept as their own group.
    """
    return transactions.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_date"),
        count("*").alias("frequency"),
        money_sum("total_revenue").alias("monetary"),
        avg("discount_rate").alias("avg_discount"),
    )


def with_recency(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add days since the last purchase to ``buyer_totals``, dropping null customer IDs."""
    return totals.filter(isnotnull("customer_id")).select(
        "customer_id",
        "last_date",
        datediff(as_of, "last_date").alias("recency"),
        "frequency",
        "monetary",
        "avg_discount",
    )


def rfm_features(transactions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Compute each buyer's purchase features from materialized totals.

    Recency is measured at ``as_of``, which defaults to the latest sale date.
    """
    totals = materialize(buyer_totals(transactions))
    if as_of is None:
        as_of = lit(totals.agg(F.max("last_date")).first()[0]).cast("date")
    return with_recency(totals, as_of).drop("last_date")


def rfm_with_demographics(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Join age and persona to the features, keeping only known customers."""
    return features.join(
        customers.select("customer_id", "age", "persona"), "customer_id"
    )


def monthly_snapshots(transactions: DataFrame) -> DataFrame:
    """Compute each buyer's month-end features, from their first month to the last in the data."""
    last_month = transactions.agg(month_start(F.max("sale_date"))).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = _aggregate_customer_months(transactions).select(
        "customer_id",
        "month",
        add_months(lead("month").over(customer_window), -1).alias("until"),
        "last_date",
        F.sum("n_orders").over(cumulative_window).alias("frequency"),
        F.sum("total_revenue").over(cumulative_window).alias("monetary"),
        safe_divide(
            F.sum("discount_sum").over(cumulative_window),
            F.sum("n_discounts").over(cumulative_window),
        ).alias("avg_discount"),
    )
    offsets = _month_offsets(col("month"), col("until"))
    as_of = last_day(add_months("month", col("months_since")))
    return (
        running_totals.withColumn("until", coalesce("until", last_month))
        .withColumn("months_since", explode(offsets))
        .withColumns({"as_of": as_of, "recency": datediff(as_of, "last_date")})
        .select("customer_id", "as_of", *PURCHASE_FEATURES)
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-purchase cohort."""
    cohort_activity = materialize(
        _aggregate_customer_months(transactions)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("n_active"), F.sum("total_revenue").alias("total_revenue")
        )
    )
    cohort_months = (
        cohort_activity.filter(col("cohort") == col("month"))
        .select("cohort", col("n_active").alias("cohort_size"))
        .withColumn("until", cohort_activity.agg(F.max("month")).scalar())
        .withColumn(
            "months_since", explode(_month_offsets(col("cohort"), col("until")))
        )
        .withColumn("month", add_months("cohort", col("months_since")))
    )
    n_active = coalesce("n_active", lit(0))
    return cohort_months.join(cohort_activity, ["cohort", "month"], "left").select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        n_active.alias("n_active"),
        (n_active / col("cohort_size")).alias("retention"),
        money_or_zero("total_revenue").alias("total_revenue"),
    )


def quintile_scores(features: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5, adding one per full quintile of strictly lower-ranked buyers.

    The twelve exact quintile boundaries are computed first and buyers are compared against them,
    which avoids ranking every buyer. ``features`` should already be materialized.
    """
    buyers = features.filter(isnotnull("recency"))
    metrics = {
        "r_score": -col("recency"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = buyers.select(
        *[metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items()]
    )
    unpivoted = metric_values.unpivot([], list(metrics), "score", "merit")
    cumulative_counts = compute_cumulative_counts(unpivoted, ["score"], "merit")

    n_buyers = buyers.count()
    n_at_or_below = col("n_below") + col("n_equal")
    cutoffs = [
        F.min(when(n_at_or_below * 5 >= quintile * n_buyers, col("merit")))
        for quintile in range(1, 5)
    ]
    cutoffs_by_score = dict(
        cumulative_counts.groupBy("score").agg(array(*cutoffs)).collect()
    )
    scores = {
        name: sum(
            (
                (metric > cutoff).cast("int")
                for cutoff in cutoffs_by_score.get(name, [])
            ),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    rfm_code = concat_ws("", *scores).alias("rfm_code")
    return buyers.withColumns(scores).select("customer_id", *scores, rfm_code)


def _aggregate_customer_months(transactions: DataFrame) -> DataFrame:
    return (
        filter_valid_dates(transactions)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("n_orders"),
            money_sum("total_revenue").alias("total_revenue"),
            F.sum("discount_rate").alias("discount_sum"),
            count("discount_rate").alias("n_discounts"),
        )
    )


def _month_offsets(start_date: Column, end_date: Column) -> Column:
    """Return the sequence from 0 through the number of calendar months between two dates."""
    return sequence(lit(0), month_index(end_date) - month_index(start_date))

"""Parse raw order lines into typed sales and enrich them with dimension tables."""

from __future__ import annotations

import math
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    date_sub,
    format_string,
    isnotnull,
    isnull,
    lit,
    max_by,
)
from pyspark.sql.types import NumericType

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.functions.money import line_revenue
from tillroll.functions.numbers import row_hash
from tillroll.functions.parsing import parse_date, parse_percent
from tillroll.functions.text import product_label
from tillroll.operators.joins import lookup_join, star_join


def clean_transactions(transactions: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``sale_date``, ``discount_rate``, ``total_revenue`` and ``is_malformed``.

    An unparseable date or discount becomes null and marks the row as malformed; with ``strict``
    it fails the job instead. A numeric discount column is assumed to hold fractions already.
    """
    raw_date = col("txn_date")
    discount = col("discount_applied")
    is_numeric = isinstance(
        transactions.schema["discount_applied"].dataType, NumericType
    )
    cleaned = transactions.withColumns(
        {
            "sale_date": parse_date(raw_date),
            "discount_rate": (
                discount.cast("double") if is_numeric else parse_percent(discount)
            ),
            "total_revenue": line_revenue(col("quantity"), col("total_amount_paid")),
        }
    ).withColumn(
        "is_malformed",
        (raw_date.isNotNull() & isnull("sale_date"))
        | (discount.isNotNull() & isnull("discount_rate")),
    )
    if not strict:
        return cleaned
    error_message = format_string(
        "Transaction %s has an unreadable date or discount: '%s', '%s'",
        "transaction_id",
        raw_date,
        discount,
    )
    return cleaned.filter(assert_true(~col("is_malformed"), error_message).isNull())


def filter_valid_dates(transactions: DataFrame) -> DataFrame:
    """Keep the cleaned transactions with a non-null ``sale_date``."""
    parsed = transactions.withColumn("sale_date", prevent_pushdown("sale_date"))
    return parsed.filter(isnotnull("sale_date"))


def get_latest_sale_date(transactions: DataFrame) -> date | None:
    """Return the latest ``sale_date``, used as the as-of date, or ``None`` if there is none."""
    return transactions.agg(F.max("sale_date")).first()[0]


def get_cutoff_date(transactions: DataFrame, lookback_days: int) -> Column:
    """Return the date ``lookback_days`` before the latest sale date, as a constant column."""
    return date_sub(lit(get_latest_sale_date(transactions)).cast("date"), lookback_days)


def latest_value_aggs(*columns: str) -> list[Column]:
    """Build aggregates that take ``columns`` from the latest row by ``loaded_at``, even if null."""
    return [max_by(name, "loaded_at").alias(name) for name in columns]


def deduplicate_order_lines(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``transaction_id``, with the most recently loaded ``columns``."""
    return order_lines.groupBy("transaction_id").agg(*latest_value_aggs(*columns))


def content_checksum(df: DataFrame) -> Column:
    """Build an aggregate checksum over all values that is independent of row order."""
    return coalesce(F.sum(row_hash(df.columns).cast("decimal(20,0)")), lit(0))


def split_load_batches(order_lines: DataFrame, n_batches: int) -> dict[str, DataFrame]:
    """Split lines into up to ``n_batches`` load date ranges, keyed by time range and checksum."""
    load_date = col("loaded_at").cast("date")
    bounds = F.min("loaded_at"), F.max("loaded_at")
    daily_stats = sorted(
        order_lines.groupBy(load_date)
        .agg(*bounds, content_checksum(order_lines))
        .collect()
    )
    batches = {}
    for batch_stats in batched(
        daily_stats, max(1, math.ceil(len(daily_stats) / n_batches))
    ):
        dates, start_times, end_times, checksums = zip(*batch_stats)
        batch_id = f"{start_times[0].isoformat()}/{end_times[-1].isoformat()}/{sum(map(int, checksums))}"
        batches[batch_id] = order_lines.filter(load_date.between(dates[0], dates[-1]))
    return batches


def join_products(
    df: DataFrame,
    products: DataFrame,
    *columns: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Inner-join transactions or reviews to products, adding ``columns`` (all by default).

    The derived label, ``product_name``, is available alongside the product table's own columns.
    """
    labelled = products.withColumn("product_name", product_label())
    product_lookup = labelled.select("product_id", *columns) if columns else labelled
    return lookup_join(df, product_lookup, "product_id", sample_from=sample_from)


def sales_master(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join transactions to customers and products; ``how='left'`` keeps unmatched transactions."""
    sales = star_join(
        transactions, {"product_id": products, "customer_id": customers}, how
    )
    return sales.withColumn("product_name", product_label())

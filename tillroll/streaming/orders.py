"""Streaming jobs that incrementally update tables from order lines.

Late data is always included, so no watermarks are used. Running aggregates use Spark's state
store. State that would grow with every row, such as deduplication keys, is kept in stored tables
instead, where each batch reads only the buckets that its keys map to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when

from tillroll.functions.money import money_sum
from tillroll.operators import baskets, rfm, sales
from tillroll.operators.cleaning import filter_valid_dates, sales_master, join_products
from tillroll.session import run_concurrently
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tillroll.sources.scratch import checkpoint
from tillroll.sources.store import Store
from tillroll.sources.tables import read_tables
from tillroll.streaming.feeds import read_order_stream, run_stream, upsert_into

GRACE_DAYS = 1


def stream_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated order lines to the clean or quarantine table and return their union."""
    store = Store(spark, output_dir)
    keys = ["transaction_id", "loaded_at"]
    clean_table = store.table("clean_lines", *keys)
    quarantine_table = store.table("quarantined_transactions", *keys)
    status = (
        when(isnull("sale_date"), "bad_date")
        .when(isnull("total_revenue"), "no_revenue")
        .when(col("is_malformed"), "bad_discount")
        .otherwise("ok")
    )
    lines_df = read_order_stream(store, data_dir, files_per_batch).select(
        *keys,
        "customer_id",
        "product_id",
        "sale_date",
        "discount_rate",
        "total_revenue",
        status.alias("status"),
    )

    def append_new_lines(batch_df: DataFrame, batch_id: str) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        is_valid = col("status") == "ok"
        run_concurrently(
            spark,
            lambda: clean_table.append_unseen(batch_id, deduped_df.filter(is_valid)),
            lambda: quarantine_table.append_unseen(
                batch_id, deduped_df.filter(~is_valid)
            ),
        )

    run_stream(lines_df, store, "transaction_ingest", append_new_lines, every)
    return clean_table.read().union(quarantine_table.read())


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily order counts and revenue. Late rows update their original sale date."""
    store = Store(spark, output_dir)
    table = store.keyed_table("daily_revenue", "sale_date")
    is_late = datediff(col("loaded_at").cast("date"), "sale_date") > GRACE_DAYS
    daily_totals_df = (
        filter_valid_dates(read_order_stream(store, data_dir, files_per_batch))
        .groupBy("sale_date")
        .agg(
            count("*").alias("n_orders"),
            money_sum("total_revenue").alias("total_revenue"),
            count_if(is_late).alias("n_late"),
            money_sum(when(is_late, col("total_revenue"))).alias("late_revenue"),
        )
    )
    run_stream(daily_totals_df, store, "daily_revenue", upsert_into(table), every)
    return table.read()


def stream_rfm_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each buyer's RFM features without rescanning their purchase history.

    Recency changes daily for every buyer, so it is computed at read time. Lines without a
    customer are kept under a null ID, because they can also advance the latest sale date.
    """
    store = Store(spark, output_dir)
    table = store.keyed_table("buyer_totals", "customer_id")
    totals_df = rfm.buyer_totals(read_order_stream(store, data_dir, files_per_batch))
    run_stream(totals_df, store, "rfm_features", upsert_into(table), every)
    stored_df = table.read()
    return rfm.with_recency(stored_df, stored_df.agg(F.max("last_date")).scalar())


def stream_city_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order counts, units sold and revenue per city and category.

    Each batch is joined as a static DataFrame, with hot keys salted, then merged into the totals.
    """
    _, customers_df, products_df = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS
    )
    store = Store(spark, output_dir)
    keys = ["city", "category"]
    table = store.keyed_table("city_kpis", *keys)
    max_loaded_at = F.max("loaded_at").alias("loaded_at")

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        sales_df = sales_master(batch_df, customers_df, products_df).dropna(subset=keys)
        totals_df = sales_df.groupBy(keys).agg(*sales.order_measures(), max_loaded_at)
        table.merge(batch_id, totals_df, *sales.summed_measures(), max_loaded_at)

    lines_df = read_order_stream(store, data_dir, files_per_batch)
    projected_df = lines_df.select(
        "customer_id", "product_id", "quantity", "total_revenue", "loaded_at"
    )
    run_stream(projected_df, store, "city_kpis", merge_batch, every)
    return table.read().select(
        *keys,
        "n_orders",
        col("quantity").alias("items_sold"),
        "total_revenue",
        sales.avg_order_value(),
        col("loaded_at").alias("last_loaded_at"),
    )


def stream_pair_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain co-purchase counts, adding only pairs with an item new to the customer's basket."""
    _, products_df = read_tables(spark, data_dir, TRANSACTIONS, PRODUCTS)
    store = Store(spark, output_dir)
    basket_table = store.keyed_table("baskets", "customer_id")
    pair_table = store.keyed_table("pair_counts", "item_a", "item_b")

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = baskets.customer_baskets(
            join_products(batch_df, products_df, "product_name")
        )
        is_first_batch = not basket_table.folders(before=batch_id)
        previous_df = (
            incoming_df.limit(0)
            if is_first_batch
            else basket_table.read_around(batch_df, before=batch_id)
        )
        updated_df = basket_table.upsert(
            batch_id, baskets.get_updated_baskets(previous_df, incoming_df)
        )
        new_pairs_df = baskets.count_new_pairs(updated_df)
        pair_table.merge(
            batch_id, new_pairs_df, F.sum("n_customers").alias("n_customers")
        )

    lines_df = read_order_stream(store, data_dir, files_per_batch).select(
        "customer_id", "product_id"
    )
    run_stream(lines_df, store, "pair_counts", merge_batch, every)
    return pair_table.read()

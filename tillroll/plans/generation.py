"""Sampling, offer and synthetic data jobs. Output is deterministic for a given input and seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.operators import assignment, sampling
from tillroll.operators.cleaning import deduplicate_order_lines, sales_master
from tillroll.plans.inputs import read_shop_tables
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, SEASON_RULES, TRANSACTIONS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table, read_tables


def exact_transaction_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.35, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact fraction of the order lines, for example to request reviews.

    Order lines are first deduplicated to their most recently loaded version.
    """
    order_lines = deduplicate_order_lines(
        read_table(spark, data_dir, TRANSACTIONS), "customer_id", "product_id"
    )
    return sampling.sample_exact(order_lines, "transaction_id", fraction, seed)


def seasonal_thinning(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample order lines using the keep probabilities from the season rules."""
    transactions, customers, products, rules = read_shop_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS, SEASON_RULES
    )
    keys = ["transaction_id", "loaded_at"]
    sales = sales_master(transactions, customers, products, how="left")
    return sampling.seasonal_thinning(sales, rules, keys, seed).select(
        *keys, "keep_chance"
    )


def assign_persona(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing personas by sampling from an age-dependent distribution."""
    imputed = assignment.assign_persona(read_table(spark, data_dir, CUSTOMERS), seed)
    return imputed.select("customer_id", "age", "persona", "was_drawn")


def assign_discount(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a repeat-purchase offer for each product a customer has bought.

    The discount is sampled based on the customer's persona.
    """
    transactions, customers, products = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS
    )
    keys = ["customer_id", "product_id"]
    customer_products = materialize(transactions.select(keys).dropna().distinct())
    purchases = sales_master(customer_products, customers, products)
    offers = assignment.assign_discount(purchases, keys, seed=seed)
    return offers.select(
        *keys, "persona", "base_price", "offer_discount", "offer_price"
    )


def assign_order_time(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mask each order line's date and time with synthetic values independent of the originals."""
    transaction_ids = (
        read_table(spark, data_dir, TRANSACTIONS).select("transaction_id").distinct()
    )
    masked = assignment.assign_order_time(transaction_ids, "transaction_id", seed=seed)
    return masked.withColumnsRenamed(
        {"sale_date": "masked_date", "txn_time": "masked_time"}
    )

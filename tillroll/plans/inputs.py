"""Readers for the cleaned and enriched inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions, sales_master, join_products
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS
from tillroll.sources.tables import read_tables


def read_shop_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables, cleaning the transactions table if it is among them."""
    return [
        clean_transactions(table) if name == TRANSACTIONS else table
        for name, table in zip(table_names, read_tables(spark, data_dir, *table_names))
    ]


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cleaned order lines, including those with no matching customer or product."""
    return read_shop_tables(spark, data_dir, TRANSACTIONS)[0]


def product_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Inner join cleaned order lines to products, adding the given columns (all by default)."""
    return join_products(
        *read_shop_tables(spark, data_dir, TRANSACTIONS, PRODUCTS), *columns
    )


def read_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned order lines and inner join them to customers and products."""
    return sales_master(
        *read_shop_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS)
    )

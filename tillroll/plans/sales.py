"""Sales reporting jobs. Unless noted otherwise, only sales with a known customer and product
are included, and each ingested row counts as one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales, scorecards
from tillroll.operators.cleaning import join_products
from tillroll.operators.sentiment import score_reviews
from tillroll.plans.inputs import (
    read_transactions,
    read_enriched_sales,
    read_shop_tables,
)
from tillroll.sources.schemas import CUSTOMERS, LEXICON, PRODUCTS, REVIEWS, TRANSACTIONS
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table


def sales_overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four sales chart tables and return the KPIs, scanning the sales data once."""
    totals = materialize(
        _load_sales_totals(spark, data_dir, "city", "persona", "category", monthly=True)
    )
    store = Store(spark, output_dir)
    store.publish_all(
        revenue_by_category=sales.revenue_by_category(totals),
        city_category_pivot=sales.city_category_pivot(totals),
        age_histogram=age_histogram(spark, data_dir),
        monthly_revenue=sales.monthly_revenue(totals),
    )
    return store.publish("sales_overview_report", sales.key_figures(totals))


def dashboard_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard overview table: KPIs, top city, and category and monthly totals."""
    totals = materialize(
        _load_sales_totals(spark, data_dir, "city", "category", monthly=True)
    )
    return Store(spark, output_dir).publish(
        "dashboard_overview", sales.overview_sections(totals)
    )


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, orders, units and average order value without publishing them."""
    return sales.sales_kpis(_load_sales_totals(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the product categories by revenue."""
    return sales.revenue_by_category(_load_sales_totals(spark, data_dir, "category"))


def city_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units sold by city and category for a heat map."""
    return sales.city_category_pivot(
        _load_sales_totals(spark, data_dir, "city", "category")
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per persona in twenty age bins, including those with no purchases."""
    return sales.age_histogram(read_table(spark, data_dir, CUSTOMERS))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by the month of sale."""
    return sales.monthly_revenue(_load_sales_totals(spark, data_dir, monthly=True))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a KPI cube over city, persona, category and month."""
    transactions, customers, products = read_shop_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS
    )
    return sales.revenue_cube(
        join_products(transactions, products, "category"), customers
    )


def seasonal_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal demand by location, relative to its baseline."""
    return sales.seasonal_demand_index(read_enriched_sales(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all order lines with a valid date and time by weekday and hour."""
    return sales.weekday_hour_profile(read_transactions(spark, data_dir))


def persona_discount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount usage and cost by persona and category."""
    return sales.persona_discount_profile(read_enriched_sales(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, category rank and sentiment per catalog product, including unknown buyers."""
    products, transactions, reviews, lexicon = read_shop_tables(
        spark, data_dir, PRODUCTS, TRANSACTIONS, REVIEWS, LEXICON
    )
    return scorecards.product_scorecard(
        products, transactions, score_reviews(reviews, lexicon)
    )


def _load_sales_totals(
    spark: SparkSession, data_dir: str, *by: str, monthly: bool = False
) -> DataFrame:
    transactions, customers, products = read_shop_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, PRODUCTS
    )
    product_sales = join_products(transactions, products, "category")
    return sales.known_totals(product_sales, customers, *by, monthly=monthly)

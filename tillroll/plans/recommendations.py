"""Market basket analysis and recommendation jobs. A basket is a customer's full purchase history.

Most jobs use product labels such as ``'Jacket (Casual)'``; the last four use product IDs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators import baskets, graph, itemsets, recommend
from tillroll.operators.cleaning import get_cutoff_date, join_products
from tillroll.operators.cooccurrence import get_distinct_purchases, count_shared_buyers
from tillroll.plans.inputs import (
    read_transactions,
    read_enriched_sales,
    product_sales,
    read_shop_tables,
)
from tillroll.plans.reporting import report
from tillroll.session import run_concurrently
from tillroll.sources.schemas import PRODUCTS, TRANSACTIONS
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store

log = logging.getLogger(__name__)

# Default target labels for recommend_for_labels.
SHOWCASE_LABELS = ("Jacket (Streetwear)", "Sneakers (Sport)", "Dress (Casual)")
TEST_DAYS = 90


def bought_together_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, top_n: int = 3
) -> DataFrame:
    """Publish the top co-purchased labels for each label, ranked by customer count."""
    baskets_df = materialize(
        baskets.build_baskets_with_line_counts(
            product_sales(spark, data_dir, "product_name")
        )
    )
    top_companions = baskets.get_top_companions(
        baskets.build_cooccurrence_matrix(baskets_df.dropna()), top_n
    )
    store = Store(spark, output_dir)
    published, (n_lines,) = run_concurrently(
        spark,
        lambda: store.publish("bought_together_recommendations", top_companions),
        baskets_df.agg(sum_or_zero("n_lines")).first,
    )
    log.info("%d order lines have a known product", n_lines)
    return published


def dashboard_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top three co-purchased labels for each label sold to a known customer."""
    matrix = baskets.build_cooccurrence_matrix(
        baskets.customer_baskets(read_enriched_sales(spark, data_dir))
    )
    recommendations = baskets.pivot_top_companions(matrix)
    return Store(spark, output_dir).publish(
        "dashboard_recommendations", recommendations
    )


def distinct_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct labels sold to known customers, for a product picker."""
    return baskets.distinct_product_labels(
        read_enriched_sales(spark, data_dir)
    ).orderBy("product_name")


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct labels that each customer has bought."""
    return _load_baskets(spark, data_dir).withColumn("n_labels", size("labels"))


def label_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who bought both labels of each pair."""
    return baskets.get_unique_pair_counts(
        baskets.build_cooccurrence_matrix(_load_baskets(spark, data_dir))
    )


def recommend_for_labels(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = SHOWCASE_LABELS,
    top_n: int = 3,
) -> DataFrame:
    """Return the top co-purchased labels for ``targets``, without counting other pairs."""
    return baskets.get_top_companions(
        baskets.build_cooccurrence_matrix(_load_baskets(spark, data_dir), targets),
        top_n,
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise support, confidence and lift to distinguish affinity from popularity."""
    return baskets.association_rules(_load_baskets(spark, data_dir))


def frequent_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent label itemsets of any size with at least 2% support, as bundle candidates."""
    return itemsets.frequent_label_sets(_load_baskets(spark, data_dir))


def next_purchase_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label transitions between each customer's consecutive purchase dates."""
    return baskets.next_purchase_transitions(
        product_sales(spark, data_dir, "product_name")
    )


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unpurchased labels per customer, by co-occurrence with their basket."""
    baskets_df = materialize(_load_baskets(spark, data_dir))
    return recommend.recommend_labels(
        baskets_df, baskets.build_cooccurrence_matrix(baskets_df)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest co-purchase recommendations against a best-seller baseline on the last 90 days."""
    transactions, products = read_shop_tables(spark, data_dir, TRANSACTIONS, PRODUCTS)
    sales = join_products(transactions, products, "product_name")
    return recommend.backtest_label_offers(
        sales, get_cutoff_date(transactions, TEST_DAYS)
    )


def product_companions(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return the top co-purchased products for each known product, ranked by shared buyers."""
    top_companions = count_shared_buyers(
        get_distinct_purchases(product_sales(spark, data_dir)), top_n=top_n
    )
    return top_companions.select(
        col("target").alias("product_id"),
        "item_rank",
        col("item").alias("companion_id"),
        "n_customers",
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph to find cross-selling candidates."""
    purchases = get_distinct_purchases(read_transactions(spark, data_dir))
    return graph.product_centrality(purchases).withColumnRenamed("item", "product_id")


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products linked by high buyer overlap."""
    purchases = get_distinct_purchases(read_transactions(spark, data_dir))
    return graph.find_product_groups(purchases).withColumnRenamed("item", "product_id")


def collaborative_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ten unpurchased products per customer, holding out the last 90 days for testing."""
    transactions = read_transactions(spark, data_dir)
    is_training = col("sale_date") <= get_cutoff_date(transactions, TEST_DAYS)
    train_purchases = get_distinct_purchases(transactions.filter(is_training))
    model, best_sellers, test_purchases = run_concurrently(
        spark,
        lambda: recommend.fit_item_similarity_model(train_purchases),
        lambda: materialize(recommend.best_sellers(train_purchases)),
        lambda: get_distinct_purchases(transactions.filter(~is_training)),
    )
    recommendations = recommend.recommend_products(train_purchases, model, best_sellers)

    store = Store(spark, output_dir)
    published = store.publish(
        "collaborative_recommendations",
        recommendations.withColumnRenamed("item", "product_id"),
    )
    hits = recommend.count_hits(
        test_purchases,
        collaborative=published.withColumnRenamed("product_id", "item"),
        best_sellers=best_sellers,
    )
    report(store, "collaborative_hits", hits)
    return published


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.customer_baskets(product_sales(spark, data_dir, "product_name"))

"""Product and customer scorecards that combine purchases with review sentiment.

Facts are aggregated to one row per key before joining to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    struct,
    when,
)

from tillroll.functions.money import money_or_zero, money_sum
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import rank_descending
from tillroll.operators.sentiment import (
    mean_sentiment_score,
    sentiment_aggs,
    sentiment_rollup_aggs,
)


def product_scorecard(
    products: DataFrame, transactions: DataFrame, scored_reviews: DataFrame
) -> DataFrame:
    """Return each listed product's sales, category revenue rank, sentiment and mean rating."""
    sales = transactions.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("total_revenue").alias("total_revenue"),
        count_distinct("customer_id").alias("n_buyers"),
    )
    valid_rating = when(col("rating").between(1, 5), col("rating"))
    product_sentiment = scored_reviews.groupBy("product_id").agg(
        *sentiment_aggs(), avg(valid_rating).alias("avg_rating")
    )
    scorecards = (
        products.select("product_id", "category")
        .join(sales, "product_id", "left")
        .join(product_sentiment, "product_id", "left")
        .withColumns(
            {
                "total_revenue": money_or_zero("total_revenue"),
                "avg_score": mean_sentiment_score(),
            }
        )
        .fillna(0, ["units", "n_buyers", "n_reviews", "n_negative"])
    )
    return rank_descending(
        scorecards, ["category"], "total_revenue", "category_rank"
    ).select(
        "product_id",
        "category",
        "units",
        "total_revenue",
        "n_buyers",
        "category_rank",
        "n_reviews",
        "n_negative",
        "avg_score",
        "avg_rating",
    )


def customer_overview(
    customers: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    scored_reviews: DataFrame,
) -> DataFrame:
    """Return orders, spend, last purchase, favourite category and sentiment per known customer."""
    categories = products.select("product_id", "category")
    category_totals = (
        lookup_join(transactions, categories, "product_id", "left")
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("n_orders"),
            money_sum("total_revenue").alias("total_revenue"),
            F.max("sale_date").alias("last_date"),
        )
    )
    category_sort_key = when(
        isnotnull("category"), struct(-col("total_revenue"), "category")
    )
    customer_totals = category_totals.groupBy("customer_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("total_revenue").alias("total_revenue"),
        F.max("last_date").alias("last_date"),
        F.min(category_sort_key).getField("category").alias("favourite_category"),
    )

    transaction_sentiment = (
        scored_reviews.select(
            "review_id", "transaction_id", "sentiment_score", "sentiment_label"
        )
        .distinct()
        .groupBy("transaction_id")
        .agg(*sentiment_aggs())
    )
    transaction_customers = transactions.select("transaction_id", "customer_id")
    customer_sentiment = (
        lookup_join(transaction_customers, transaction_sentiment, "transaction_id")
        .distinct()
        .groupBy("customer_id")
        .agg(*sentiment_rollup_aggs())
    )
    return (
        customers.select("customer_id", "city", "persona")
        .join(customer_totals, "customer_id", "left")
        .join(customer_sentiment, "customer_id", "left")
        .withColumns(
            {
                "total_revenue": money_or_zero("total_revenue"),
                "avg_score": mean_sentiment_score(),
            }
        )
        .fillna(0, ["n_orders", "n_reviews", "n_negative"])
        .drop("score_sum")
    )

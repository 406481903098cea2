"""Streaming jobs that incrementally maintain tables from product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tillroll.operators import sentiment
from tillroll.operators.cleaning import latest_value_aggs, join_products
from tillroll.operators.joins import lookup_join
from tillroll.session import run_concurrently
from tillroll.sources.schemas import LEXICON, PRODUCTS, REVIEWS, TRANSACTIONS
from tillroll.sources.scratch import checkpoint
from tillroll.sources.store import Store
from tillroll.sources.tables import resolve_table_paths, read_tables
from tillroll.streaming.feeds import read_table_stream, read_order_stream, run_stream

MIN_REVIEWS = 10
ONE_NEGATIVE_IN = 3


def stream_complaint_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a watch list of products with ten or more reviews, at least a third negative.

    Reviews are deduplicated, and a product is removed when its negative share drops below a third.
    """
    _, products, lexicon = read_tables(spark, data_dir, REVIEWS, PRODUCTS, LEXICON)
    store = Store(spark, output_dir)
    scores_table = store.table("review_scores", "review_id")
    sentiment_table = store.keyed_table("product_moods", "product_id")
    watch_list_table = store.keyed_table("watch_list", "product_id")
    category_agg = F.max("category").alias("category")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        enriched_reviews = join_products(
            checkpoint(batch_df.distinct()), products, "category"
        )
        scored_reviews = sentiment.score_reviews(enriched_reviews, lexicon).drop(
            "review_text"
        )
        new_scores = scores_table.append_unseen(batch_id, scored_reviews)
        deltas = new_scores.groupBy("product_id").agg(
            category_agg, *sentiment.sentiment_aggs()
        )
        totals = sentiment_table.merge(
            batch_id, deltas, category_agg, *sentiment.sentiment_rollup_aggs()
        )
        candidates = totals.filter(col("n_reviews") >= MIN_REVIEWS).select(
            "product_id",
            "category",
            "n_reviews",
            "n_negative",
            sentiment.satisfaction_pct(sentiment.mean_sentiment_score()).alias(
                "satisfaction_pct"
            ),
        )
        meets_alert_threshold = col("n_negative") * ONE_NEGATIVE_IN >= col("n_reviews")
        watch_list_table.upsert(batch_id, candidates, keep=meets_alert_threshold)

    reviews = read_table_stream(spark, data_dir, REVIEWS, store, files_per_batch)
    run_stream(
        reviews.drop("transaction_id", "rating"),
        store,
        "complaint_alerts",
        process_batch,
        every,
    )
    return watch_list_table.read()


def stream_verified_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of reviews matched to order lines, with the customer ID and sale date.

    The join keys are ``transaction_id`` and ``product_id``. Either side may arrive arbitrarily
    late, and a reloaded order line updates its reviews. A Spark stream-stream join would need
    unbounded state to support this, so both sides are stored in tables instead.
    """
    resolve_table_paths(spark, data_dir, REVIEWS, TRANSACTIONS)
    store = Store(spark, output_dir)
    join_keys = ["transaction_id", "product_id"]
    value_cols = ["customer_id", "sale_date", "loaded_at"]
    reviews_table = store.table("review_claims", "transaction_id", "review_id")
    purchases_table = store.keyed_table("purchases", *join_keys)
    verified_table = store.keyed_table("verified_reviews", "review_id")

    reviews = read_table_stream(spark, data_dir, REVIEWS, store, files_per_batch)
    reviews = reviews.select("review_id", *join_keys, "rating")
    order_lines = read_order_stream(store, data_dir, files_per_batch)
    combined = reviews.unionByName(
        order_lines.select(*join_keys, *value_cols), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        is_review = isnotnull("review_id")
        latest_aggs = latest_value_aggs(*value_cols)
        batch_reviews = batch_df.filter(is_review).select(reviews.columns).distinct()
        batch_lines = batch_df.filter(~is_review).select(*join_keys, *value_cols)
        new_reviews, changed_lines = run_concurrently(
            spark,
            lambda: reviews_table.append_unseen(batch_id, batch_reviews),
            lambda: purchases_table.merge(batch_id, batch_lines, *latest_aggs),
        )
        matches = lookup_join(
            new_reviews, purchases_table.read_around(new_reviews), join_keys
        )
        if reviews_table.folders(before=batch_id):
            prior_reviews = reviews_table.read_around(changed_lines, before=batch_id)
            matches = matches.unionByName(
                lookup_join(prior_reviews, changed_lines, join_keys)
            )
        verified_table.upsert(
            batch_id, matches.select(*reviews.columns, "customer_id", "sale_date")
        )

    run_stream(
        combined.dropna(subset=join_keys),
        store,
        "verified_reviews",
        process_batch,
        every,
    )
    return verified_table.read()

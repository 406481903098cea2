"""Review sentiment, satisfaction and complaint analysis, based on text rather than star ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import complaints, sentiment, topics
from tillroll.operators.cleaning import join_products
from tillroll.operators.partitioning import repartition_if_small
from tillroll.plans.inputs import read_shop_tables
from tillroll.sources.schemas import LEXICON, PRODUCTS, REVIEWS, TRANSACTIONS
from tillroll.sources.store import Store
from tillroll.sources.tables import read_table, read_tables


def review_analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the scored reviews and a report of sentiment, top complaints and satisfaction."""
    store = Store(spark, output_dir)
    scored = store.publish(
        "scored_reviews", _load_scored_product_reviews(spark, data_dir)
    )
    return store.publish(
        "review_analysis_report", complaints.build_review_report(scored)
    )


def review_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all bigrams from each review."""
    return complaints.review_bigrams(
        repartition_if_small(read_table(spark, data_dir, REVIEWS)), "review_id"
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review from -1 to 1 and label it Positive, Neutral or Negative."""
    scored = _load_scored_reviews(spark, data_dir)
    return scored.select("review_id", "n_polar", "sentiment_score", "sentiment_label")


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews of known products by sentiment label, ordered by descending count."""
    counts = sentiment.sentiment_counts(_load_scored_product_reviews(spark, data_dir))
    return counts.orderBy(counts.n.desc(), "sentiment_label")


def negative_reviews(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return negative reviews of known products with full text, optionally filtered by category."""
    negative_df = _load_scored_product_reviews(spark, data_dir, only_negative=True)
    return sentiment.negative_reviews(negative_df, categories).select(
        "review_id",
        "product_id",
        "category",
        "style_tag",
        "rating",
        "sentiment_score",
        "review_text",
    )


def category_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by the mean sentiment score of their reviews."""
    return sentiment.category_satisfaction(
        _load_scored_product_reviews(spark, data_dir)
    )


def top_complaints(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return the five most frequent bigrams in each category's negative reviews."""
    negative_df = _load_scored_product_reviews(spark, data_dir, only_negative=True)
    return complaints.top_complaints(negative_df, categories)


def product_complaint_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible defects: bigrams with lift >= 2 in a product's complaints vs all complaints."""
    return complaints.detect_complaint_signals(_load_scored_reviews(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on negative reviews and return each topic's share per category."""
    scored = _load_scored_product_reviews(spark, data_dir)
    return topics.complaint_topics(scored, read_table(spark, data_dir, LEXICON))


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text sentiment with star ratings."""
    return sentiment.rating_agreement(_load_scored_reviews(spark, data_dir))


def monthly_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute satisfaction by category and purchase month to detect defective product batches."""
    reviews, transactions, products, lexicon = read_shop_tables(
        spark, data_dir, REVIEWS, TRANSACTIONS, PRODUCTS, LEXICON
    )
    scored = sentiment.score_reviews(reviews, lexicon)
    product_reviews = join_products(scored, products, "category", sample_from=reviews)
    reviews_with_month = sentiment.with_purchase_month(
        product_reviews, transactions, sample_from=reviews
    )
    return sentiment.monthly_satisfaction(reviews_with_month)


def _load_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.score_reviews(*read_tables(spark, data_dir, REVIEWS, LEXICON))


def _load_scored_product_reviews(
    spark: SparkSession, data_dir: str, only_negative: bool = False
) -> DataFrame:
    """Score and optionally filter reviews before joining products, to shuffle only needed text."""
    reviews, products, lexicon = read_tables(
        spark, data_dir, REVIEWS, PRODUCTS, LEXICON
    )
    scored = sentiment.score_reviews(reviews, lexicon)
    if only_negative:
        scored = sentiment.negative_reviews(scored)
    return join_products(scored, products, "category", "style_tag", sample_from=reviews)

"""Complaint analysis based on bigram frequencies in negative reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
)

from tillroll.functions.text import bigrams, tokenize
from tillroll.operators import sentiment
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize

MONITORED_CATEGORIES = ("Jacket", "Dress")


def review_bigrams(reviews: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode each review into ``(pos, bigram)`` rows, retaining ``keep_columns``."""
    tokenized = reviews.select(*keep_columns, tokenize("review_text").alias("words"))
    return tokenized.select(
        *keep_columns, posexplode(bigrams(col("words"))).alias("pos", "bigram")
    )


def top_complaints(
    scored_reviews: DataFrame,
    categories: Sequence[str] | None = None,
    n_phrases: int = 5,
) -> DataFrame:
    """Return the top negative-review bigrams per category, breaking ties by first occurrence."""
    complaints = sentiment.negative_reviews(scored_reviews, categories).filter(
        isnotnull("category")
    )
    # Pack review id and position into one number to keep a hash aggregate; a struct forces a sort.
    occurrence_key = col("review_id").cast("decimal(20,0)") * 2**31 + col("pos")
    counts = (
        review_bigrams(complaints, "category", "review_id")
        .groupBy("category", "bigram")
        .agg(count("*").alias("n"), F.min(occurrence_key).alias("first_seen"))
    )
    top_bigrams = top_per_group(
        counts, ["category"], [desc("n"), "first_seen"], n_phrases, "phrase_rank"
    )
    return top_bigrams.select("category", "phrase_rank", "bigram", "n")


def detect_complaint_signals(
    scored_reviews: DataFrame, min_mentions: int = 3, min_lift: int = 2
) -> DataFrame:
    """Find bigrams at least ``min_lift`` times as frequent in a product's complaints as overall.

    Reviews are deduplicated and a bigram counts once per review, so long reviews do not dominate.
    """
    complaints = materialize(
        sentiment.negative_reviews(scored_reviews)
        .filter(isnotnull("product_id"))
        .select("review_id", "product_id", "review_text")
        .distinct()
        .select("product_id", tokenize("review_text").alias("words"))
    )
    mentions = materialize(
        complaints.withColumn("bigram", explode(array_distinct(bigrams(col("words")))))
        .groupBy("product_id", "bigram")
        .agg(count("*").alias("n_mentions"))
    )
    bigram_totals = mentions.groupBy("bigram").agg(
        F.sum("n_mentions").alias("n_anywhere")
    )
    product_totals = complaints.groupBy("product_id").agg(
        count("*").alias("n_complaints")
    )

    candidates = mentions.filter(col("n_mentions") >= min_mentions)
    signals = lookup_join(
        lookup_join(candidates, product_totals, "product_id"),
        bigram_totals,
        "bigram",
        sample_from=candidates,
    )
    observed = (
        col("n_mentions").cast("decimal(19,0)") * complaints.agg(count("*")).scalar()
    )
    expected = col("n_complaints").cast("decimal(19,0)") * col("n_anywhere")
    return signals.filter(observed >= expected * min_lift).select(
        "product_id",
        "bigram",
        "n_mentions",
        "n_complaints",
        (observed.cast("double") / expected.cast("double")).alias("lift"),
    )


def build_review_report(
    scored_reviews: DataFrame, categories: Sequence[str] = MONITORED_CATEGORIES
) -> DataFrame:
    """Union sentiment counts, top complaints for ``categories`` and satisfaction into one table."""
    sentiment_counts = sentiment.sentiment_counts(scored_reviews).select(
        lit("sentiment").alias("section"),
        col("sentiment_label").alias("subject"),
        lit(1).alias("place"),
        "n",
    )
    complaints = top_complaints(scored_reviews, categories).select(
        lit("complaint").alias("section"),
        col("category").alias("subject"),
        col("phrase_rank").alias("place"),
        col("bigram").alias("phrase"),
        "n",
    )
    satisfaction = sentiment.category_satisfaction(scored_reviews).select(
        lit("satisfaction").alias("section"),
        col("category").alias("subject"),
        lit(1).alias("place"),
        (col("n_positive") + col("n_neutral") + col("n_negative")).alias("n"),
        "satisfaction_pct",
    )
    return complaints.unionByName(
        sentiment_counts, allowMissingColumns=True
    ).unionByName(satisfaction, allowMissingColumns=True)

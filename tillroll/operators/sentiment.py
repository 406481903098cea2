"""Lexicon-based review sentiment and derived satisfaction metrics.

A polar word's score is its weight, multiplied by the weight of any immediately preceding
intensifier and by -0.5 if a negator immediately precedes the word or that intensifier, then
clamped to [-1, 1]. A review's score is the mean over its polar words. Word scores are fixed-point
integers scaled by 100,000, so threshold comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    row_number,
    when,
)

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.functions.numbers import round_float_noise, safe_divide
from tillroll.functions.parsing import month_label, month_index, month_start
from tillroll.functions.text import normalize_text, tokenize
from tillroll.kernels import polarity
from tillroll.operators.cleaning import filter_valid_dates, deduplicate_order_lines
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources.literals import small_table

POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("Positive", "Neutral", "Negative")
RATINGS = range(1, 6)
NEUTRAL_BAND = 0.1
MAX_BROADCAST_WORDS = 50_000


def score_reviews(
    reviews: DataFrame,
    lexicon: DataFrame,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_polar``, ``sentiment_score`` and ``sentiment_label`` to each review.

    A lexicon of up to ``max_broadcast_words`` is broadcast and reviews are scored in Arrow
    batches within each partition, which needs no shuffle and is faster than Spark's interpreted
    array functions. A larger lexicon is joined to the tokenized reviews.
    """
    is_valid = (col("word") != "") & ((col("kind") == "negator") | isnotnull("weight"))
    entries = lexicon.filter(is_valid).select(
        "word", "kind", F.round(col("weight") * 100).cast("bigint").alias("hundredths")
    )
    collected_entries = entries.limit(max_broadcast_words + 1).toArrow()
    if len(collected_entries) <= max_broadcast_words:
        review_totals = _sum_scores_with_broadcast(reviews, collected_entries)
    else:
        review_totals = _sum_scores_with_join(reviews, entries)
    mean_score = safe_divide(
        col("_total"), col("n_polar").cast("bigint") * polarity.POLARITY_SCALE
    )
    return review_totals.select(
        *reviews.columns,
        coalesce("n_polar", lit(0)).alias("n_polar"),
        coalesce(mean_score, lit(0.0)).alias("sentiment_score"),
    ).withColumn("sentiment_label", sentiment_label(col("sentiment_score")))


def sentiment_label(score: Column, threshold: float = NEUTRAL_BAND) -> Column:
    """Label a score Positive above ``threshold``, Negative below ``-threshold``, else Neutral."""
    return (
        when(score > threshold, POSITIVE)
        .when(score < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def satisfaction_pct(mean_score: Column, digits: int | None = None) -> Column:
    """Rescale a mean score to [0, 100], optionally rounding half up."""
    percent = (mean_score + 1) * 50
    return percent if digits is None else F.round(round_float_noise(percent), digits)


def sentiment_aggs() -> list[Column]:
    """Return additive aggregates over scored reviews, suitable for later rollup."""
    return [
        count("*").alias("n_reviews"),
        count_if(col("sentiment_label") == NEGATIVE).alias("n_negative"),
        F.sum("sentiment_score").alias("score_sum"),
    ]


def sentiment_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up the output of ``sentiment_aggs``."""
    return [
        F.sum(name).alias(name) for name in ("n_reviews", "n_negative", "score_sum")
    ]


def mean_sentiment_score() -> Column:
    """Compute the mean score from the columns produced by ``sentiment_aggs``."""
    return safe_divide(col("score_sum"), col("n_reviews"))


def negative_reviews(
    scored_reviews: DataFrame, categories: Sequence[str] | None = None
) -> DataFrame:
    """Return reviews with negative text regardless of rating, optionally filtered by category."""
    if categories is not None:
        scored_reviews = scored_reviews.filter(col("category").isin(list(categories)))
    return scored_reviews.filter(col("sentiment_label") == NEGATIVE)


def sentiment_counts(scored_reviews: DataFrame) -> DataFrame:
    """Return the review count ``n`` for each sentiment label present."""
    return scored_reviews.groupBy("sentiment_label").agg(count("*").alias("n"))


def category_satisfaction(scored_reviews: DataFrame) -> DataFrame:
    """Rank categories by mean score and count their reviews per sentiment label."""
    label_counts = [
        count_if(col("sentiment_label") == label).alias(f"n_{label.lower()}")
        for label in LABELS
    ]
    rank_window = Window.orderBy(round_float_noise("avg_score").desc(), "category")
    return (
        scored_reviews.filter(isnotnull("category"))
        .groupBy("category")
        .agg(*label_counts, avg("sentiment_score").alias("avg_score"))
        .withColumn("satisfaction_pct", satisfaction_pct(col("avg_score"), digits=1))
        .withColumn("satisfaction_rank", row_number().over(rank_window))
    )


def rating_agreement(scored_reviews: DataFrame) -> DataFrame:
    """Return the label distribution for each rating from 1 to 5, including zero counts."""
    combinations = [(rating, label) for rating in RATINGS for label in LABELS]
    grid = small_table(
        scored_reviews.sparkSession, combinations, "rating int, sentiment_label string"
    )
    sentiment_totals = (
        scored_reviews.filter(col("rating").isin(*RATINGS))
        .groupBy(grid.columns)
        .agg(*sentiment_aggs())
    )
    n_reviews = coalesce("n_reviews", lit(0))
    return grid.join(sentiment_totals, grid.columns, "left").select(
        *grid.columns,
        n_reviews.alias("n_reviews"),
        safe_divide(
            n_reviews, F.sum(n_reviews).over(Window.partitionBy("rating"))
        ).alias("rating_share"),
        mean_sentiment_score().alias("avg_score"),
    )


def with_purchase_month(
    reviews: DataFrame, transactions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``sale_month`` from the most recently loaded version of each review's order line.

    Reviews are dropped if that order line is missing or has no valid sale date.
    """
    purchases = filter_valid_dates(deduplicate_order_lines(transactions, "sale_date"))
    sale_months = purchases.select(
        "transaction_id", month_start("sale_date").alias("sale_month")
    )
    return lookup_join(reviews, sale_months, "transaction_id", sample_from=sample_from)


def monthly_satisfaction(scored_reviews: DataFrame) -> DataFrame:
    """Compute satisfaction per category and ``sale_month``, with the previous month's value."""
    monthly_totals = (
        scored_reviews.filter(isnotnull("category"))
        .groupBy("category", "sale_month")
        .agg(*sentiment_aggs())
        .withColumn("satisfaction_pct", satisfaction_pct(mean_sentiment_score()))
    )
    category_window = Window.partitionBy("category").orderBy(month_index("sale_month"))
    previous_month_window = category_window.rangeBetween(-1, -1)
    return monthly_totals.select(
        "category",
        month_label("sale_month").alias("sale_month"),
        "n_reviews",
        (col("n_negative") / col("n_reviews")).alias("negative_share"),
        "satisfaction_pct",
        F.max("satisfaction_pct").over(previous_month_window).alias("previous_pct"),
    )


def _sum_scores_with_broadcast(reviews: DataFrame, lexicon: pa.Table) -> DataFrame:
    @arrow_udf("n_polar int, _total bigint")
    def sum_polar_words(normalized_text: pa.Array) -> pa.Array:
        sums = polarity.sum_polar_words(normalized_text, lexicon)
        return pa.StructArray.from_arrays(sums, ["n_polar", "_total"])

    text = col("review_text")
    is_printable_ascii = text.rlike(r"\A[ -~]*+\z")
    normalized_text = when(is_printable_ascii, lower(text)).otherwise(
        normalize_text(text)
    )
    sums = prevent_pushdown(sum_polar_words(normalized_text))
    return (
        repartition_if_small(reviews)
        .withColumn("_sums", sums)
        .select(*reviews.columns, "_sums.*")
    )


def _sum_scores_with_join(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = reviews.select("review_id", "review_text").distinct()
    tokens = texts.select(
        "review_id", posexplode(tokenize("review_text")).alias("pos", "word")
    )

    def lag_by_position(offset: int, col_name: str) -> Column:
        window = (
            Window.partitionBy("review_id")
            .orderBy("pos")
            .rangeBetween(-offset, -offset)
        )
        return F.max(col_name).over(window)

    is_intensified = lag_by_position(1, "kind") == "intensifier"
    preceding_kind = when(is_intensified, lag_by_position(2, "kind")).otherwise(
        lag_by_position(1, "kind")
    )
    word_score = (
        col("hundredths")
        * when(is_intensified, lag_by_position(1, "hundredths")).otherwise(
            polarity.NO_INTENSITY
        )
        * when(preceding_kind == "negator", polarity.NEGATED).otherwise(
            polarity.NOT_NEGATED
        )
    )
    max_score = lit(polarity.POLARITY_SCALE)
    sums = (
        lookup_join(tokens, lexicon, "word")
        .withColumn("value", greatest(least(word_score, max_score), -max_score))
        .filter(col("kind") == "polar")
        .groupBy("review_id")
        .agg(count("*").cast("int").alias("n_polar"), F.sum("value").alias("_total"))
    )
    return lookup_join(reviews, sums, "review_id", "left")

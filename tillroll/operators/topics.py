"""Complaint topic modelling based on word co-occurrence in negative reviews.

Reviews are too short for per-document topic models. A biterm (word-pair) model only needs the
co-occurrence count of each word pair, which Spark computes in one pass over any number of reviews.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.functions.text import tokenize
from tillroll.operators.baskets import count_cooccurrences
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sentiment import NEGATIVE
from tillroll.operators.word_pairs import fit_topics
from tillroll.sources.scratch import materialize

NO_TOPIC = -1
MIN_COMPLAINTS = 2
MIN_LIFT = 2


def complaint_topics(
    scored_reviews: DataFrame,
    lexicon: DataFrame,
    n_topics: int = 6,
    n_words: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the top words, complaint count and complaint share per category and topic.

    The vocabulary is limited to words at least twice as frequent in complaints as in other reviews,
    so topics describe problems rather than products or filler words. Duplicate complaints count
    once. Complaints with no vocabulary words get ``topic_id`` -1, so shares sum to 1.
    """
    reviews = materialize(
        _extract_word_sets(scored_reviews.filter(isnotnull("category")), lexicon)
    )
    vocabulary = materialize(_build_complaint_vocabulary(reviews, lexicon))
    complaint_words = reviews.filter("is_complaint").select(
        "review_id", "category", explode_outer("words").alias("word")
    )
    model = fit_topics(
        materialize(_count_word_pairs(complaint_words, vocabulary)),
        vocabulary,
        n_topics,
        seed,
    )
    total = aggregate("counts", lit(0.0), lambda acc, count: acc + count)
    model = model.withColumn("shares", transform("counts", lambda count: count / total))

    n_reviews = col("count")
    topic_share = n_reviews / F.sum(n_reviews).over(Window.partitionBy("category"))
    return (
        _assign_dominant_topics(complaint_words, model, n_topics)
        .groupBy("category", "topic_id")
        .count()
        .join(_get_top_topic_words(model, n_words), "topic_id", "left")
        .select(
            "category",
            "topic_id",
            coalesce("top_words", lit("")).alias("top_words"),
            n_reviews.alias("n_reviews"),
            topic_share.alias("topic_share"),
        )
    )


def _count_word_pairs(complaint_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the complaints containing each pair of distinct vocabulary words."""
    in_vocabulary = lookup_join(complaint_words, vocabulary, "word", "left_semi")
    word_sets = in_vocabulary.groupBy("review_id").agg(
        collect_set("word").alias("words")
    )
    pairs = count_cooccurrences(
        word_sets, col("words"), col("words"), owner="review_id"
    )
    return pairs.filter("target != item").select(
        "target", "item", col("n_customers").alias("n")
    )


def _assign_dominant_topics(
    complaint_words: DataFrame, model: DataFrame, n_topics: int
) -> DataFrame:
    """Assign each complaint the topic with the highest share summed over its words.

    ``model`` has one row per word, with topic ``shares`` that sum to 1.
    """
    scores = array(*[F.sum(get("shares", topic_id)) for topic_id in range(n_topics)])
    dominant_topic = coalesce(
        array_position(scores, array_max(scores)) - 1, lit(NO_TOPIC)
    )
    return (
        lookup_join(complaint_words, model.select("word", "shares"), "word", "left")
        .groupBy("review_id", "category")
        .agg(dominant_topic.cast("int").alias("topic_id"))
    )


def _get_top_topic_words(model: DataFrame, n_words: int) -> DataFrame:
    """Return each topic's ``top_words``, ranked by frequency weighted by topic exclusivity."""
    relevance = zip_with("counts", "shares", lambda count, share: count * share)
    word_scores = model.select(
        "word", posexplode(relevance).alias("topic_id", "typicality")
    )
    top_words = top_per_group(
        word_scores, ["topic_id"], [desc("typicality"), "word"], n_words
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))
    return top_words.groupBy("topic_id").agg(
        array_join(sorted_words["word"], ", ").alias("top_words")
    )


def _extract_word_sets(scored_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate reviews and tokenize each into distinct ``words``.

    A word that follows a negator is prefixed with "not", as in ``'not good'``.
    """
    negators = (
        lexicon.filter(col("kind") == "negator").agg(collect_list("word")).scalar()
    )

    def mark_negation(word: Column, index: Column) -> Column:
        is_negated = array_contains("negators", get("words", index - 1))
        return when(is_negated, concat(lit("not "), word)).otherwise(word)

    is_complaint = (col("sentiment_label") == NEGATIVE).alias("is_complaint")
    return (
        scored_reviews.select("review_id", "category", is_complaint, "review_text")
        .distinct()
        .withColumns({"words": tokenize("review_text"), "negators": negators})
        .withColumn("words", array_distinct(transform("words", mark_negation)))
        .drop("review_text", "negators")
    )


def _build_complaint_vocabulary(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each ``word`` that is overrepresented in complaints."""
    is_complaint = col("is_complaint")
    class_counts = [
        count_if(is_complaint).alias("in_complaints"),
        count_if(~is_complaint).alias("in_rest"),
    ]
    n_complaints, n_non_complaints = reviews.agg(*class_counts).first()
    baseline = col("in_rest") * (n_complaints / max(n_non_complaints, 1))
    return (
        reviews.withColumn("term", explode("words"))
        .groupBy("term")
        .agg(*class_counts)
        .filter(
            col("in_complaints") >= greatest(baseline * MIN_LIFT, lit(MIN_COMPLAINTS))
        )
        .withColumn("word", substring_index("term", " ", -1))
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .join(lexicon.filter(col("kind") != "polar"), "word", "left_anti")
        .select(col("term").alias("word"))
    )

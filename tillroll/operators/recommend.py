"""Personalized label and product recommendations, with backtests against later purchases."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.functions.numbers import NOISE_DIGITS, safe_divide, round_half_even
from tillroll.kernels.basket_algebra import Baskets, to_square_matrix
from tillroll.operators.baskets import count_buyers_per_label, build_cooccurrence_matrix
from tillroll.operators.cooccurrence import count_buyers_per_item, count_shared_buyers
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import get_target_partition_count
from tillroll.operators.ranking import assign_dense_ids, top_per_group
from tillroll.sources.scratch import materialize

MAX_MATRIX_LABELS = 512
POPULARITY_WEIGHT = 1e-3
BEST_SELLER_PAGE_SIZE = 10_000


def recommend_labels(
    baskets: DataFrame,
    matrix: DataFrame,
    top_n: int = 3,
    max_labels: int = MAX_MATRIX_LABELS,
) -> DataFrame:
    """Return each customer's top unpurchased labels, scored by co-occurrence with their basket.

    ``matrix`` comes from ``build_cooccurrence_matrix``. With up to ``max_labels`` labels it is
    broadcast and baskets are scored without a shuffle. Otherwise it is joined to the basket labels.
    """
    matrix = materialize(matrix.select("target", "item", "n_customers"))
    n_labels = matrix.filter(col("target") == col("item")).count()
    if 0 < n_labels <= max_labels:
        return _score_with_broadcast(baskets, matrix.toArrow(), top_n)
    purchases = baskets.select("customer_id", explode("labels").alias("item"))
    candidates = _explode_candidate_scores(
        purchases,
        _collect_scores_by_target(matrix.withColumnRenamed("n_customers", "score")),
    )
    return _rank_unpurchased_items(candidates, purchases, F.sum("score"), top_n)


def backtest_label_offers(
    sales: DataFrame, cutoff: Column, top_n: int = 3
) -> DataFrame:
    """Compute hit rates of co-occurrence and best-seller recommendations trained up to ``cutoff``.

    The test set contains customers who had a basket by the cutoff and later bought a new label.
    """
    label = col("product_name")
    sale_date = col("sale_date")
    baskets = materialize(
        sales.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            collect_set(when(sale_date <= cutoff, label)).alias("labels"),
            collect_set(when(sale_date > cutoff, label)).alias("later"),
        )
        .filter(size("labels") > 0)
        .withColumn("later", array_except("later", "labels"))
    )
    test_baskets = baskets.filter(size("later") > 0)
    recommendations = recommend_labels(
        test_baskets, build_cooccurrence_matrix(baskets), top_n
    )
    bought_together = recommendations.groupBy("customer_id").agg(
        collect_list("item").alias("bought_together")
    )
    # No customer needs more best sellers than the largest basket size plus top_n.
    max_rank = top_n + (test_baskets.agg(F.max(size("labels"))).first()[0] or 0)
    top_labels = (
        count_buyers_per_label(baskets)
        .orderBy(desc("n_customers"), "item")
        .limit(max_rank)
    )
    by_popularity = top_labels.agg(
        sort_array(collect_list(struct(-col("n_customers"), "item"))).getField("item")
    )
    methods = ["bought_together", "best_sellers"]
    hit_counts = [
        count_if(arrays_overlap(method, "later")).alias(method) for method in methods
    ]
    return (
        test_baskets.join(bought_together, "customer_id", "left")
        .withColumn("unbought", array_except(by_popularity.scalar(), "labels"))
        .withColumn("best_sellers", F.slice("unbought", 1, top_n))
        .agg(count("*").alias("n_tested"), *hit_counts)
        .unpivot("n_tested", methods, "method", "n_hits")
        .select("method", "n_tested", "n_hits")
        .withColumn("hit_rate", safe_divide(col("n_hits"), col("n_tested")))
    )


def best_sellers(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's unpurchased products with the most buyers, scored by reciprocal rank.

    A customer who bought ``b`` products only needs the top ``b + top_n`` popularity ranks. These
    are generated in pages to spread a very large basket across tasks.
    """
    popularity_ranks = assign_dense_ids(
        count_buyers_per_item(purchases), [desc("n_buyers"), "item"], "place"
    )
    page_end = least("last_place", col("page") + BEST_SELLER_PAGE_SIZE - 1)
    candidate_ranks = (
        purchases.groupBy("customer_id")
        .agg((count("*") + top_n).alias("last_place"))
        .withColumn(
            "page", explode(sequence(lit(1), "last_place", lit(BEST_SELLER_PAGE_SIZE)))
        )
        .repartition(
            get_target_partition_count(purchases.sparkSession), "customer_id", "page"
        )
        .select("customer_id", explode(sequence("page", page_end)).alias("place"))
    )
    candidates = lookup_join(
        candidate_ranks, popularity_ranks.select("place", "item"), "place"
    )
    scored = candidates.select("customer_id", "item", (1 / col("place")).alias("score"))
    return _rank_unpurchased_items(scored, purchases, F.max("score"), top_n)


def fit_item_similarity_model(
    purchases: DataFrame, n_neighbours: int = 10
) -> DataFrame:
    """Fit an item-based collaborative filtering model (Deshpande and Karypis, 2004).

    The model holds each product's exact ``n_neighbours`` nearest neighbours, scored by the share
    of the product's buyers who also bought the neighbour.
    """
    neighbours = count_shared_buyers(purchases, top_n=n_neighbours)
    buyer_counts = count_buyers_per_item(purchases).withColumnRenamed("item", "target")
    similarity = col("n_customers") / col("n_buyers")
    return _collect_scores_by_target(
        neighbours.join(buyer_counts, "target").withColumn("score", similarity)
    )


def recommend_products(
    purchases: DataFrame, model: DataFrame, popular_items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each customer's top unpurchased products by total similarity to their purchases.

    ``model`` comes from ``fit_item_similarity_model``. The ``best_sellers`` scores in
    ``popular_items`` are added with a small weight to backfill short recommendation lists.
    """
    popularity_scores = popular_items.select(
        "customer_id", "item", col("score") * POPULARITY_WEIGHT
    )
    candidates = _explode_candidate_scores(purchases, model).union(popularity_scores)
    return _rank_unpurchased_items(
        candidates, purchases, round_half_even(F.sum("score"), NOISE_DIGITS), top_n
    )


def count_hits(
    later_purchases: DataFrame, **recommendations_by_method: DataFrame
) -> DataFrame:
    """Count the customers who later bought a recommended product, for each named ``method``."""
    hit_counts = (
        recommendations.join(later_purchases, ["customer_id", "item"], "left_semi").agg(
            lit(method).alias("method"), count_distinct("customer_id").alias("n_hits")
        )
        for method, recommendations in recommendations_by_method.items()
    )
    return reduce(DataFrame.union, hit_counts)


def _collect_scores_by_target(scores: DataFrame) -> DataFrame:
    """Materialize one row per ``target`` with an array of its ``(item, score)`` structs."""
    item_scores = collect_list(struct("item", "score")).alias("ballot")
    return materialize(scores.groupBy("target").agg(item_scores))


def _explode_candidate_scores(
    purchases: DataFrame, scores_by_target: DataFrame
) -> DataFrame:
    joined = lookup_join(
        purchases.withColumnRenamed("item", "target"), scores_by_target, "target"
    )
    return joined.select("customer_id", inline("ballot"))


def _rank_unpurchased_items(
    candidates: DataFrame, purchases: DataFrame, score_agg: Column, top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased candidates by aggregated score.

    Purchases are unioned in as null-score rows to avoid shuffling the candidates twice.
    """
    totals = (
        candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "item")
        .agg(score_agg.alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    top_items = top_per_group(
        totals, ["customer_id"], [desc("score"), "item"], top_n, "item_rank"
    )
    return top_items.select("customer_id", "item_rank", "item", "score")


def _score_with_broadcast(
    baskets: DataFrame, pair_counts: pa.Table, top_n: int
) -> DataFrame:
    labels = pc.unique(pair_counts["item"]).sort()
    matrix = to_square_matrix(pair_counts, labels)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            purchased = Baskets.of(batch["labels"], labels).dense(len(labels))
            scores = np.where(purchased, 0, purchased @ matrix).astype(np.int64)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
            customer_idx, rank_idx = np.nonzero(
                np.take_along_axis(scores, top_indices, axis=1)
            )
            label_idx = top_indices[customer_idx, rank_idx]
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"].take(customer_idx),
                    "item_rank": (rank_idx + 1).astype(np.int32),
                    "item": labels.take(label_idx),
                    "score": scores[customer_idx, label_idx],
                }
            )

    known_labels = F.filter(
        "labels", lambda label: label.isin(labels.to_pylist())
    ).alias("labels")
    return baskets.select(col("customer_id").cast("bigint"), known_labels).mapInArrow(
        score_batches, "customer_id bigint, item_rank int, item string, score bigint"
    )

"""Market-basket analysis on product labels such as ``'Jacket (Casual)'``.

A basket holds a customer's distinct labels, so it is no longer than the list of categories and
styles, however much the customer buys. Pairs are never written out per basket: each task
multiplies its batch of baskets as a matrix and hands on one partial count per pair of labels.
For single products, whose number grows with the catalogue, see ``cooccurrence``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    size,
    sort_array,
    when,
)

from tillroll.kernels.basket_algebra import Baskets, multiply, build_vocabulary
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize


def customer_baskets(sales: DataFrame) -> DataFrame:
    """Collect each customer's sorted, distinct ``labels`` over their full purchase history."""
    return (
        sales.filter(isnotnull("customer_id") & isnotnull("product_name"))
        .groupBy("customer_id")
        .agg(sort_array(collect_set("product_name")).alias("labels"))
    )


def build_baskets_with_line_counts(sales: DataFrame) -> DataFrame:
    """Aggregate distinct ``labels`` and ``n_lines`` per ``customer_id``, including the null id."""
    labels = collect_set("product_name").alias("labels")
    n_lines = F.count("*").alias("n_lines")
    return sales.groupBy("customer_id").agg(labels, n_lines)


def distinct_product_labels(sales: DataFrame) -> DataFrame:
    """Return the distinct product labels with at least one sale."""
    return sales.select("product_name").filter(isnotnull("product_name")).distinct()


def count_buyers_per_label(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each ``item``, as ``n_customers``."""
    items = baskets.select(explode("labels").alias("item"))
    return items.groupBy("item").agg(F.count("*").alias("n_customers"))


def count_cooccurrences(
    df: DataFrame, left: Column, right: Column, owner: str = "customer_id"
) -> DataFrame:
    """Count the rows whose ``left`` array contains ``target`` and ``right`` contains ``item``.

    The count is ``n_customers``; ``first_customer`` is the minimum ``owner`` value in those rows.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = build_vocabulary(batch["left"], batch["right"])
            owner_ids = batch["owner"].to_numpy()
            matrices = (Baskets.of(batch[side], labels) for side in ("left", "right"))
            for cells in multiply(*matrices, owner_ids, np.ones_like(owner_ids)):
                yield pa.record_batch(
                    {
                        "target": labels.take(cells.left),
                        "item": labels.take(cells.right),
                        "n": cells.weight,
                        "first": cells.first_owner,
                    }
                )

    return (
        df.select(col(owner).cast("bigint"), left, right)
        .toDF("owner", "left", "right")
        .mapInArrow(
            compute_partial_counts, "target string, item string, n bigint, first bigint"
        )
        .groupBy("target", "item")
        .agg(F.sum("n").alias("n_customers"), F.min("first").alias("first_customer"))
    )


def build_cooccurrence_matrix(
    baskets: DataFrame, targets: Sequence[str] | None = None
) -> DataFrame:
    """Count the baskets containing each ``(target, item)`` pair, optionally only for ``targets``.

    Both directions are included, and diagonal entries hold each label's own basket count.
    """
    labels = col("labels")
    if targets is None:
        return count_cooccurrences(baskets, labels, labels)
    target_labels = lit(list(targets)).cast("array<string>")
    matching_baskets = baskets.filter(arrays_overlap(labels, target_labels))
    return count_cooccurrences(
        matching_baskets, array_intersect(labels, target_labels), labels
    )


def get_unique_pair_counts(matrix: DataFrame) -> DataFrame:
    """Return each unordered pair of a co-occurrence matrix once, with ``item_a < item_b``."""
    pairs = matrix.filter(col("target") < col("item"))
    return pairs.withColumnsRenamed({"target": "item_a", "item": "item_b"})


def get_updated_baskets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return merged ``labels`` and ``new_labels`` for baskets that gain labels from ``incoming``."""
    existing_labels = coalesce("known", array().cast("array<string>"))
    existing_baskets = existing.select("customer_id", col("labels").alias("known"))
    return (
        incoming.join(existing_baskets, "customer_id", "left")
        .select(
            "customer_id",
            array_union(existing_labels, "labels").alias("labels"),
            array_except("labels", existing_labels).alias("new_labels"),
        )
        .filter(size("new_labels") > 0)
    )


def count_new_pairs(updated_baskets: DataFrame) -> DataFrame:
    """Count the baskets from ``get_updated_baskets`` that newly contain each label pair."""
    new_labels = col("new_labels")
    cross_pairs = count_cooccurrences(
        updated_baskets, new_labels, array_except("labels", new_labels)
    )
    new_only_pairs = get_unique_pair_counts(
        count_cooccurrences(updated_baskets, new_labels, new_labels)
    )
    pair_key = least("target", "item").alias("item_a"), greatest(
        "target", "item"
    ).alias("item_b")
    return (
        cross_pairs.union(new_only_pairs)
        .groupBy(*pair_key)
        .agg(F.sum("n_customers").alias("n_customers"))
    )


def companion_sort_order() -> list[Column]:
    """Return the sort order: shared buyers descending, then lowest customer id, then item."""
    return [desc("n_customers"), col("first_customer"), col("item")]


def get_top_companions(matrix: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` other items most often bought with each target, ranked from 1."""
    off_diagonal = matrix.filter(col("target") != col("item"))
    top_items = top_per_group(
        off_diagonal, ["target"], companion_sort_order(), top_n, "item_rank"
    )
    return top_items.select("target", "item_rank", "item", "n_customers")


def pivot_top_companions(matrix: DataFrame, top_n: int = 3) -> DataFrame:
    """Pivot the top co-purchased items into one row per label, keeping labels that have none."""
    diagonal_first_order = [col("target") != col("item"), *companion_sort_order()]
    ranked = top_per_group(matrix, ["target"], diagonal_first_order, top_n + 1)
    pivot_aggs = [
        F.max(when(col("rank") == rank + 1, col(source))).alias(f"{prefix}_{rank}")
        for rank in range(1, top_n + 1)
        for prefix, source in (("item", "item"), ("n", "n_customers"))
    ]
    return ranked.groupBy(col("target").alias("product_name")).agg(*pivot_aggs)


def association_rules(baskets: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each ``antecedent`` -> ``consequent`` rule."""
    # Labels always contain parentheses, so the empty string is a safe sentinel to count baskets.
    with_sentinel = array_append("labels", "")
    matrix = materialize(count_cooccurrences(baskets, with_sentinel, with_sentinel))
    target = col("target")
    item = col("item")
    pair_count = col("n_customers")
    diagonal = matrix.filter(target == item)
    n_baskets = diagonal.filter(item == "").agg(F.max(pair_count)).scalar()
    confidence = pair_count / col("n_target")
    return (
        matrix.filter((target != item) & (target != "") & (item != ""))
        .join(diagonal.select(target, pair_count.alias("n_target")), "target")
        .join(diagonal.select(item, pair_count.alias("n_item")), "item")
        .select(
            target.alias("antecedent"),
            item.alias("consequent"),
            pair_count,
            (pair_count / n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence * n_baskets / col("n_item")).alias("lift"),
        )
    )


def next_purchase_transitions(sales: DataFrame) -> DataFrame:
    """Count how often each label follows another on the same customer's next purchase date.

    Purchases are first aggregated to one visit per customer and day, so each window partition is
    bounded by the number of calendar days.
    """
    visits = (
        filter_valid_dates(sales)
        .filter(isnotnull("customer_id") & isnotnull("product_name"))
        .groupBy("customer_id", "sale_date")
        .agg(collect_set("product_name").alias("labels"))
    )
    next_labels = lead("labels").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    transitions = visits.withColumn("next_labels", next_labels).filter(
        isnotnull("next_labels")
    )
    count = col("n_customers")
    return count_cooccurrences(transitions, col("labels"), col("next_labels")).select(
        col("target").alias("from_item"),
        col("item").alias("to_item"),
        count.alias("n_transitions"),
        (count / F.sum(count).over(Window.partitionBy("target"))).alias("next_share"),
    )

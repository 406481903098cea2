"""Frequent itemset mining over basket labels."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size, sort_array

from tillroll.kernels.basket_algebra import Baskets, count_supersets
from tillroll.operators.baskets import count_buyers_per_label
from tillroll.sources.literals import small_table
from tillroll.sources.scratch import materialize

MAX_CANDIDATES = 200_000

ItemSet = tuple[int, ...]


def frequent_label_sets(
    baskets: DataFrame,
    min_support: float = 0.02,
    min_customers: int = 5,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return every label set that meets both the ``min_support`` and ``min_customers`` thresholds.

    Uses Apriori with count distribution (Agrawal and Shafer, 1996): itemsets grow by one label per
    pass, and each task counts the candidates in its own partition. Baskets are not shuffled, and
    the number of candidates depends on the support rather than the number of baskets. Once the
    total exceeds ``max_candidates``, too many to send to every task, FP-growth mines the larger sets.
    """
    baskets = materialize(baskets.select("labels"))
    n_baskets = baskets.count()
    min_count = max(1, min_customers, math.ceil(Fraction(str(min_support)) * n_baskets))
    itemset_counts, is_complete = _mine_levelwise(baskets, min_count, max_candidates)
    itemsets = small_table(
        baskets.sparkSession, itemset_counts, "items array<string>, freq bigint"
    )
    if not is_complete:
        known_itemsets = [items for items, _ in itemset_counts]
        itemsets = itemsets.union(
            _mine_larger_itemsets(
                baskets, known_itemsets, (min_count - 0.5) / n_baskets
            )
        )
    return itemsets.select(
        array_join(sort_array("items"), " + ").alias("label_set"),
        size("items").alias("set_size"),
        col("freq").alias("n_customers"),
        (col("freq") / n_baskets).alias("support"),
    )


def _mine_levelwise(
    baskets: DataFrame, min_count: int, budget: int
) -> tuple[list[tuple[list[str], int]], bool]:
    """Mine itemsets level by level, evaluating at most ``budget`` candidates.

    Return the frequent itemsets with their counts, and whether the search completed.
    """
    frequent_labels = (
        count_buyers_per_label(baskets)
        .filter(col("n_customers") >= min_count)
        .take(budget + 1)
    )
    if len(frequent_labels) > budget:
        return [], False
    labels = [row.item for row in frequent_labels]
    level_counts = {
        (label_id,): row.n_customers for label_id, row in enumerate(frequent_labels)
    }
    itemset_counts = dict(level_counts)
    budget -= len(level_counts)
    while budget >= 0 and (
        candidates := list(islice(_generate_candidates(level_counts), budget + 1))
    ):
        budget -= len(candidates)
        if budget >= 0:
            level_counts = _count_frequent_candidates(
                baskets, labels, candidates, min_count
            )
            itemset_counts.update(level_counts)
    rows = [
        ([labels[label_id] for label_id in itemset], n)
        for itemset, n in itemset_counts.items()
    ]
    return rows, budget >= 0


def _mine_larger_itemsets(
    baskets: DataFrame, known_itemsets: list[list[str]], min_support: float
) -> DataFrame:
    """Use FP-growth to mine the frequent itemsets larger than any in ``known_itemsets``.

    Only labels in the largest known itemsets can occur in these, so the rest are filtered out.
    """
    max_size = max(map(len, known_itemsets), default=0)
    if max_size:
        candidate_labels = sorted(
            {
                label
                for items in known_itemsets
                if len(items) == max_size
                for label in items
            }
        )
        baskets = baskets.withColumn(
            "labels", F.filter("labels", lambda item: item.isin(candidate_labels))
        )
    itemsets = (
        FPGrowth(itemsCol="labels", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(size("items") > max_size)


def _generate_candidates(level_counts: dict[ItemSet, int]) -> Iterator[ItemSet]:
    """Yield the candidate itemsets of size k + 1 whose size-k subsets are all frequent."""
    for prefix, itemsets in groupby(
        sorted(level_counts), key=lambda itemset: itemset[:-1]
    ):
        for suffix in combinations([itemset[-1] for itemset in itemsets], 2):
            candidate = prefix + suffix
            if all(
                subset in level_counts
                for subset in combinations(candidate, len(candidate) - 1)
            ):
                yield candidate


def _count_frequent_candidates(
    baskets: DataFrame, labels: list[str], candidates: list[ItemSet], min_count: int
) -> dict[ItemSet, int]:
    itemsets = np.array(candidates, dtype=np.int32)

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(itemsets), dtype=np.int64)
        for batch in batches:
            matrix = Baskets.of(batch["labels"], pa.array(labels)).dense(len(labels))
            counts += count_supersets(matrix, itemsets)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"candidate": nonzero_indices, "n": counts[nonzero_indices]}
        )

    totals = (
        baskets.select(
            F.filter("labels", lambda label: label.isin(labels)).alias("labels")
        )
        .mapInArrow(count_in_partition, "candidate bigint, n bigint")
        .groupBy("candidate")
        .agg(F.sum("n").alias("n"))
    )
    return {candidates[i]: n for i, n in totals.filter(col("n") >= min_count).collect()}

"""Skew-resistant top-k, row numbering and ranking that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import ROW_ID_COL, stable_row_id
from tillroll.sources.scratch import materialize

RANGE_ID_COL = "_range"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``output_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per
    group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def assign_dense_ids(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive ids, starting at 1, to all rows sorted by ``order_by``.

    Rows are range-partitioned, numbered within each partition and offset by the preceding partition
    sizes. The stable row id is the last range key, so long runs of ties can span partitions.
    """
    sorted_df = (
        df.withColumn(ROW_ID_COL, stable_row_id(df))
        .repartitionByRange(*order_by, ROW_ID_COL)
        .sortWithinPartitions(*order_by)
        .drop(ROW_ID_COL)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                RANGE_ID_COL: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    range_stats = sorted(
        indexed_df.groupBy(RANGE_ID_COL).agg(F.min(output_col), count("*")).collect()
    )
    offsets = np.zeros(
        range_stats[-1][RANGE_ID_COL] + 1 if range_stats else 1, dtype=np.int64
    )
    next_id = 1
    for range_id, first_id, n_rows in range_stats:
        offsets[range_id] = next_id - first_id
        next_id += n_rows
    return indexed_df.withColumn(
        output_col, col(output_col) + get(lit(offsets), RANGE_ID_COL)
    ).drop(RANGE_ID_COL)


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows equal to (``n_equal``) and below (``n_below``) each distinct value per group.

    Values are pre-aggregated so that ties cannot cause skew. The running total is computed within
    each range partition, then offset by the group's total in the preceding partitions.
    """

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("n_equal").over(running_window) - col("n_equal")

    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("n_equal")).dropna()
    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, value_col).withColumn(
            RANGE_ID_COL, spark_partition_id()
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE_ID_COL)
        .agg(F.sum("n_equal").alias("n_equal"))
        .select(*keys, RANGE_ID_COL, sum_preceding(keys, RANGE_ID_COL).alias("_offset"))
    )
    n_below = col("_offset") + sum_preceding([*keys, RANGE_ID_COL], value_col)
    return partitioned_df.join(offsets_df, [*keys, RANGE_ID_COL]).select(
        *keys, value_col, "n_equal", n_below.alias("n_below")
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` within its group by descending ``value_col``; null for a null key."""
    negated_df = materialize(df.withColumn("_negated", -col(value_col)))
    ranks_df = compute_cumulative_counts(negated_df, keys, "_negated").select(
        *keys, "_negated", (col("n_below") + 1).alias(output_col)
    )
    return lookup_join(negated_df, ranks_df, [*keys, "_negated"], "left").select(
        *df.columns, output_col
    )

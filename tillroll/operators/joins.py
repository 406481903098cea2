"""Many-to-one joins for star schema queries, with salting for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    when,
    xxhash64,
)

from tillroll.operators.partitioning import (
    ROW_ID_COL,
    get_core_count,
    fits_broadcast,
    stable_row_id,
    get_target_partition_count,
)

HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
MAX_HASHED_ROWS = 1_000_000
SALT_COL = "_salt"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with one row per join key (inner, left, semi or anti).

    A dimension within the broadcast threshold uses a plain join, and the facts are not shuffled.
    Otherwise both sides are shuffled and hot keys are salted. Hot keys are detected in
    ``sample_from``, which defaults to the facts; pass a plain scan if they are expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    hot_keys = find_hot_keys(facts if sample_from is None else sample_from, keys)
    return salted_join(facts, dimension, keys, hot_keys, how)


def star_join(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to each dimension on its key, detecting all hot keys before the first join.

    A dimension above the broadcast threshold or ``MAX_HASHED_ROWS`` uses a shuffle hash join.
    Without the hint, Spark would estimate it from the compressed size of the selected columns and
    could broadcast millions of rows. An inner join with a small fact table broadcasts the facts
    instead. That also needs a hint, because Spark overestimates their size after a join.
    """
    large_dim_keys = [
        key
        for key, dimension in dimensions.items()
        if not _can_broadcast_hash_table(dimension)
    ]
    hot_keys = {key: find_hot_keys(facts, [key]) for key in large_dim_keys}
    can_broadcast_facts = (
        how == "inner" and bool(large_dim_keys) and _can_broadcast_hash_table(facts)
    )
    joined = (
        facts.withColumn(ROW_ID_COL, stable_row_id(facts))
        if any(hot_keys.values())
        else facts
    )
    for key, dimension in dimensions.items():
        n_partitions = None
        if key in large_dim_keys and can_broadcast_facts:
            joined = broadcast(joined)
        elif key in large_dim_keys:
            n_partitions = _get_hash_join_partition_count(dimension)
            dimension = dimension.hint("shuffle_hash")
        join_kwargs = {"n_partitions": n_partitions} if n_partitions else {}
        joined = salted_join(
            joined, dimension, [key], hot_keys.get(key, {}), how, **join_kwargs
        )
    return joined.drop(ROW_ID_COL)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys that fill at least half a shuffle partition.

    A bucket is about a quarter of a partition, giving at most two hot keys and six buckets per
    partition. Counts are estimated from a sample, which affects partitioning but never results.
    """
    n_partitions = get_target_partition_count(df.sparkSession)
    sample = df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(_hash_join_keys(df, keys).alias("key")).count()
    partitions_filled = (
        col("count") * n_partitions / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = counts.withColumn("filled", partitions_filled).filter(
        (col("filled") >= 0.5) & (col("count") >= MIN_SAMPLED_ROWS)
    )
    return {
        row.key: min(n_partitions, math.ceil(4 * row.filled))
        for row in hot_keys.collect()
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "inner",
    n_partitions: int | None = None,
) -> DataFrame:
    """Join after salting the fact rows of ``hot_keys`` and replicating their dimension rows per salt.

    If ``n_partitions`` is set, both sides are repartitioned to it and Spark does not coalesce them.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if n_partitions:
            left, right = (
                side.repartition(n_partitions, *on) for side in (left, right)
            )
        return left.join(right, on, how)

    if not hot_keys:
        return join(facts, dimension, list(keys))
    key_hash = _hash_join_keys(facts, keys)
    salt_counts = map_from_arrays(
        *(lit(np.array(values, np.int64)) for values in zip(*hot_keys.items()))
    )
    n_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    salted_facts = facts.withColumn(SALT_COL, stable_row_id(facts) % n_salts)
    replicated_dimension = dimension.withColumn(
        SALT_COL, explode(sequence(lit(0), n_salts - 1))
    )
    return join(salted_facts, replicated_dimension, [*keys, SALT_COL]).drop(SALT_COL)


def _can_broadcast_hash_table(df: DataFrame) -> bool:
    """Check both size and row count, as a hash table is much larger than the compressed data."""
    return fits_broadcast(df) and df.count() <= MAX_HASHED_ROWS


def _get_hash_join_partition_count(dimension: DataFrame) -> int | None:
    """Return a partition count that keeps each partition within ``MAX_HASHED_ROWS``.

    Return ``None`` if Spark's default partitioning is enough. A hash table cannot spill, and
    adaptive execution may coalesce partitions down to one per core.
    """
    spark = dimension.sparkSession
    required_partitions = math.ceil(dimension.count() / MAX_HASHED_ROWS)
    min_partitions = min(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        max(required_partitions, get_target_partition_count(spark))
        if required_partitions > min_partitions
        else None
    )


def _hash_join_keys(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the fact table's types so both sides produce the same hash."""
    return xxhash64(*[col(key).try_cast(facts.schema[key].dataType) for key in keys])

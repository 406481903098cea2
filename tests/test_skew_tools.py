"""Tests that joins, row numbering and ranking stay correct and well distributed under key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    spark_partition_id,
    when,
)

from tests.comparing import assert_rows_equal, collect_rows
from tillroll.operators.joins import find_hot_keys, lookup_join
from tillroll.operators.ranking import assign_dense_ids, rank_descending, top_per_group
from tillroll.sources.scratch import materialize

N_ROWS = 48_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 50% of the rows have key 7 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 7).when(row_id % 10 != 1, row_id % 500)
    return spark.range(0, N_ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture
def fixed_partitions(spark, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, no_broadcast, how):
    lookup_df = spark.range(300).selectExpr("cast(id as int) AS key", "id * 2 AS value")
    joined_df = lookup_join(facts, lookup_df, "key", how)
    assert "_salt" in joined_df._jdf.queryExecution().analyzed().toString()
    assert_rows_equal(joined_df, collect_rows(facts.join(lookup_df, "key", how)))


def test_hot_key_is_spread_across_partitions(spark, facts, fixed_partitions):
    joined_df = lookup_join(facts, spark.range(500).toDF("key"), "key", "left")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < N_ROWS / 3


def test_salt_count_is_proportional_to_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    key = "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 ELSE id END AS key"
    min_salts, max_salts = sorted(
        find_hot_keys(session.range(2_000_000).selectExpr(key), ["key"]).values()
    )
    assert 3 <= min_salts <= 6 and 35 <= max_salts <= 45


def test_duplicate_rows_in_one_file_are_spread_across_partitions(
    spark, fixed_partitions
):
    duplicates_df = materialize(
        spark.range(0, N_ROWS, numPartitions=1).selectExpr("7L AS key")
    )
    joined_df = lookup_join(duplicates_df, spark.range(500).toDF("key"), "key")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert (
        sum(size for _, size in partition_sizes) == N_ROWS and len(partition_sizes) > 2
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, facts):
    joined_df = lookup_join(facts, spark.range(500).toDF("key"), "key")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_dense_ids_are_consecutive_for_duplicates_across_partitions(
    facts, fixed_partitions
):
    numbered_df = assign_dense_ids(
        facts.select("key"), [desc_nulls_last("key")], "number"
    )
    keys = sorted(
        (key for _, key in collect_rows(facts)),
        key=lambda key: 1 if key is None else -key,
    )
    assert_rows_equal(numbered_df, zip(keys, range(1, N_ROWS + 1)))


def test_rank_descending_matches_window_rank(facts, fixed_partitions):
    df = facts.select(
        "id", (col("key") % 3).alias("group"), (col("id") % 97).alias("value")
    )
    rank = F.rank().over(Window.partitionBy("group").orderBy(desc("value")))
    expected_df = df.withColumn("rank", when(isnotnull("group"), rank))
    assert_rows_equal(
        rank_descending(df, ["group"], "value", "rank"), collect_rows(expected_df)
    )


def test_top_per_group_limits_rows_before_shuffle(facts):
    top_df = top_per_group(facts, ["key"], ["id"], 2)
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(top_df.filter("key IS NULL"), [(1, None, 1), (11, None, 2)])

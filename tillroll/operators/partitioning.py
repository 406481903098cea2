"""Size estimation and partitioning helpers for balancing work across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

SMALL_INPUT_BYTES_PER_CORE = 4 * 2**20
TINY_INPUT_BYTES = 128 * 2**10
ROW_ID_COL = "_origin"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_target_partition_count(spark: SparkSession) -> int:
    """Return the larger of the core count and ``spark.sql.shuffle.partitions``."""
    return max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small table is often one row group, which a single task reads. A large one already has
    enough splits and is not shuffled.
    """
    n_cores = get_core_count(df.sparkSession)
    if (
        TINY_INPUT_BYTES
        < estimate_size_bytes(df)
        < n_cores * SMALL_INPUT_BYTES_PER_CORE
    ):
        return df.repartition(n_cores)
    return df


def stable_row_id(df: DataFrame) -> Column:
    """Return a tiebreaker for duplicate rows that, unlike a random one, is stable on task retry.

    For rows read directly from Parquet this is the row index within the file, which can be carried
    through joins in the ``ROW_ID_COL`` column. Other inputs fall back to the partition id.
    """
    if ROW_ID_COL in df.columns:
        return col(ROW_ID_COL)
    plan_node = df._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in ("Project", "Filter", "Generate"):
        plan_node = plan_node.child()
    if (
        plan_node.nodeName() == "LogicalRelation"
        and plan_node.relation().toString() == "parquet"
    ):
        return df.metadataColumn("_metadata").getField("row_index")
    return spark_partition_id()

"""Balance shards by bytes, tokens and rows using vector bin packing (Panigrahy et al., 2011).

In descending order of size, each group is assigned to the shard whose remaining capacity has the
highest dot product with its size. This heuristic is sequential, so groups are hash-partitioned into
*lanes* that each pack their own share of every shard in parallel. Groups too large for a lane's
share are assigned first by the same method, and the lanes split the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm.documents import KEY_COLUMNS, WORD_PATTERN, keyed, text_bytes
from tillroll.llm.kernels.packing import pack
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_if_small
from tillroll.operators.ranking import assign_dense_ids
from tillroll.sources.scratch import materialize

BALANCE_COLUMNS = ("size", "n_tokens", "n_rows")
GROUPS_PER_BIN = 512
# A group is too large for a lane if it exceeds this fraction of the lane's share of a shard.
LARGE_SHARE = 1 / 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    n_tokens: Column | None = None,
    groups_per_bin: int = GROUPS_PER_BIN,
) -> DataFrame:
    """Return each row's key, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator; a null text is treated as
    empty. ``n_tokens`` defaults to the word count. Rows with the same ``group`` (by default, the
    same text) go to the same shard, so a group above the target size produces an oversized shard.
    Slots start at 0 in each shard, ordered by ``doc_id`` with nulls first. Duplicate rows each get
    their own slot.

    Each task packs ``groups_per_bin`` groups per shard, so reduce it for thousands of shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    group_key = text_bytes() if group is None else to_json(struct(group.alias("group")))
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if n_tokens is None else n_tokens
    )
    doc_stats = materialize(
        keyed(
            repartition_if_small(docs),
            (octet_length(text_bytes()).cast("long") + 1).alias("size"),
            coalesce(token_count, lit(0)).cast("long").alias("n_tokens"),
            crc32(text_bytes()).alias("text_crc32"),
            xxhash64(group_key).alias("group"),
        )
    )
    groups = materialize(
        doc_stats.withColumn("n_rows", lit(1)).groupBy("group").agg(*_sums())
    )
    assignments = _assign_groups_to_shards(groups, n_shards, groups_per_bin).select(
        "group", "shard"
    )
    sharded = materialize(lookup_join(doc_stats, assignments, "group").drop("group"))

    row_counts = np.zeros(n_shards + 1, np.int64)
    for shard, n_rows in sharded.groupBy("shard").count().collect():
        row_counts[shard + 1] = n_rows
    slot = col("slot") - 1 - get(lit(row_counts.cumsum()), "shard")
    return assign_dense_ids(sharded, ["shard", *KEY_COLUMNS], "slot").withColumn(
        "slot", slot
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_bin: int
) -> DataFrame:
    """Return ``groups`` with an added ``shard`` column."""
    n_groups, *totals = groups.agg(count("*"), *_sums()).fillna(0).first()
    n_lanes = max(1, math.ceil(n_groups / (groups_per_bin * n_shards)))
    capacity = np.tile(np.array(totals) / n_shards, (n_shards, 1))
    if n_lanes == 1:
        return materialize(_pack_lanes(groups, 1, capacity))

    # The recursion terminates: under half the groups can exceed 6x the mean in any dimension.
    cutoff = max(
        LARGE_SHARE / (n_lanes * n_shards), 2 * len(BALANCE_COLUMNS) / n_groups
    )
    is_large = greatest(
        *(col(name) > total * cutoff for name, total in zip(BALANCE_COLUMNS, totals))
    )
    large_groups = _assign_groups_to_shards(
        groups.filter(is_large), n_shards, groups_per_bin
    )
    for shard, *load in large_groups.groupBy("shard").agg(*_sums()).collect():
        capacity[shard] -= load
    return materialize(
        large_groups.union(_pack_lanes(groups.filter(~is_large), n_lanes, capacity))
    )


def _pack_lanes(groups: DataFrame, n_lanes: int, capacity: np.ndarray) -> DataFrame:
    """Pack each lane into bins sized in proportion to each shard's remaining ``capacity``."""
    fractions = capacity / np.maximum(capacity.clip(0).sum(axis=0), 1)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("group")
        sizes = np.column_stack([lane[name].to_numpy() for name in BALANCE_COLUMNS])
        return lane.append_column(
            "shard", pa.array(pack(sizes, fractions * sizes.sum(axis=0)))
        )

    schema = ", ".join([*(f"{name} long" for name in groups.columns), "shard int"])
    lanes = groups.withColumn("lane", pmod("group", lit(n_lanes))).groupBy("lane")
    return lanes.applyInArrow(pack_lane, schema)


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in BALANCE_COLUMNS]

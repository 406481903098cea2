"""Shuffle large numbers of small entries by packing them into one row per bucket."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from tillroll.llm.batches import flatten, unflatten
from tillroll.llm.kernels.arrays import change_mask

Layout = Mapping[str, type]


@dataclass(frozen=True)
class PackedShuffle:
    """Hash-partitions entries with the columns in ``layout`` into buckets spread evenly over tasks.

    One row per entry would cost several times the entry's size. Packing avoids this overhead only
    when a batch has many entries per bucket. With more than ``fan_out`` buckets, the shuffle
    therefore runs in two stages: entries first go to a bucket group, where the output of many tasks
    is repacked, and then to their final bucket.
    """

    layout: Layout
    n_buckets: int
    n_tasks: int
    fan_out: int

    @property
    def schema(self) -> str:
        """The schema of the rows returned by ``pack``."""
        return _packed_schema(self._relayed if self._group_size > 1 else self.layout)

    def pack(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Assign entries to buckets by hash and pack them into rows for shuffling."""
        buckets = hashes % np.uint64(self.n_buckets)
        if self._group_size > 1:
            return _pack(self._relayed, buckets // self._group_size, buckets, *columns)
        return _pack(self.layout, buckets, *columns)

    def apply(
        self, packed: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle packed rows and call ``func`` with the unpacked columns of each bucket."""

        def repack(group: pa.Table) -> pa.Table:
            return pa.table(_pack(self.layout, *_unpack(self._relayed, group)))

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return func(*_unpack(self.layout, bucket))

        bucket = col("bucket")
        group_size = self._group_size
        if group_size > 1:
            bucket_groups = self._grouped(
                packed, bucket * group_size + spark_partition_id() % group_size
            )
            packed = bucket_groups.applyInArrow(repack, _packed_schema(self.layout))
        return self._grouped(packed, bucket).applyInArrow(process_bucket, schema)

    @property
    def _group_size(self) -> int:
        return math.isqrt(self.n_buckets) if self.n_buckets > self.fan_out else 1

    @property
    def _relayed(self) -> Layout:
        return {"final_bucket": np.uint32, **self.layout}

    def _grouped(self, packed: DataFrame, group_key: Column) -> GroupedData:
        partition_id = (col("bucket") % self.n_tasks).cast("int")
        assigned = packed.withColumn("bucket", group_key).withColumn(
            "task", partition_id
        )
        return assigned.repartitionById(self.n_tasks, "task").groupBy("task", "bucket")


def _packed_schema(layout: Layout) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in layout)])


def _pack(layout: Layout, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    starts = np.flatnonzero(change_mask(downcast_buckets[order]))
    offsets = np.append(starts, len(order))
    blobs = {
        name: unflatten(column.astype(dtype, copy=False)[order], offsets)
        for (name, dtype), column in zip(layout.items(), columns, strict=True)
    }
    return pa.record_batch(
        {"bucket": downcast_buckets[order[starts]].astype(np.int64), **blobs}
    )


def _unpack(layout: Layout, packed: pa.Table) -> list[np.ndarray]:
    return [
        flatten(packed[name].combine_chunks())[0].view(dtype)
        for name, dtype in layout.items()
    ]

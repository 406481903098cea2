"""Determine which text segments must share a suffix array, without shuffling the text.

Identical windows have the same anchor (minimizer). A window whose anchor occurs in no other
document cannot be a duplicate, which prunes most windows. The rest get a *route*, a partition key
derived from the location of their anchor's first occurrence. Adjacent anchors of a copied passage
also have adjacent first occurrences, so the passage is routed as one segment to the same block as
its original and all other copies.

An oversized route is split into parts by document and flagged by setting its lowest bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    when,
)

from tillroll.llm.batches import split_batches_by_bytes, flatten
from tillroll.llm.exchange import PackedShuffle
from tillroll.llm.kernels.arrays import change_mask, hash_arrays
from tillroll.llm.kernels.minimizers import anchor_runs
from tillroll.operators.partitioning import get_core_count, get_target_partition_count

PAGE_WINDOWS = 2**15
SPLIT_FLAG = np.uint64(1)

SLICE_BYTES, FLUSH_BYTES = 2**16, 2**23
SAMPLE_FRACTION = 0.01
MIN_TASK_RUNS = 2**14
ANCHOR_RUNS_LAYOUT = {
    "anchor": np.uint32,
    "doc_id": np.int64,
    "start": np.uint32,
    "size": np.uint16,
}
ROUTED_RUNS_LAYOUT = {
    "route": np.int64,
    "doc_id": np.int64,
    "start": np.uint32,
    "size": np.uint16,
}
SEGMENTS_SCHEMA = "doc_id long, first long, last long, route long"


@dataclass(frozen=True)
class Limits:
    """Tuning parameters for partitioning the work. They do not affect results.

    ``anchor_share`` is the anchor length as a fraction of the window. Longer anchors produce more
    runs but fewer false-positive matches, which are the larger cost in a large corpus.
    """

    anchor_share: float = 0.64
    runs_per_bucket: int = 500_000
    runs_per_part: int = 128
    windows_per_route: int = 1024
    fan_out: int = 4096


def route_candidate_segments(
    passages: DataFrame, window: int, gram_size: int, seed: int, limits: Limits
) -> DataFrame:
    """Return candidate duplicate segments as ``doc_id``, ``first``, ``last`` and ``route``.

    ``first`` and ``last`` are inclusive window start offsets. ``passages`` has ``doc_id``,
    ``start`` and ``data``. Each passage must contain at least one window, and all its windows must
    start in the same page. The same holds for each output segment.
    """
    n_runs, hot_anchors, n_salts = _estimate_load(
        passages, window, gram_size, seed, limits
    )
    spark = passages.sparkSession
    n_tasks = min(
        max(n_runs // MIN_TASK_RUNS, get_core_count(spark)),
        get_target_partition_count(spark),
    )
    n_buckets = n_tasks * max(1, math.ceil(n_runs / n_tasks / limits.runs_per_bucket))
    anchor_shuffle = PackedShuffle(
        ANCHOR_RUNS_LAYOUT, n_buckets, n_tasks, limits.fan_out
    )
    doc_shuffle = PackedShuffle(ROUTED_RUNS_LAYOUT, n_buckets, n_tasks, limits.fan_out)

    def pack_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, docs, starts, sizes in _iter_anchor_runs(
            batches, window, gram_size, seed
        ):
            is_hot = np.isin(anchors, hot_anchors)
            salts = (
                hash_arrays(docs[is_hot])
                % n_salts[np.searchsorted(hot_anchors, anchors[is_hot])]
            )
            anchors &= ~SPLIT_FLAG
            anchors[is_hot] = hash_arrays(anchors[is_hot], salts) | SPLIT_FLAG
            yield anchor_shuffle.pack(
                anchors >> np.uint64(32), anchors, docs, starts, sizes
            )

    def pack_by_document(*runs: np.ndarray) -> pa.Table:
        routes, docs, starts, sizes = _route_shared_anchors(*runs, limits)
        page_keys = hash_arrays(docs, starts // PAGE_WINDOWS)
        return pa.table(doc_shuffle.pack(page_keys, routes, docs, starts, sizes))

    anchored = passages.select("doc_id", "start", "data").mapInArrow(
        pack_by_anchor, anchor_shuffle.schema
    )
    routed = anchor_shuffle.apply(anchored, pack_by_document, doc_shuffle.schema)
    return doc_shuffle.apply(routed, _merge_adjacent_runs, SEGMENTS_SCHEMA)


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int, gram_size: int, seed: int
) -> Iterator[list[np.ndarray]]:
    """Yield the anchors, document ids, starts and sizes of runs, hashing in cache-sized slices."""
    for batch in split_batches_by_bytes(batches, "data", FLUSH_BYTES):
        runs = []
        for rows in split_batches_by_bytes([batch], "data", SLICE_BYTES):
            data, offsets = flatten(rows["data"])
            anchors, positions, sizes = anchor_runs(
                data, offsets, window, gram_size, seed
            )
            row_idx = np.searchsorted(offsets, positions, side="right") - 1
            starts = rows["start"].to_numpy()[row_idx] + positions - offsets[row_idx]
            runs.append((anchors, rows["doc_id"].to_numpy()[row_idx], starts, sizes))
        yield [np.concatenate(column) for column in zip(*runs)]


def _estimate_load(
    passages: DataFrame, window: int, gram_size: int, seed: int, limits: Limits
) -> tuple[int, np.ndarray, np.ndarray]:
    """Estimate the run count, the sorted hot anchors and their salt counts from a sample.

    A hot anchor would fill over a quarter of a bucket, so there are at most four per bucket.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, docs, _, _ in _iter_anchor_runs(batches, window, gram_size, seed):
            yield pa.record_batch({"anchor": anchors.view(np.int64), "doc_id": docs})

    counts = (
        passages.select("doc_id", "start", "data")
        .sample(SAMPLE_FRACTION, seed)
        .mapInArrow(extract_anchors, "anchor long, doc_id long")
        .groupBy("anchor")
        .agg(
            ceil(count("*") / SAMPLE_FRACTION).alias("n_runs"),
            count_distinct("doc_id").alias("n_docs"),
        )
    )
    is_hot = (col("n_runs") > limits.runs_per_bucket / 4) & (col("n_docs") >= 4)
    total, hot_anchor_stats = counts.agg(
        F.sum("n_runs"), collect_list(when(is_hot, array(*counts.columns)))
    ).first()
    anchors, n_runs, n_docs = np.array(hot_anchor_stats, np.int64).reshape(-1, 3).T
    order = np.argsort(anchors.astype(np.uint64))
    return (
        total or 0,
        anchors.astype(np.uint64)[order],
        _choose_split_counts(n_runs, n_docs, limits)[order],
    )


def _route_shared_anchors(
    anchors: np.ndarray,
    docs: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    limits: Limits,
) -> tuple[np.ndarray, ...]:
    """Keep runs whose anchor occurs in multiple documents, and replace anchors with routes."""
    order = np.argsort(anchors)
    sorted_anchors = anchors[order]
    sorted_docs = docs[order]
    group = np.cumsum(change_mask(sorted_anchors)) - 1
    has_other_doc = np.bincount(group, change_mask(sorted_anchors, sorted_docs)) > 1
    order = order[has_other_doc[group] | (sorted_anchors & SPLIT_FLAG > 0)]
    order = order[np.lexsort([starts[order], docs[order], anchors[order]])]
    order = order[change_mask(anchors[order], docs[order], starts[order], sizes[order])]
    anchors = anchors[order]
    docs = docs[order]
    starts = starts[order]
    sizes = sizes[order]

    is_first = change_mask(anchors)
    group = np.cumsum(is_first) - 1
    n_parts = _choose_split_counts(
        np.bincount(group), np.bincount(group, change_mask(anchors, docs)), limits
    )
    base_keys = hash_arrays(
        docs[is_first], starts[is_first] // limits.windows_per_route, n_parts
    )
    is_split = (anchors[is_first] & SPLIT_FLAG) | (n_parts > 1)
    salts = (hash_arrays(docs) >> np.uint64(32)) % n_parts[group]
    return (
        hash_arrays(base_keys[group], salts) & ~SPLIT_FLAG | is_split[group],
        docs,
        starts,
        sizes,
    )


def _choose_split_counts(
    n_runs: np.ndarray, n_docs: np.ndarray, limits: Limits
) -> np.ndarray:
    """Return each anchor's split count, capped at half its document count so passes terminate.

    Counts are powers of two, so that anchors from the same passage usually get the same count.
    """
    target_log2 = np.ceil(np.log2(n_runs / limits.runs_per_part))
    max_log2 = np.log2(n_docs / 2) // 1
    return (2 ** np.minimum(target_log2, max_log2).clip(0)).astype(np.uint64)


def _merge_adjacent_runs(
    routes: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Merge consecutive runs with the same document, page and route into one segment."""
    order = np.lexsort([starts, docs])
    routes = routes[order]
    docs = docs[order]
    starts = starts[order].astype(np.int64)
    ends = starts + sizes[order]
    is_first = change_mask(docs, routes, starts // PAGE_WINDOWS) | (
        starts != np.roll(ends, 1)
    )
    is_last = np.roll(is_first, -1)
    return pa.table(
        {
            "doc_id": docs[is_first],
            "first": starts[is_first],
            "last": ends[is_last] - 1,
            "route": routes[is_first],
        }
    )

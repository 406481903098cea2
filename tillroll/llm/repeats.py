"""Exact substring deduplication with suffix arrays: remove passages seen in an earlier document.

A corpus-wide suffix array would not fit on one machine. ``routing`` co-locates candidate duplicate
segments in the same block, and a suffix array is built per block. When a route is split into parts,
the first occurrences of a window in each part are compared with each other in a further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    iter_utf8_bytes,
    split_batches_by_bytes,
    flatten,
    unflatten,
    limit_arrow_batch_size,
)
from tillroll.llm.documents import KEY_COLUMNS, keyed, text_bytes
from tillroll.llm.kernels.arrays import change_mask, concat_ranges, true_runs
from tillroll.llm.kernels.minimizers import valid_window_mask
from tillroll.llm.kernels.suffix_array import build_lcp_array, build_suffix_array
from tillroll.llm.routing import PAGE_WINDOWS, Limits, route_candidate_segments
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources.scratch import materialize, release_scratch_tables

MIN_REPEAT_BYTES = 50
BLOCK_BYTES = 2**18
DOC_ID_SENTINEL = np.iinfo(np.int64).max
SEARCH_RESULTS_SCHEMA = "doc_id long, text_hash long, start long, end long, data binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, limits: Limits = Limits()
) -> DataFrame:
    """Remove repeated spans of at least ``min_bytes``, as found by ``find_repeated_spans``.

    Returns one row per input row, adding or replacing ``removed_spans`` and ``kept_bytes`` (the
    exact remaining bytes). A null text is treated as empty.
    """

    def build_columns(spans: Column) -> dict[str, Column]:
        remaining_bytes = arrow_udf(_remove_spans_as_bytes, "binary")(
            text_bytes(), spans
        )
        return {"removed_spans": spans, "kept_bytes": remaining_bytes}

    return _with_span_columns(
        docs, find_repeated_spans(docs, min_bytes, limits), build_columns
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all columns.

    A character split by a span boundary is dropped entirely. All rows are retained, including
    those whose text is null or becomes empty.
    """

    def build_columns(spans: Column) -> dict[str, Column]:
        remaining_text = arrow_udf(_remove_spans_as_text, "string")(text_bytes(), spans)
        return {"text": when(isnotnull("text"), remaining_text)}

    return _with_span_columns(docs, find_repeated_spans(docs, min_bytes), build_columns)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, limits: Limits = Limits()
) -> DataFrame:
    """Find maximal spans covered by ``min_bytes``-byte substrings also in a lower ``doc_id``.

    Each row has the document key and the byte offsets ``[start, end)``. Substrings are matched
    against the original input and never cross document boundaries. Repeats within a document, or
    between rows with the same id, are not reported. Rows with a null id, or with a null or short
    text, are ignored.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long")
    limit_arrow_batch_size(docs.sparkSession)
    passages = _split_into_pages(repartition_if_small(docs), min_bytes)
    spans_by_pass = []
    gram_size = max(8, round(min_bytes * limits.anchor_share))
    for seed in count():
        segments = materialize(
            route_candidate_segments(passages, min_bytes, gram_size, seed, limits)
        )
        results = materialize(
            _search_repeats(_extract_segments(passages, segments, min_bytes), min_bytes)
        )
        release_scratch_tables(segments)
        spans_by_pass.append(results.filter(col("data").isNull()))
        passages = results.filter(col("data").isNotNull())
        gram_size = min_bytes
        if passages.count() == 0:
            return _merge_adjacent_spans(reduce(DataFrame.union, spans_by_pass))


def _with_span_columns(
    docs: DataFrame,
    spans: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace the columns ``build_columns`` derives from each document's sorted spans."""
    doc_spans = spans.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end")))
    )
    doc_spans = doc_spans.toDF(*KEY_COLUMNS, "spans")
    join_cond = (docs.doc_id == doc_spans.doc_id) & (
        xxhash64(docs.text) == doc_spans.text_hash
    )
    return (
        docs.join(doc_spans, join_cond, "left")
        .withColumns(build_columns(coalesce(doc_spans.spans, array())))
        .drop(doc_spans.doc_id, doc_spans.text_hash, doc_spans.spans)
    )


def _split_into_pages(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping pages of bounded size, with each window in exactly one page."""
    texts = keyed(docs, text_bytes().alias("data"))
    last_window = octet_length("data").cast("long") - window
    starts = when(last_window >= 0, sequence(lit(0), last_window, lit(PAGE_WINDOWS)))
    return (
        texts.filter(col("doc_id").isNotNull())
        .withColumn("start", explode(starts))
        .withColumn("data", _slice_bytes(col("start"), lit(PAGE_WINDOWS + window - 1)))
    )


def _extract_segments(
    passages: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return the bytes of each candidate segment along with its route."""
    first = greatest("first", "start")
    last = least("last", col("start") + octet_length("data") - window)
    return (
        passages.withColumn("page", floor(col("start") / PAGE_WINDOWS))
        .join(
            segments.withColumn("page", floor(col("first") / PAGE_WINDOWS)),
            ["doc_id", "page"],
        )
        .filter(first <= last)
        .select(
            "route",
            *KEY_COLUMNS,
            first.alias("start"),
            _slice_bytes(first - col("start"), last - first + window).alias("data"),
        )
    )


def _search_repeats(segments: DataFrame, window: int) -> DataFrame:
    """Return repeated spans (null ``data``) and passages for the next pass (non-null ``data``)."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_route(batches):
            yield from _search_block(block, window)

    return (
        segments.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_partition, SEARCH_RESULTS_SCHEMA)
    )


def _rebatch_by_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch route-sorted rows into blocks of about ``BLOCK_BYTES`` without splitting a route."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, "data", BLOCK_BYTES):
        batch = pa.concat_batches([*pending, batch])
        last_route_start = np.flatnonzero(change_mask(batch["route"].to_numpy()))[-1]
        if last_route_start:
            yield batch[:last_route_start]
        pending = [batch[last_route_start:]]
    yield from pending


def _search_block(block: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten(block["data"])
    doc_ids = block["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    valid = valid_window_mask(offsets, window)
    repeated = valid & (
        _min_doc_id_per_window(block["data"], doc_ids, window)
        < np.repeat(doc_ids, sizes)
    )
    unresolved = (
        valid & ~repeated & np.repeat(block["route"].to_numpy() % 2 == 1, sizes)
    )

    for mask in (repeated, unresolved):
        run_starts, run_ends = true_runs(mask)
        row_idx = np.searchsorted(offsets, run_starts, side="right") - 1
        n_bytes = run_ends - run_starts + window - 1
        starts = block["start"].to_numpy()[row_idx] + run_starts - offsets[row_idx]
        if mask is unresolved:
            payload = unflatten(
                data[concat_ranges(run_starts, n_bytes)],
                np.append(0, np.cumsum(n_bytes)),
            )
        else:
            payload = pa.nulls(len(row_idx), pa.binary())
        keys = {name: block[name].take(row_idx) for name in KEY_COLUMNS}
        yield pa.record_batch(
            {**keys, "start": starts, "end": starts + n_bytes, "data": payload}
        )


def _min_doc_id_per_window(
    segments: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return the lowest ``doc_id`` containing the window at each byte offset of ``segments``."""
    encoded = segments.dictionary_encode()
    text, offsets = flatten(encoded.dictionary)
    segment_idx = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    segment_min_ids = np.full(len(sizes), DOC_ID_SENTINEL)
    np.minimum.at(segment_min_ids, segment_idx, doc_ids)
    min_ids = np.where(
        valid_window_mask(offsets, window),
        np.repeat(segment_min_ids, sizes),
        DOC_ID_SENTINEL,
    )

    suffix_array = build_suffix_array(text, window)
    group_starts = np.flatnonzero(build_lcp_array(text, suffix_array, window) < window)
    group_mins = np.minimum.reduceat(min_ids[suffix_array], group_starts)
    min_ids[suffix_array] = np.repeat(
        group_mins, np.diff(group_starts, append=len(suffix_array))
    )
    return min_ids[concat_ranges(offsets[segment_idx], sizes[segment_idx])]


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > previous_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _slice_bytes(offset: Column, n_bytes: Column) -> Column:
    return substring("data", (offset + 1).cast("int"), n_bytes.cast("int"))


def _iter_remaining_fragments(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for data, doc_spans in zip(iter_utf8_bytes(texts), spans.to_pylist()):
        bounds = [
            0,
            *(pos for span in doc_spans for pos in (span["start"], span["end"])),
            len(data),
        ]
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_remaining_fragments(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        [part.decode(errors="ignore") for part in parts]
        for parts in _iter_remaining_fragments(texts, spans)
    )
    return pa.array(map("".join, decoded), pa.string())

"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints within Hamming distance ``r`` differ in at most ``r`` bands, for any number of bands.
Each combination of matching bands defines a hash table, so comparing only fingerprints that share
a bucket misses no matches. Identical fingerprints are deduplicated before comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.llm.batches import iter_utf8_bytes, limit_arrow_batch_size
from tillroll.llm.documents import KEY_COLUMNS, keyed, deduplicate_by_keys
from tillroll.llm.kernels import hamming
from tillroll.llm.kernels.arrays import change_mask
from tillroll.operators.graph import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import repartition_if_small
from tillroll.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42
TILE_SIZE = 2**13
SHINGLES_PER_BATCH = 2**15
MAX_EXTRA_BANDS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's key columns, ``fingerprint``, ``group_key`` and ``component_id``.

    A group is a connected component of fingerprints within Hamming distance ``max_distance``.
    ``group_key`` is its minimum fingerprint, and ``component_id`` its minimum ``doc_id``, which is
    null only if all its ids are null. Null and blank texts have fingerprint 0 and are matched like
    any other. Duplicate rows are preserved. ``tile_size`` affects only how the work is partitioned.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        keyed(
            repartition_if_small(docs),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    roots = find_component_roots(distinct, max_distance, tile_size)
    members = materialize(
        distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left").select(
            "fingerprint",
            "first_doc",
            coalesce("root", "fingerprint").alias("group_key"),
        )
    )
    component_ids = members.groupBy("group_key").agg(
        F.min("first_doc").alias("component_id")
    )
    groups = lookup_join(members.drop("first_doc"), component_ids, "group_key")
    return lookup_join(fingerprints, groups, "fingerprint").select(
        *KEY_COLUMNS, "fingerprint", "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the minimum ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    keys = representatives.groupBy("group_key", "doc_id").agg(
        F.min("text_hash").alias("text_hash"), count("*").alias("n_rows")
    )
    return deduplicate_by_keys(docs, materialize(keys))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer
    than ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(data, shingle_words) for data in iter_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return arrow_udf(compute_fingerprints, "long")(text)


def find_component_roots(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Map each non-root fingerprint (``item``) to the minimum of its component (``root``).

    ``fingerprints`` must be distinct and materialized. Buckets larger than ``tile_size`` are split
    into slices, and pairs are first compared within each slice. An oversized bucket is typically
    dominated by one component, which this pass already connects. Further pairs within it are
    redundant, so the second pass compares only the remaining fingerprints with the whole bucket.
    """
    masks = band_masks(fingerprints.count(), max_distance, tile_size)
    fingerprint = col("fingerprint")
    entries = fingerprints.select(
        fingerprint, explode(lit(masks)).alias("mask")
    ).select(
        fingerprint,
        xxhash64("mask", fingerprint.bitwiseAND(col("mask"))).alias("bucket"),
    )
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("n_slices")
    )
    oversized_buckets = materialize(slice_counts.filter(col("n_slices") > 1))
    with_slice_counts = lookup_join(
        entries, oversized_buckets, "bucket", "left"
    ).fillna(1, ["n_slices"])
    slices = with_slice_counts.withColumns(
        {"tile": _slice_id("n_slices"), "side": lit(0)}
    )
    roots = connected_components(find_spanning_edges(slices, max_distance))
    if oversized_buckets.isEmpty():
        return roots

    oversized_entries = (
        with_slice_counts.filter(col("n_slices") > 1)
        .join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
        .withColumn("root", coalesce("root", fingerprint))
    )
    tiles = _build_remainder_tiles(materialize(oversized_entries), tile_size)
    return connected_components(find_spanning_edges(tiles, max_distance).union(roots))


def find_spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(target, item)`` edges with the same connectivity as each tile's matching pairs.

    A tile always yields fewer edges than it has fingerprints, regardless of its density.
    """

    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = np.flatnonzero(
                change_mask(rows["bucket"].to_numpy(), rows["tile"].to_numpy())
            )[-1]
            yield _compute_tile_edges(rows[:last_tile_start], max_distance)
            pending = [rows[last_tile_start:]]
        yield from (_compute_tile_edges(rows, max_distance) for rows in pending)

    return (
        tiles.select("bucket", "tile", "side", "fingerprint")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
        .mapInArrow(compute_edges, "target long, item long")
    )


def band_masks(n_fingerprints: int, max_distance: int, tile_size: int) -> np.ndarray:
    """Return key bitmasks for the fewest hash tables whose mean bucket fits in a quarter tile."""
    if not 0 <= max_distance < hamming.BITS:
        raise ValueError(f"The distance must be from 0 to {hamming.BITS - 1}")
    for n_matching in range(1, MAX_EXTRA_BANDS + 1):
        n_bands = max_distance + n_matching
        if n_fingerprints / 2 ** (hamming.BITS * n_matching / n_bands) <= tile_size / 4:
            break
    bands = [
        sum(1 << bit for bit in range(band, hamming.BITS, n_bands))
        for band in range(n_bands)
    ]
    masks = [sum(key_bands) for key_bands in combinations(bands, n_matching)]
    return np.array(masks, np.uint64).view(np.int64)


def _build_remainder_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair entries outside a bucket's largest component with the whole bucket."""
    largest_components = (
        entries.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", struct("count", "root")).alias("main"),
            ceil((F.sum("count") - F.max("count")) / tile_size).alias("n_rest"),
        )
    )
    unresolved = lookup_join(
        entries, materialize(largest_components.filter(col("n_rest") > 0)), "bucket"
    )
    width, height = col("n_slices"), col("n_rest")
    row_tile_ids = sequence(
        _slice_id(height) * width, (_slice_id(height) + 1) * width - 1
    )
    column_tile_ids = sequence(_slice_id(width), height * width - 1, width)
    remainder = unresolved.filter(col("root") != col("main")).withColumn(
        "tile", explode(row_tile_ids)
    )
    all_entries = unresolved.withColumn("tile", explode(column_tile_ids))
    return remainder.withColumn("side", lit(-1)).union(
        all_entries.withColumn("side", lit(1))
    )


def _slice_id(n_slices: Column | str) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), n_slices)


def _compute_fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shifted = (islice(words, k, None) for k in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(hamming.BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(len(batch), -1)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_tile_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compute edges for complete tiles, comparing side -1 with side 1 and all pairs in side 0."""
    buckets, tiles, sides, fingerprints = (
        column.to_numpy() for column in batch.columns
    )
    indices = np.arange(len(batch))

    def find_run_ends(is_run_start: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(is_run_start), len(batch))[
            np.cumsum(is_run_start)
        ]

    starts = np.where(
        sides == 0, indices + 1, find_run_ends(change_mask(buckets, tiles, sides))
    )
    ends = find_run_ends(change_mask(buckets, tiles))
    roots = indices.copy()
    for left, right in hamming.find_near_pairs(
        fingerprints.view(np.uint64), starts, ends, max_distance
    ):
        hamming.union_components(roots, left, right)
    is_non_root = roots != indices
    return pa.record_batch(
        {"target": fingerprints[is_non_root], "item": fingerprints[roots[is_non_root]]}
    )

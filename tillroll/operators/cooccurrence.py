"""Exact product co-occurrence counts (shared buyers) for a catalogue of any size.

The counts are the product of the purchase matrix and its transpose. Products are hashed to shards,
each shard receives the baskets containing its products, and a task multiplies them and filters the
resulting pairs. The shard count grows with the data so that shard size stays bounded, and a task
holds one shard in memory at a time. Three kinds of skew are handled without approximation:

* A popular product would pull most baskets into its shard, so its baskets are sharded by customer
  and the partial counts are merged afterwards. A product that fits in a shard but would fill much
  of it gets a dedicated shard, so that several such products do not hash to the same one.
* A basket's cost is quadratic in its size. The customers with the largest baskets (heavy customers,
  or ``giants``) each get one bit in a per-product bitmask, and are counted with a bitwise AND.
* Any other large basket is split into blocks, so that no single row or task holds all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.kernels.arrays import top_n_per_group
from tillroll.kernels.basket_algebra import multiply, factorize_ids
from tillroll.operators.baskets import companion_sort_order
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import get_core_count, get_target_partition_count
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize

SIDES = ("targets", "partners")
SHARD_COLUMNS = ("target", "item", "n_ordinary", "n_giants", "first_customer", "n_both")
HEAVY_ITEMS_PER_SHARD = 4
PRIVATE_SHARDS = 2**30


@dataclass(frozen=True)
class ShardLimits:
    """Size limits that control how the work is partitioned. They never affect the result.

    ``shard_terms`` is the approximate maximum multiplications per task, which bounds its run time.
    ``shard_entries`` is the approximate maximum basket entries held at once, which bounds memory.
    """

    block_items: int = 2048
    giants: int = 63
    popular_buyers: int = 50_000
    shard_terms: int = 16_000_000
    shard_entries: int = 1_000_000


@dataclass(frozen=True)
class PairFilter:
    """Criteria for keeping a pair. Setting ``min_overlap`` also requires ``target > item``."""

    min_shared: int = 1
    top_n: int | None = None
    min_overlap: Fraction = Fraction(0)

    def overlap(self, n_shared, n_union):
        """Check exactly if Jaccard similarity reaches ``min_overlap``, for columns or arrays."""
        return (
            n_shared * self.min_overlap.denominator
            >= n_union * self.min_overlap.numerator
        )


def get_distinct_purchases(transactions: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and product (``item``) pairs, materialized for reuse."""
    pairs = transactions.select("customer_id", col("product_id").alias("item"))
    return materialize(
        pairs.filter(isnotnull("customer_id") & isnotnull("item")).distinct()
    )


def count_buyers_per_item(purchases: DataFrame) -> DataFrame:
    """Count the buyers of each item."""
    return purchases.groupBy("item").agg(count("*").alias("n_buyers"))


def count_shared_buyers(
    purchases: DataFrame,
    min_shared: int = 1,
    top_n: int | None = None,
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Return pairs of distinct products (``target``, ``item``) with at least ``min_shared`` buyers.

    Each pair appears in both directions, with ``n_customers`` and ``first_customer``. If ``top_n``
    is set, only each target's top co-purchased products are returned, ranked by ``item_rank``.
    """
    with_placeholder_counts = purchases.withColumn("n_buyers", lit(0))
    pairs = _count_pairs(with_placeholder_counts, PairFilter(min_shared, top_n), limits)
    if top_n is None:
        return pairs
    return top_per_group(pairs, ["target"], companion_sort_order(), top_n, "item_rank")


def find_overlapping_items(
    purchases: DataFrame,
    buyer_counts: DataFrame,
    min_shared: int,
    min_overlap: float,
    limits: ShardLimits = ShardLimits(),
) -> DataFrame:
    """Return the ``count_shared_buyers`` pairs with Jaccard similarity of at least ``min_overlap``.

    The filter runs in the task that counts each pair, so rejected pairs are never stored.
    """
    pair_filter = PairFilter(
        min_shared, min_overlap=Fraction(min_overlap).limit_denominator()
    )
    return _count_pairs(
        materialize(lookup_join(purchases, buyer_counts, "item")), pair_filter, limits
    )


def _count_pairs(
    purchases: DataFrame, wanted: PairFilter, limits: ShardLimits
) -> DataFrame:
    entries = purchases.withColumns(
        {"giants": lit(0).cast("bigint"), "is_partner": lit(True)}
    )
    sizes = _compute_basket_sizes(entries)
    workload, heavy_customers = _workload(sizes), []
    if workload.largest > limits.block_items and limits.giants:
        heavy_customers = _find_heavy_customers(sizes, limits)
        entries = materialize(
            _add_heavy_customer_bitmasks(purchases, heavy_customers, wanted)
        )
        sizes = _compute_basket_sizes(entries)
        workload = _workload(sizes)

    spark = purchases.sparkSession
    n_tasks = max(get_core_count(spark), int(workload.terms) // limits.shard_terms)
    n_shards = n_customer_shards = n_tasks
    exceeds_shard_limit = workload.n_entries > limits.shard_entries
    if exceeds_shard_limit:
        # Sharding by product copies a basket up to once per entry; sharding by customer, only once.
        n_shards = max(n_tasks, math.ceil(workload.terms / limits.shard_entries))
        n_customer_shards = max(
            n_tasks, math.ceil(workload.n_entries / limits.shard_entries)
        )
        n_tasks = max(n_tasks, min(n_shards, get_target_partition_count(spark)))

    customer_shards = range(n_shards, n_shards + n_customer_shards)
    dedicated_shards = range(
        customer_shards.stop, customer_shards.stop + PRIVATE_SHARDS
    )
    heavy_items = None
    shard = _hash_to_shard(range(n_shards), "item")
    if exceeds_shard_limit or workload.n_baskets > limits.popular_buyers:
        heavy_items = _find_heavy_items(entries, sizes, workload.largest, limits)
    if heavy_items is not None:
        entries = lookup_join(entries, heavy_items, "item", "left")
        shard = (
            when(isnull("is_popular"), shard)
            .when(col("is_popular"), _hash_to_shard(customer_shards, "customer_id"))
            .otherwise(_hash_to_shard(dedicated_shards, "item"))
        )

    def count_shard_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tiles = pa.Table.from_batches(batches)
        has_complete_counts = key[0].as_py() not in customer_shards
        return _count_tiles(
            tiles,
            np.array(heavy_customers, dtype=np.int64),
            wanted,
            has_complete_counts,
        )

    entries = entries.withColumn("shard", shard.cast("int"))
    # Omit fields that are zero for every product to avoid shuffling them with each basket.
    fields = [
        "item",
        *["giants"] * bool(heavy_customers),
        *["n_buyers"] * bool(wanted.min_overlap),
    ]
    if workload.largest > limits.block_items:
        tiles = _build_blocked_tiles(entries, sizes, fields, limits.block_items)
    else:
        tiles = _build_whole_basket_tiles(
            entries, fields, lower_only=bool(wanted.min_overlap)
        )
    counts = (
        tiles.repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            count_shard_pairs, ", ".join(f"{name} bigint" for name in SHARD_COLUMNS)
        )
    )
    if heavy_items is not None and not heavy_items.filter("is_popular").isEmpty():
        merged = counts.groupBy("target", "item").agg(
            F.sum("n_ordinary"),
            F.max("n_giants"),
            F.min("first_customer"),
            F.max("n_both"),
        )
        counts = merged.toDF(*SHARD_COLUMNS)
    n_shared = col("n_ordinary") + col("n_giants")
    return counts.filter(
        (n_shared >= wanted.min_shared)
        & wanted.overlap(n_shared, col("n_both") - n_shared)
    ).select("target", "item", n_shared.alias("n_customers"), "first_customer")


def _hash_to_shard(shards: range, key: str) -> Column:
    return shards.start + pmod(xxhash64(key), lit(len(shards)))


def _compute_basket_sizes(entries: DataFrame) -> DataFrame:
    counts = count("*").alias("size"), count_if("is_partner").alias("n_partners")
    return materialize(entries.groupBy("customer_id").agg(*counts))


def _workload(sizes: DataFrame) -> Row:
    totals = sizes.agg(
        count("*").alias("n_baskets"),
        F.max("size").alias("largest"),
        F.sum("size").alias("n_entries"),
        F.sum(col("size").cast("double") * col("n_partners")).alias("terms"),
    )
    return totals.fillna(0).first()


def _find_heavy_customers(sizes: DataFrame, limits: ShardLimits) -> list[int]:
    """Return the heavy customer IDs, sorted so that a mask's lowest set bit is its lowest ID."""
    large_baskets = sizes.filter(col("size") > limits.block_items)
    largest_baskets = large_baskets.orderBy(desc("size"), "customer_id").limit(
        limits.giants
    )
    return sorted(row.customer_id for row in largest_baskets.collect())


def _find_heavy_items(
    entries: DataFrame, sizes: DataFrame, max_basket_size: int, limits: ShardLimits
) -> DataFrame | None:
    """Return the products too heavy to share a shard, or ``None`` if there are none.

    ``is_popular`` flags those that do not fit in a single shard.
    """
    n_buyers = col("n_buyers")
    n_entries = col("n_entries")
    is_popular = (n_buyers > limits.popular_buyers) | (n_entries > limits.shard_entries)
    entry_threshold = limits.shard_entries // HEAVY_ITEMS_PER_SHARD
    buyer_threshold = min(limits.popular_buyers, entry_threshold // max_basket_size)
    candidates = materialize(
        count_buyers_per_item(entries).filter(n_buyers > buyer_threshold).select("item")
    )
    if candidates.isEmpty():
        return None
    heavy_items = materialize(
        lookup_join(entries.select("customer_id", "item"), candidates, "item")
        .join(sizes.hint("shuffle_hash"), "customer_id")
        .groupBy("item")
        .agg(count("*").alias("n_buyers"), F.sum("n_partners").alias("n_entries"))
        .filter(is_popular | (n_entries > entry_threshold))
        .select("item", is_popular.alias("is_popular"))
    )
    return None if heavy_items.isEmpty() else heavy_items


def _add_heavy_customer_bitmasks(
    purchases: DataFrame, giants: list[int], wanted: PairFilter
) -> DataFrame:
    """Add each product's heavy-customer bitmask to its purchases, and prune those customers' baskets.

    Heavy customers are counted from the masks, so their baskets only need to generate the pairs
    that no other basket does. Both products in such a pair need at least ``min_shared`` set bits,
    which must also cover ``min_overlap`` of each product's buyers. Ties between products with equal
    masks go to the lowest ID, so only the lowest ``top_n + 1`` per mask are needed as partners.
    """
    customer_id = col("customer_id")
    n_heavy_buyers = bit_count("giants")
    top_n = wanted.top_n
    meets_thresholds = (n_heavy_buyers >= wanted.min_shared) & wanted.overlap(
        n_heavy_buyers, col("n_buyers")
    )
    is_heavy_customer = customer_id.isin(giants)
    bit_index = (
        array_position(lit(giants).cast("array<bigint>"), customer_id).cast("int") - 1
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    masks = (
        purchases.filter(is_heavy_customer)
        .groupBy("item")
        .agg(bit_or(bit).alias("giants"))
    )
    top_items = (
        masks
        if top_n is None
        else top_per_group(masks, ["giants"], ["item"], top_n + 1)
    )
    masks = masks.join(
        top_items.select("item", lit(True).alias("is_leader")), "item", "left"
    )
    return (
        lookup_join(purchases, materialize(masks), "item", "left")
        .filter(~is_heavy_customer | meets_thresholds)
        .withColumn("is_partner", ~is_heavy_customer | isnotnull("is_leader"))
        .drop("is_leader")
        .fillna(0, ["giants"])
    )


def _extract_field_arrays(side: str, fields: list[str]) -> list[Column]:
    return [col(side)[name].alias(f"{side}_{name}") for name in fields]


def _build_whole_basket_tiles(
    entries: DataFrame, fields: list[str], lower_only: bool
) -> DataFrame:
    """Build one row (tile) per basket and shard.

    ``targets`` are the basket's products in that shard and ``partners`` are all its products, with
    one array per field for each. ``lower_only`` drops partners above the highest target ID.
    """
    basket = collect_list(struct(*fields, "shard"))
    tiles = (
        entries.groupBy("customer_id")
        .agg((sort_array(basket) if lower_only else basket).alias("partners"))
        .select("*", *_extract_field_arrays("partners", fields))
        .withColumn("shard", explode(array_distinct("partners.shard")))
        .withColumn(
            "targets",
            F.filter("partners", lambda partner: partner.shard == col("shard")),
        )
        .select("*", *_extract_field_arrays("targets", fields))
        .drop(*SIDES)
    )
    if not lower_only:
        return tiles
    slice_length = array_position("partners_item", array_max("targets_item")).cast(
        "int"
    )
    partner_cols = [f"partners_{name}" for name in fields]
    return tiles.withColumns(
        {name: F.slice(name, 1, slice_length) for name in partner_cols}
    )


def _build_blocked_tiles(
    entries: DataFrame, sizes: DataFrame, fields: list[str], block_items: int
) -> DataFrame:
    """Like ``_build_whole_basket_tiles``, but with one row per block of a large basket's partners."""
    large_baskets = materialize(sizes.filter(col("size") > block_items))
    with_sizes = lookup_join(entries, large_baskets, "customer_id", "left").fillna(
        1, ["size", "n_partners"]
    )
    n_salts, n_blocks = (
        floor(col(name) / block_items) + 1 for name in ("size", "n_partners")
    )
    products = collect_list(struct(*fields))
    # Salt the join key by shard so that a large basket is not joined in a single task.
    salt = (col("shard") % n_salts).alias("lane")
    targets = with_sizes.groupBy("customer_id", "shard", salt).agg(
        products.alias("targets")
    )
    partners = (
        with_sizes.filter("is_partner")
        .groupBy(
            "customer_id", n_salts.alias("n_lanes"), pmod(F.hash("item"), n_blocks)
        )
        .agg(products.alias("partners"))
        .withColumn("lane", explode(sequence(lit(0), col("n_lanes") - 1)))
    )
    return targets.join(partners.hint("merge"), ["customer_id", "lane"]).select(
        "shard",
        "customer_id",
        *_extract_field_arrays("targets", fields),
        *_extract_field_arrays("partners", fields),
    )


def _count_tiles(
    tiles: pa.Table, giants: np.ndarray, wanted: PairFilter, is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Count a shard's pairs. Count-based filters apply only to complete counts (``is_whole``)."""
    products, (targets, partners) = factorize_ids(
        *(tiles[f"{side}_item"] for side in SIDES)
    )

    def get_product_values(field: str) -> np.ndarray:
        values = np.zeros(len(products), dtype=np.int64)
        for side, baskets in zip(SIDES, (targets, partners)):
            if f"{side}_{field}" in tiles.column_names:
                values[baskets.items] = pc.list_flatten(
                    tiles[f"{side}_{field}"]
                ).to_numpy()
        return values

    masks = get_product_values("giants")
    n_buyers = get_product_values("n_buyers")
    customer_ids = tiles["customer_id"].to_numpy()
    is_regular_customer = np.isin(customer_ids, giants, invert=True).astype(np.int64)

    schema = pa.schema([(name, pa.int64()) for name in SHARD_COLUMNS])
    for cells in multiply(targets, partners, customer_ids, is_regular_customer):
        shared_bits = masks[cells.left] & masks[cells.right]
        n_heavy_buyers = np.bitwise_count(shared_bits).astype(np.int64)
        has_heavy = shared_bits != 0
        first_heavy_buyer = giants[
            np.bitwise_count((shared_bits[has_heavy] & -shared_bits[has_heavy]) - 1)
        ]
        cells.first_owner[has_heavy] = np.minimum(
            cells.first_owner[has_heavy], first_heavy_buyer
        )

        n_shared = cells.weight + n_heavy_buyers
        buyer_counts = (n_buyers[cells.left], n_buyers[cells.right])
        passes_filter = (
            cells.left > cells.right
            if wanted.min_overlap
            else cells.left != cells.right
        )
        if is_whole:
            passes_filter &= (n_shared >= wanted.min_shared) & wanted.overlap(
                n_shared, sum(buyer_counts) - n_shared
            )
        else:
            passes_filter &= wanted.overlap(
                np.minimum(*buyer_counts), np.maximum(*buyer_counts)
            )
        indices = np.flatnonzero(passes_filter)
        if is_whole and wanted.top_n is not None:
            order_by = [
                -n_shared[indices],
                cells.first_owner[indices],
                cells.right[indices],
            ]
            indices = indices[
                top_n_per_group(cells.left[indices], order_by, wanted.top_n)
            ]
        left, right, n_regular_buyers, first_customer = cells.take(indices)
        counts = [
            n_regular_buyers,
            n_heavy_buyers[indices],
            first_customer,
            n_buyers[left] + n_buyers[right],
        ]
        values = [products.take(left), products.take(right), *counts]
        yield pa.record_batch(values, schema=schema)

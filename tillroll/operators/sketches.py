"""Approximate aggregations using mergeable sketches, whose size does not grow with the data.

The larger sketches are merged in two stages, so no single task receives one from every partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.parsing import month_label, month_start
from tillroll.operators.cleaning import filter_valid_dates
from tillroll.operators.complaints import review_bigrams
from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import get_target_partition_count
from tillroll.operators.ranking import assign_dense_ids
from tillroll.sources.scratch import materialize

# A theta sketch keeps 2 ** 14 hashes: exact up to that many buyers, and within about 0.8% beyond.
SKETCH_BITS = 14
# A KLL sketch is exact up to this many values, with a rank error of about 0.07% beyond that.
QUANTILE_SKETCH_SIZE = 4096
EXACT_AS_DOUBLE = 1e13
SKETCHES_PER_MERGE = 256


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers per category and month.

    Each category also gets a rollup row with ``sale_month`` set to ``'all'``.
    """
    monthly_sketches = (
        filter_valid_dates(sales)
        .filter(isnotnull("customer_id") & isnotnull("category"))
        .withColumn("merge_group", _merge_group_id())
        .groupBy("category", month_start("sale_date").alias("month"), "merge_group")
        .agg(
            count("*").alias("n_orders"),
            theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    totals = monthly_sketches.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        F.sum("n_orders").alias("n_orders"),
        theta_sketch_estimate(theta_union_agg("buyers", SKETCH_BITS)).alias(
            "approx_buyers"
        ),
    )
    sale_month = coalesce(month_label("month"), lit("all")).alias("sale_month")
    return totals.select("category", sale_month, "n_orders", "approx_buyers")


def estimate_order_value_quantiles(
    sales: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per group, with a rank error within about 0.1%.

    Each estimate is an actual order value. The sketch is randomized, so results for large groups
    may vary slightly between runs.
    """
    probabilities = lit([percentile / 100 for percentile in percentiles])
    valid_sales = sales.dropna(subset=[*keys, "quantity", "total_amount_paid"])
    valid_sales = valid_sales.withColumn("value", col("total_revenue").cast("double"))
    estimates = materialize(
        valid_sales.withColumn("merge_group", _merge_group_id())
        .groupBy(*keys, "merge_group")
        .agg(kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*keys)
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n_orders", kll_sketch_get_n_double("sketch"))
        .withColumn("values", kll_sketch_get_quantile_double("sketch", probabilities))
        .select(*keys, "n_orders", posexplode("values").alias("place", "value"))
    )
    amount = col("value").cast(MONEY_TYPE)
    # The sketch stores doubles. Where they lose cent precision, look up an actual order value.
    imprecise = (
        estimates.filter(F.abs("value") >= EXACT_AS_DOUBLE)
        .select(*keys, "value")
        .distinct()
    )
    if not imprecise.isEmpty():
        exact_values = lookup_join(
            valid_sales, imprecise, imprecise.columns, "left_semi"
        ).groupBy(imprecise.columns)
        exact_values = exact_values.agg(F.min("total_revenue").alias("actual"))
        estimates = estimates.join(exact_values, imprecise.columns, "left")
        amount = coalesce("actual", amount)
    percentile_columns = [
        F.max(when(col("place") == index, amount)).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return estimates.groupBy(*keys, "n_orders").agg(*percentile_columns)


def estimate_frequent_bigrams(
    reviews: DataFrame, min_share: float = 0.001, max_error: float = 0.0001
) -> DataFrame:
    """Estimate counts for the bigrams with a relative frequency of at least ``min_share``.

    ``max_error`` bounds the count error as a fraction of the total bigram count.
    Each task keeps a frequent-items sketch, so the long tail of rare bigrams is never shuffled.
    """
    max_items_tracked = math.ceil(3 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    merged_sketch = (
        review_bigrams(reviews)
        .withColumn("merge_group", _merge_group_id())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(bigram, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
        # Group by a constant to handle empty input, since combining zero sketches raises an error.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    return (
        merged_sketch.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "n_total"
        )
        .toDF("bigram", "approx_count", "n_total")
        .filter(col("approx_count") >= col("n_total") * (min_share - max_error))
    )


def estimate_audience_overlap(sales: DataFrame) -> DataFrame:
    """Estimate buyer intersection and union sizes for each pair of product names with buyers.

    Sales are aggregated to one sketch per product name without shuffling the raw rows. Only the
    sketches are joined pairwise.
    """
    sketches = materialize(
        sales.filter(isnotnull("customer_id") & isnotnull("product_name"))
        .withColumn("merge_group", _merge_group_id())
        .groupBy("product_name", "merge_group")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
        .groupBy("product_name")
        .agg(theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))
    )
    indexed_sketches = assign_dense_ids(sketches, ["product_name"], "place")
    pairs = (
        indexed_sketches.filter(col("place") > 1)
        .select(explode(sequence(lit(1), col("place") - 1)), "place")
        .toDF("place_a", "place_b")
        .repartition(get_target_partition_count(sales.sparkSession))
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    union_size = theta_sketch_estimate(theta_union("buyers_a", "buyers_b", SKETCH_BITS))
    return (
        pairs.join(indexed_sketches.toDF("item_a", "buyers_a", "place_a"), "place_a")
        .join(indexed_sketches.toDF("item_b", "buyers_b", "place_b"), "place_b")
        .select(
            "item_a",
            "item_b",
            intersection_size.alias("approx_both"),
            union_size.alias("approx_either"),
        )
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / SKETCHES_PER_MERGE)

"""Deterministic sampling: exact-size samples, seasonal downsampling and holdout splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillroll.functions.draws import DEFAULT_SEED, random_bits, uniform
from tillroll.functions.evaluation import prevent_pushdown
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

HISTOGRAM_BITS = 12
MAX_BOUNDARY_ROWS = 10_000


def sample_exact(
    rows: DataFrame, key: str, fraction: float = 0.35, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounding half to even; ``key`` must be unique.

    Each key is hashed with the seed and the rows with the lowest hashes are selected. The cutoff
    is found by iteratively refining a histogram of the hashes, which avoids a global sort.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    hashed_rows = materialize(
        rows.withColumn("_ticket", random_bits(seed, "sample", key))
    )
    key_hash = col("_ticket")

    boundary_rows, n_remaining = hashed_rows, None
    for shift in range(64 - HISTOGRAM_BITS, 0, -HISTOGRAM_BITS):
        bucket = shiftright(key_hash, shift)
        histogram = sorted(boundary_rows.groupBy(bucket).count().collect())
        if n_remaining is None:
            n_remaining = round(
                Fraction(str(fraction)) * sum(size for _, size in histogram)
            )
        if n_remaining == 0:
            return rows.limit(0)
        for bucket_id, size in histogram:
            if size >= n_remaining:
                boundary_rows = boundary_rows.filter(bucket == bucket_id)
                break
            n_remaining -= size
        if size <= MAX_BOUNDARY_ROWS:
            break

    sort_key = struct(key_hash, key)
    cutoff = (
        boundary_rows.orderBy(key_hash, key)
        .limit(n_remaining)
        .agg(F.max(sort_key))
        .scalar()
    )
    return hashed_rows.filter(sort_key <= cutoff).drop("_ticket")


def seasonal_thinning(
    sales: DataFrame, rules: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each sale with probability ``keep_chance``, the product of its matching rules' rates.

    ``sales`` must have ``category``, ``style_tag``, ``city`` and ``sale_date``. A null style or
    city in a rule is a wildcard, and month ranges may wrap around the end of the year. Rows with
    the same ``keys`` share the same random draw.
    """
    month = col("_month")
    first_month = col("first_month")
    last_month = col("last_month")
    in_season = when(
        first_month <= last_month, month.between(first_month, last_month)
    ).otherwise((month >= first_month) | (month <= last_month))
    rule = struct(
        "rule_id", "style_tag", "city", col("keep_rate").cast("double").alias("rate")
    )
    monthly_rules = (
        rules.withColumn("_month", explode(sequence(lit(1), lit(12))))
        .filter(in_season)
        .groupBy("category", "_month")
        .agg(sort_array(collect_list(rule)).alias("_rules"))
    )

    def apply_rule(probability: Column, rule: Column) -> Column:
        style_matches = rule.style_tag.isNull() | (rule.style_tag == col("style_tag"))
        city_matches = rule.city.isNull() | (rule.city == col("city"))
        return when(style_matches & city_matches, probability * rule.rate).otherwise(
            probability
        )

    keep_probability = coalesce(aggregate("_rules", lit(1.0), apply_rule), lit(1.0))
    sales_with_month = sales.withColumn("_month", F.month("sale_date"))
    return (
        lookup_join(sales_with_month, monthly_rules, ["category", "_month"], "left")
        .select(*sales.columns, prevent_pushdown(keep_probability).alias("keep_chance"))
        .filter(uniform(seed, "thinning", *keys) < col("keep_chance"))
    )


def held_out(key: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> Column:
    """Return a boolean column marking the random ``fraction`` of rows held out from training."""
    return uniform(seed, "held out", key) < fraction

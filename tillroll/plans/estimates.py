"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.operators.partitioning import repartition_if_small
from tillroll.plans.inputs import read_enriched_sales, product_sales
from tillroll.sources.schemas import REVIEWS
from tillroll.sources.tables import read_table


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct buyers per month and overall."""
    return sketches.estimate_distinct_buyers(product_sales(spark, data_dir, "category"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per city and category."""
    return sketches.estimate_order_value_quantiles(
        read_enriched_sales(spark, data_dir), ["city", "category"]
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bigrams account for at least 0.1% of all review bigrams."""
    return sketches.estimate_frequent_bigrams(
        repartition_if_small(read_table(spark, data_dir, REVIEWS))
    )


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of product names."""
    return sketches.estimate_audience_overlap(
        product_sales(spark, data_dir, "product_name")
    )

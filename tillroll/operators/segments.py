"""Customer segmentation: fit, summarize and label clusters, and assign customers to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    when,
)

from tillroll.functions.draws import DEFAULT_SEED
from tillroll.functions.evaluation import prevent_pushdown
from tillroll.functions.numbers import exceeds, safe_divide, round_half_even
from tillroll.operators.kmeans import fit_kmeans, nearest_centre
from tillroll.operators.scaling import FeatureScale, fit_scales
from tillroll.sources.literals import small_table

N_SEGMENTS = 4

# Profile names, and the mean discount and recency thresholds for deal seekers and churn risk.
DEAL_SEEKERS_PROFILE = "Deal Seekers"
VIP = "VIP High Rollers"
AT_RISK_PROFILE = "At-Risk / Churning"
STANDARD_PROFILE = "Standard Shoppers"
DEAL_DISCOUNT_THRESHOLD = 0.15
CHURN_DAYS = 150


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and the cluster centres in the standardized feature space."""

    scales: Sequence[FeatureScale]
    centres: Sequence[Sequence[float]]

    def assign(self, customers: DataFrame, output_col: str = "cluster_id") -> DataFrame:
        """Assign each row of unscaled features to its nearest cluster; null if any is null."""
        z_scores = {
            f"_z{axis}": scale.z_score() for axis, scale in enumerate(self.scales)
        }
        cluster_id = nearest_centre(
            [col(col_name) for col_name in z_scores], self.centres
        )
        return (
            customers.withColumns(z_scores)
            .withColumn(output_col, prevent_pushdown(cluster_id))
            .drop(*z_scores)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, with its scale and centre coordinates."""
        rows = [
            (*scale, [centre[axis] for centre in self.centres])
            for axis, scale in enumerate(self.scales)
        ]
        schema = "feature string, mean double, deviation double, centres array<double>"
        return small_table(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> SegmentModel:
        """Deserialize a model from the output of ``to_table``."""
        rows = table.collect()
        scales = [FeatureScale(row.feature, row.mean, row.deviation) for row in rows]
        return cls(scales, list(zip(*(row.centres for row in rows))))


def fit_segments(
    customers: DataFrame,
    features: Sequence[str],
    k: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> SegmentModel:
    """Fit k-means on customers with no missing ``features``, including outliers.

    ``customers`` should already be materialized.
    """
    complete_rows = customers.dropna(subset=list(features))
    scales = fit_scales(complete_rows, features)
    z_scores = [scale.z_score() for scale in scales]
    fits = fit_kmeans(complete_rows, "customer_id", z_scores, [k], seed=seed)
    return SegmentModel(scales, fits[k].centres.tolist() if fits else [])


def cluster_customers(
    customers: DataFrame,
    features: Sequence[str],
    k: int = N_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model with ``fit_segments`` and add ``cluster_id`` to the same customers."""
    return fit_segments(customers, features, k, seed).assign(customers)


def cluster_summary(
    clustered: DataFrame, features: Sequence[str], digits: int | None = 2
) -> DataFrame:
    """Return each cluster's size and feature means, as ``avg_<feature>`` rounded to ``digits``."""

    def compute_mean(feature: str) -> Column:
        mean = safe_divide(F.sum(feature), count("*"))
        value = mean if digits is None else round_half_even(mean, digits)
        return value.alias(f"avg_{feature.removeprefix('avg_')}")

    return (
        clustered.filter(isnotnull("cluster_id"))
        .groupBy("cluster_id")
        .agg(count("*").alias("n_customers"), *map(compute_mean, features))
    )


def label_clusters(
    summary: DataFrame,
    discount_threshold: float = DEAL_DISCOUNT_THRESHOLD,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Label each cluster with the first matching ``profile_name``; clusters may share a name.

    A VIP cluster's spend and order frequency both exceed the unweighted mean across clusters.
    """

    def is_above_average(col_name: str) -> Column:
        return exceeds(col(col_name), avg(col_name).over(Window.partitionBy()))

    profile_name = (
        when(exceeds(col("avg_discount"), discount_threshold), DEAL_SEEKERS_PROFILE)
        .when(is_above_average("avg_monetary") & is_above_average("avg_frequency"), VIP)
        .when(exceeds(col("avg_recency"), churn_days), AT_RISK_PROFILE)
        .otherwise(STANDARD_PROFILE)
    )
    metric_cols = summary.drop("cluster_id").columns
    return summary.select(
        "cluster_id", profile_name.alias("profile_name"), *metric_cols
    )


def with_profile_name(clustered: DataFrame, cluster_labels: DataFrame) -> DataFrame:
    """Add the ``profile_name`` of each customer's cluster."""
    return _join_cluster_attributes(
        clustered, cluster_labels.select("cluster_id", "profile_name")
    )


def profile_summary(profiles: DataFrame) -> DataFrame:
    """Return customer count, mean spend and mean recency per profile, rounded to whole numbers."""
    n_customers = count("*")
    return (
        profiles.filter(isnotnull("profile_name"))
        .groupBy("profile_name")
        .agg(
            n_customers.alias("n_customers"),
            round_half_even(safe_divide(F.sum("monetary"), n_customers)).alias(
                "avg_spend"
            ),
            round_half_even(safe_divide(F.sum("recency"), n_customers)).alias(
                "avg_recency"
            ),
        )
    )


def persona_agreement(clustered: DataFrame) -> DataFrame:
    """Compare each customer's persona with the most common persona in their cluster."""
    persona_counts = (
        clustered.filter(isnotnull("persona")).groupBy("cluster_id", "persona").count()
    )
    dominant_personas = persona_counts.groupBy("cluster_id").agg(
        min_by("persona", struct(-col("count"), "persona")).alias("cluster_persona"),
        (F.max("count") / F.sum("count")).alias("cluster_purity"),
    )
    assignments = clustered.select("customer_id", "persona", "cluster_id")
    persona_matches = col("persona") == col("cluster_persona")
    return _join_cluster_attributes(assignments, dominant_personas).withColumn(
        "agrees", persona_matches
    )


def sweep_segment_counts(
    customers: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int] = range(2, 9),
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return clustering quality metrics and standardized centres for each feasible k."""
    complete_rows = customers.dropna(subset=list(features))
    z_scores = [scale.z_score() for scale in fit_scales(complete_rows, features)]
    metrics, centres = [], []
    for k, fit in sorted(
        fit_kmeans(complete_rows, "customer_id", z_scores, k_values, seed=seed).items()
    ):
        sizes = fit.sizes.tolist()
        if len(sizes) == k:
            explained_share = 1 - fit.within_ss / fit.total_ss if fit.total_ss else None
            metrics.append(
                (k, sum(sizes), fit.within_ss, explained_share, min(sizes), max(sizes))
            )
            centres += [
                (k, i, sizes[i], *centre)
                for i, centre in enumerate(fit.centres.tolist())
            ]

    metrics_schema = (
        "k int, n_customers bigint, within_ss double, explained_share double, "
        "smallest_cluster bigint, largest_cluster bigint"
    )
    z_columns = ", ".join(f"z_{feature} double" for feature in features)
    spark = customers.sparkSession
    return (
        small_table(spark, metrics, metrics_schema),
        small_table(
            spark, centres, f"k int, cluster_id int, n_customers bigint, {z_columns}"
        ),
    )


def _join_cluster_attributes(clustered: DataFrame, attributes: DataFrame) -> DataFrame:
    """Broadcast join ``attributes``, which has one row per cluster and so at most k rows."""
    joined = clustered.join(broadcast(attributes), "cluster_id", "left")
    return joined.select(*clustered.columns, *attributes.drop("cluster_id").columns)

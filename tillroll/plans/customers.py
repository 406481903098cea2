"""Customer analytics jobs: RFM features, cohorts, segmentation and lookalikes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, isnull

from tillroll.operators import rfm, scorecards, segments, sessions
from tillroll.operators.cleaning import get_cutoff_date, filter_valid_dates
from tillroll.operators.neighbours import nearest_neighbours
from tillroll.operators.rfm import CUSTOMER_FEATURES, PURCHASE_FEATURES
from tillroll.operators.scaling import standardize_features
from tillroll.operators.sentiment import score_reviews
from tillroll.plans.inputs import read_transactions, read_shop_tables
from tillroll.sources.schemas import CUSTOMERS, LEXICON, PRODUCTS, REVIEWS, TRANSACTIONS
from tillroll.sources.scratch import materialize
from tillroll.sources.store import Store

Z_COLUMNS = tuple(f"z_{feature}" for feature in CUSTOMER_FEATURES)
MIGRATION_DAYS = 90


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value and mean discount per buyer.

    Includes buyers that are missing from the customers table.
    """
    return rfm.rfm_features(read_transactions(spark, data_dir))


def rfm_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM features, age and persona for each buyer in the customers table."""
    transactions, customers = read_shop_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    return rfm.rfm_with_demographics(rfm.rfm_features(transactions), customers)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM features as of every month end."""
    return rfm.monthly_snapshots(read_transactions(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, for simple campaign lists."""
    return rfm.quintile_scores(rfm_features(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first-purchase month."""
    return rfm.cohort_retention(read_transactions(spark, data_dir))


def shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's order lines and return session size, revenue and preceding gap."""
    return sessions.shopping_sessions(read_transactions(spark, data_dir))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases, favourite category and review sentiment per known customer."""
    customers, transactions, products, reviews, lexicon = read_shop_tables(
        spark, data_dir, CUSTOMERS, TRANSACTIONS, PRODUCTS, REVIEWS, LEXICON
    )
    scored_reviews = score_reviews(reviews, lexicon)
    return scorecards.customer_overview(
        customers, transactions, products, scored_reviews
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of the five customer features for known buyers with no missing features."""
    scaled = standardize_features(
        _load_customer_features(spark, data_dir), CUSTOMER_FEATURES
    )
    return scaled.select("customer_id", "persona", *Z_COLUMNS)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster known buyers on purchases and age; publish the assignments and labelled summary."""
    store = Store(spark, output_dir)
    clustered = segments.cluster_customers(
        _load_customer_features(spark, data_dir), CUSTOMER_FEATURES
    )
    summary = _summarize_and_label_clusters(clustered, CUSTOMER_FEATURES, digits=2)
    labels = store.publish("cluster_summary", summary)
    return store.publish(
        "customer_segments", segments.with_profile_name(clustered, labels)
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize and label the ``customer_segments`` clusters without publishing assignments."""
    clustered = segments.cluster_customers(
        _load_customer_features(spark, data_dir), CUSTOMER_FEATURES
    )
    return _summarize_and_label_clusters(clustered, CUSTOMER_FEATURES, digits=2)


def dashboard_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's segment assignments and per-profile summary.

    All buyers are clustered on purchase features only. Unlike in ``customer_segments``, cluster
    labels are derived from unrounded means.
    """
    store = Store(spark, output_dir)
    buyers = rfm_features(spark, data_dir)
    clustered = segments.cluster_customers(buyers, PURCHASE_FEATURES)
    labels = _summarize_and_label_clusters(clustered, PURCHASE_FEATURES, digits=None)
    profiles = store.publish(
        "dashboard_segments", segments.with_profile_name(clustered, labels)
    )
    store.publish("profile_summary", segments.profile_summary(profiles))
    return profiles


def profile_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard segments and return customer count, spend and recency per profile."""
    store = Store(spark, output_dir)
    dashboard_segments(spark, data_dir, store.root)
    return store.read("profile_summary")


def segment_persona_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-customer agreement between the fitted segments and marketing personas."""
    clustered = segments.cluster_customers(
        _load_customer_features(spark, data_dir), CUSTOMER_FEATURES
    )
    return segments.persona_agreement(clustered.dropna(subset=list(CUSTOMER_FEATURES)))


def segment_count_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare explained variance for two to eight segments, and publish the centroids."""
    buyers = _load_customer_features(spark, data_dir)
    metrics, centroids = segments.sweep_segment_counts(buyers, CUSTOMER_FEATURES)
    Store(spark, output_dir).publish("segment_sweep_centres", centroids)
    return metrics


def segment_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a model fitted as of 90 days ago; return each buyer's past and current segment."""
    transactions = filter_valid_dates(read_transactions(spark, data_dir))
    cutoff = get_cutoff_date(transactions, MIGRATION_DAYS)
    previous_rfm = rfm.rfm_features(
        transactions.filter(col("sale_date") <= cutoff), cutoff
    )
    current_rfm = rfm.rfm_features(transactions, date_add(cutoff, MIGRATION_DAYS))

    fitted_model = segments.fit_segments(previous_rfm, PURCHASE_FEATURES)
    model_table = Store(spark, output_dir).publish(
        "segment_model", fitted_model.to_table(spark)
    )
    model = segments.SegmentModel.from_table(model_table)

    previous_clusters = model.assign(previous_rfm, "cluster_before").select(
        "customer_id", "cluster_before"
    )
    return (
        model.assign(current_rfm.dropna(), "cluster_now")
        .join(previous_clusters, "customer_id", "left")
        .withColumn("is_new", isnull("cluster_before"))
        .select("customer_id", "is_new", "cluster_before", "cluster_now")
    )


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known buyer's five nearest neighbours in the standardized feature space."""
    return nearest_neighbours(
        standardized_features(spark, data_dir), "customer_id", Z_COLUMNS
    )


def _load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rfm_with_demographics(spark, data_dir))


def _summarize_and_label_clusters(
    clustered: DataFrame, features: Sequence[str], digits: int | None
) -> DataFrame:
    return segments.label_clusters(
        segments.cluster_summary(clustered, features, digits)
    )

"""Test clustering and nearest neighbours against NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal, run_query
from tillroll.functions.draws import uniform
from tillroll.operators import kmeans
from tillroll.operators.kmeans import fit_kmeans
from tillroll.operators.rfm import CUSTOMER_FEATURES, PURCHASE_FEATURES
from tillroll.plans import customers, customers_sql
from tillroll.sources.store import Store


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_reference_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares from ten reference k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            centroids = cluster_means(
                points, distances(points, centroids).argmin(axis=1)
            )
        costs.append(distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_good_segments(
    result: pd.DataFrame, features: tuple[str, ...], digits: int
) -> None:
    is_complete = result[list(features)].notna().all(axis=1)
    assert (
        result.loc[~is_complete, ["cluster_id", "profile_name"]].isna().all(axis=None)
    )
    members = result[is_complete]
    raw = members[list(features)].astype(float)
    labels = members.cluster_id.to_numpy(int)
    points = ((raw - raw.mean()) / raw.std(ddof=0)).to_numpy()
    sq_distances = distances(points, cluster_means(points, labels))
    assert set(labels) == {0, 1, 2, 3}
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert sq_distances[
        np.arange(len(points)), labels
    ].sum() <= 1.02 * best_reference_kmeans_cost(points, 4)

    means = raw.groupby(labels).mean().round(digits)
    is_vip = (means > means.mean())[["monetary", "frequency"]].all(axis=1)
    profile_names = np.select(
        [means.avg_discount > 0.15, is_vip, means.recency > 150],
        ["Deal Seekers", "VIP High Rollers", "At-Risk / Churning"],
        "Standard Shoppers",
    )
    assert members.profile_name.tolist() == profile_names[labels].tolist()


def test_all_buyers_are_clustered_and_aggregated_by_profile(
    spark, medium_shop, tmp_path
):
    summary = customers.profile_summary(spark, medium_shop, tmp_path)
    segments_df = Store(spark, tmp_path).read("dashboard_segments")
    features = segments_df.drop("cluster_id", "profile_name")
    assert_matches_sql(features, medium_shop, customers_sql.RFM_FEATURES)
    members = segments_df.toPandas()
    assert_good_segments(members, PURCHASE_FEATURES, digits=12)
    expected = [
        (name, len(rows), round(rows.monetary.mean()), round(rows.recency.mean()))
        for name, rows in members.groupby("profile_name")
    ]
    assert_rows_equal(summary, expected)


def test_identical_buyers_form_one_cluster_with_profile_unaffected_by_float_error(
    spark, tmp_path
):
    lines = [shops.line(line_id, line_id % 7, discount="15%") for line_id in range(77)]
    data_dir = shops.write_shop(tmp_path, shop_transactions=lines)
    result = customers.dashboard_segments(spark, data_dir)
    assert_rows_equal(
        result.select("cluster_id", "profile_name"), [(0, "Standard Shoppers")] * 7
    )


def test_rare_point_missed_by_seeding_gets_own_cluster(spark):
    x = when(col("id") == 0, 0.01).otherwise(col("id") % 2 * 2 - 1.0)
    fits = fit_kmeans(spark.range(20_001), "id", [x], [3, 4], oversampling=1)
    for fit in fits.values():
        assert fit.sizes.tolist() == [10_000, 1, 10_000]
        assert fit.within_ss == pytest.approx(0)


def test_clustering_quality_on_large_dataset(spark, large_shop):
    members = customers.customer_segments(spark, large_shop).toPandas()
    assert len(members) >= 30_000
    assert_good_segments(members, CUSTOMER_FEATURES, digits=2)


def test_kmeans_restarts_share_passes_over_all_points(spark, monkeypatch):
    counts_per_pass = []
    cluster_totals = kmeans._cluster_totals

    def record_cluster_totals(points, runs):
        totals = cluster_totals(points, runs)
        counts_per_pass.append(
            [sum(t.size for t in totals if t.run == run) for run in range(len(runs))]
        )
        return totals

    monkeypatch.setattr(kmeans, "_cluster_totals", record_cluster_totals)
    monkeypatch.setattr(kmeans, "MAX_PASSES", 3)
    fit_kmeans(
        spark.range(9000), "id", [uniform(0, axis, "id") for axis in "wxyz"], [9]
    )
    assert counts_per_pass == [[9000]] + [[9000] * 10] * 3


def test_sweep_matches_stored_centroids_and_reference_kmeans(
    spark, small_shop, tmp_path
):
    sweep = customers.segment_count_sweep(spark, small_shop, tmp_path).collect()
    feature_cols = list(customers.Z_COLUMNS)
    points = run_query(small_shop, customers_sql.STANDARDIZED_FEATURES)[
        feature_cols
    ].to_numpy()
    centroids = Store(spark, tmp_path).read("segment_sweep_centres").toPandas()
    assert [row.k for row in sweep] == list(range(2, 9))
    for row in sweep:
        sq_distances = distances(
            points, centroids.loc[centroids.k == row.k, feature_cols].to_numpy()
        )
        sizes = np.bincount(sq_distances.argmin(axis=1))
        assert (row.smallest_cluster, row.largest_cluster) == (sizes.min(), sizes.max())
        assert row.within_ss == pytest.approx(sq_distances.min(axis=1).sum(), rel=1e-3)
        assert row.within_ss <= 1.05 * best_reference_kmeans_cost(points, row.k)
        assert row.explained_share == pytest.approx(
            1 - row.within_ss / (points**2).sum()
        )


def test_sweep_caps_k_at_distinct_point_count(spark, corner_shop):
    assert [
        row.k for row in customers.segment_count_sweep(spark, corner_shop).collect()
    ] == [2, 3]


def test_segment_migration_without_history_marks_all_customers_new(spark, corner_shop):
    migrations_df = customers.segment_migration(spark, corner_shop).drop("customer_id")
    assert_rows_equal(migrations_df, [(True, None, None)] * 4)


def assert_exact_neighbours(result: pd.DataFrame, points: pd.DataFrame) -> None:
    """Assert that ``result`` matches a brute-force nearest neighbour search.

    ``points`` must be indexed by id, and the first column of ``result`` must be the id.
    """
    points = points.sort_index()
    n = min(5, len(points) - 1)
    distance_matrix = np.sqrt(distances(points.to_numpy(), points.to_numpy()))
    np.fill_diagonal(distance_matrix, np.inf)
    key = result.columns[0]
    result = result.sort_values([key, "distance", "neighbour_id"])
    assert result.neighbour_rank.tolist() == list(range(1, n + 1)) * len(points)
    assert not result.duplicated([key, "neighbour_id"]).any()
    rows, columns = (
        points.index.get_indexer(result[name]) for name in (key, "neighbour_id")
    )
    np.testing.assert_allclose(
        result.distance, distance_matrix[rows, columns], rtol=1e-9
    )
    np.testing.assert_allclose(
        result.distance, np.sort(distance_matrix)[:, :n].ravel(), atol=1e-8
    )

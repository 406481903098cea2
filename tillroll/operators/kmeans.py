"""Distributed k-means that fits multiple initializations and values of k in shared passes.

MLlib fits one initialization at a time, so ten of them scan the data hundreds of times. Here all
runs share every pass. They are initialized with k-means|| (Bahmani et al., 2012), which samples and
weights candidate centres over the full dataset. Each run then iterates on the full dataset until it
converges, collecting only per-cluster aggregates per pass, and the lowest-cost run is selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    lit,
    log1p,
    struct,
)

from tillroll.functions.draws import DEFAULT_SEED, uniform
from tillroll.kernels.lloyd import cluster_sums, fit_weighted, find_nearest_centres

SEEDING_PASSES = 2
OVERSAMPLING = 500
MAX_PASSES = 300
MIN_GAIN = 2e-5
OVERSHOOT = 0.9
SAME_POINT = 1e-20


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in ascending order, their sizes and the within-cluster sum of squares."""

    centres: np.ndarray
    sizes: np.ndarray
    within_ss: float

    @property
    def total_ss(self) -> float:
        """Total sum of squared distances to the global mean."""
        global_mean = np.average(self.centres, axis=0, weights=self.sizes)
        return self.within_ss + float(
            ((self.centres - global_mean) ** 2).sum(axis=1) @ self.sizes
        )


class KMeansRun(NamedTuple):
    """Iteration state of a single k-means run targeting ``k`` clusters."""

    k: int
    centres: np.ndarray
    last_shifts: np.ndarray | float = 0.0


def fit_kmeans(
    rows: DataFrame,
    key: str,
    features: Sequence[Column],
    k_values: Sequence[int],
    n_starts: int = 10,
    seed: int = DEFAULT_SEED,
    oversampling: int = OVERSAMPLING,
) -> dict[int, Clustering]:
    """Return the lowest-cost clustering for each k, or an empty dict for empty input.

    ``features`` must be standardized and non-null. A clustering has fewer than k clusters only if
    there are fewer than k distinct points. Materialize ``rows`` first: it is scanned once per pass.
    """
    feature_cols = [f"x{i}" for i in range(len(features))]
    points = rows.select(key, *features).toDF("key", *feature_cols)
    candidates, weights = _compute_weighted_candidates(
        points, feature_cols, seed, oversampling
    )
    if not len(weights):
        return {}
    active_runs = [
        KMeansRun(
            k,
            fit_weighted(
                candidates, weights, k, np.random.default_rng([seed, start, k])
            ),
        )
        for k in k_values
        for start in range(n_starts)
    ]
    best_by_k: dict[int, Clustering] = {}
    for passes_left in reversed(range(MAX_PASSES)):
        if not active_runs:
            break
        # Deduplicate runs that have reached the same centres to avoid redundant work.
        runs = {
            (run.k, np.unique(run.centres, axis=0).tobytes()): run
            for run in active_runs
        }.values()
        totals, active_runs = (
            _cluster_totals(
                points.select(*feature_cols), [run.centres for run in runs]
            ),
            [],
        )
        for run_id, run in enumerate(runs):
            clustering, next_run = _update_centres(
                run, [t for t in totals if t.run == run_id]
            )
            if next_run and passes_left:
                active_runs.append(next_run)
            elif (
                run.k not in best_by_k
                or clustering.within_ss < best_by_k[run.k].within_ss
            ):
                best_by_k[run.k] = clustering
    return best_by_k


def nearest_centre(
    features: Sequence[Column], centres: Sequence[Sequence[float]]
) -> Column:
    """Return the nearest centre's index, or null if a feature is null or ``centres`` is empty."""
    if not len(centres):
        return lit(None).cast("int")
    diffs = [
        [x - float(coord) for x, coord in zip(features, centre)] for centre in centres
    ]
    distances = array(*map(_sum_of_squares_expr, diffs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _sum_of_squares_expr(values: Sequence[Column]) -> Column:
    return sum(value * value for value in values)


def _compute_weighted_candidates(
    points: DataFrame, feature_cols: list[str], seed: int, oversampling: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres and return the mean and count of the points assigned to each."""
    candidates = np.zeros((1, len(feature_cols)))
    for pass_idx in range(SEEDING_PASSES):
        exp_variate = -log1p(-uniform(seed, f"k-means seeding {pass_idx}", "key"))
        sampled = _sample_by_squared_distance(
            points.select(exp_variate.alias("luck"), *feature_cols),
            candidates,
            oversampling,
        )
        candidates = np.unique(np.vstack([candidates, *sampled]), axis=0)
    totals = sorted(_cluster_totals(points.select(*feature_cols), [candidates]))
    return np.array([total.mean for total in totals]), np.array(
        [total.size for total in totals]
    )


def _sample_by_squared_distance(
    points: DataFrame, candidates: np.ndarray, n: int
) -> list[list[float]]:
    """Sample ``n`` points, weighted by squared distance to the nearest candidate.

    Takes the top ``n`` by weight divided by the exponential variate in ``luck``, in a single pass.
    """

    def top_n_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch.drop_columns("luck"))
            priorities = find_nearest_centres(matrix, candidates)[1] / (
                batch["luck"].to_numpy() + SAME_POINT
            )
            top_idx = np.argsort(-priorities)[:n]
            yield pa.record_batch(
                {"priority": priorities[top_idx], "point": matrix[top_idx].tolist()}
            )

    scored_df = points.mapInArrow(
        top_n_per_batch, "priority double, point array<double>"
    )
    return [row.point for row in scored_df.orderBy(desc("priority")).take(n)]


def _cluster_totals(points: DataFrame, runs: list[np.ndarray]) -> list[Row]:
    """Compute each cluster's size, cost and mean, and each run's farthest point, in one pass."""
    feature_cols = points.columns
    sum_cols = ["size", "cost", *feature_cols]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch)
            for run_id, centres in enumerate(runs):
                k, (cluster_ids, costs) = len(centres), find_nearest_centres(
                    matrix, centres
                )
                values = np.column_stack([np.ones(len(matrix)), costs, matrix])
                sums = cluster_sums(values, cluster_ids, k)
                yield pa.record_batch(
                    {
                        "run": [run_id] * k,
                        "cluster": np.arange(k),
                        "reach": [costs.max()] * k,
                        "farthest": [matrix[costs.argmax()].tolist()] * k,
                        **dict(zip(sum_cols, sums.T)),
                    }
                )

    schema = "run bigint, cluster bigint, reach double, farthest array<double>"
    return (
        points.mapInArrow(
            aggregate_batches, schema + "".join(f", {c} double" for c in sum_cols)
        )
        .filter(col("size") > 0)
        .groupBy("run", "cluster")
        .agg(
            F.sum("size").cast("bigint").alias("size"),
            F.sum("cost").alias("cost"),
            array(*[F.sum(c) / F.sum("size") for c in feature_cols]).alias("mean"),
            F.max(struct("reach", "farthest")).alias("outlier"),
        )
        .collect()
    )


def _update_centres(
    run: KMeansRun, totals: list[Row]
) -> tuple[Clustering, KMeansRun | None]:
    """Return the run's current clustering and its next state, which is None once converged.

    Uses over-relaxation: a centre that keeps moving in the same direction overshoots its mean. A
    step under twice the shift still lowers the cost, and this roughly halves the number of passes.
    """
    totals = sorted(totals, key=lambda total: total.mean)
    means = np.array([total.mean for total in totals])
    sizes = np.array([total.size for total in totals])
    cluster_ids = [total.cluster for total in totals]
    shifts = means - run.centres[cluster_ids]
    gain = float((shifts**2).sum(axis=1) @ sizes)
    clustering = Clustering(
        means, sizes, max(sum(total.cost for total in totals) - gain, 0.0)
    )

    max_sq_distance, farthest_point = max(total.outlier for total in totals)
    if max_sq_distance > SAME_POINT and len(means) < run.k:
        return clustering, KMeansRun(run.k, np.vstack([means, farthest_point]))
    if max_sq_distance <= SAME_POINT or gain <= MIN_GAIN * clustering.within_ss:
        return clustering, None
    prev_shifts = np.broadcast_to(run.last_shifts, run.centres.shape)[cluster_ids]
    is_same_direction = (shifts * prev_shifts).sum(axis=1, keepdims=True) > 0
    return clustering, KMeansRun(
        run.k, means + OVERSHOOT * shifts * is_same_direction, shifts
    )


def _to_matrix(columns: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in columns.columns]).T

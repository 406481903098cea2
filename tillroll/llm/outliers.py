"""Robust Mahalanobis distances within groups, using minimum covariance determinant (MCD).

The fit follows Rousseeuw and Van Driessen (1999): a *concentration step* refits the mean and
covariance to the rows nearest the previous fit, and never increases the determinant. Every step
uses all rows. Groups are hash-partitioned into chunks, each chunk sums its moments by distance bin,
and Spark accumulates the bins in ascending order of distance. No group has to fit in a single task,
and no model is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm.kernels import covariance as cov
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize, release_scratch_tables

CHUNK_ROWS = 2**10
STEPS_PER_CHECK = 3
MOMENT_BINS_SCHEMA = "group long, n_chunks long, start int, bin int, log_det double, moments array<double>"

Fit = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class McdSettings:
    """Settings for the MCD fit.

    ``min_scales`` is the minimum standard deviation of each feature, and ``support`` is the
    fraction of a group assumed to be inliers. Iteration stops when no log-determinant decreases by
    more than ``tolerance``, or after ``max_steps``. The final fit uses the rows within the
    ``reweighting`` quantile of the best fit.
    """

    min_scales: Sequence[float]
    support: float = 0.6
    reweighting: float = 0.975
    tolerance: float = 0.01
    max_steps: int = 30
    chunk_rows: int = CHUNK_ROWS


def robust_distances(points: DataFrame, settings: McdSettings) -> DataFrame:
    """Return each ``row`` with ``distance``, the squared Mahalanobis distance of its ``vector``.

    ``points`` has a long ``group``, a ``vector`` of finite doubles and a small pass-through struct
    ``row``; it is scanned several times. Two initializations are fitted together, one from the
    medians and one from the sample mean and covariance. The fit with the lower final determinant
    is used.
    """
    chunks, models = _initialize_fits(points, settings)
    for _ in range(0, settings.max_steps, STEPS_PER_CHECK):
        previous_models = models
        for _ in range(STEPS_PER_CHECK):
            models = _run_concentration_step(chunks, models, settings)
        models = materialize(models)
        release_scratch_tables(previous_models)
        if not _is_improving(models, settings):
            break
    final_models = _reweight(chunks, models, settings)

    def compute_distances(vectors: pa.Array, fits: pa.Array) -> pa.Array:
        distances = (
            cov.squared_distances(
                _chunk_to_matrix(chunk, settings),
                *_estimate_fits(stored_fits, settings)[0],
            )
            for chunk, stored_fits in zip(vectors, fits.to_pylist())
        )
        return pa.array(distances, pa.list_(pa.float64()))

    scored = _join_models(chunks, final_models).withColumn(
        "distance", arrow_udf(compute_distances, "array<double>")("vectors", "fits")
    )
    return scored.select(inline(arrays_zip("row", "distance")))


def _initialize_fits(
    points: DataFrame, settings: McdSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the chunked points and the two initial fits for each group."""
    n_features = len(settings.min_scales)
    values = [lit(1.0), *(col("vector")[k] for k in range(n_features))]
    medians = [lit(1.0), *(percentile_approx(value, 0.5, 200) for value in values[1:])]
    pairs = list(zip(*np.triu_indices(n_features + 1)))
    initial_moments = (
        [medians[i] * medians[j] for i, j in pairs],
        [F.sum(values[i] * values[j]) for i, j in pairs],
    )
    fits = [
        _fit_struct(lit(k), 1.0, lit(np.inf), moments)
        for k, moments in enumerate(initial_moments)
    ]
    models = materialize(
        points.groupBy("group").agg(
            ceil(count("*") / settings.chunk_rows).alias("n_chunks"),
            array(*fits).alias("fits"),
        )
    )
    chunks = (
        lookup_join(points, models.drop("fits"), "group")
        .groupBy("group", pmod(xxhash64("row"), "n_chunks").alias("chunk"))
        .agg(collect_list(struct("row", "vector")).alias("points"))
        .select(
            "group", "chunk", "points.row", flatten("points.vector").alias("vectors")
        )
    )
    return materialize(chunks), models


def _run_concentration_step(
    chunks: DataFrame, models: DataFrame, settings: McdSettings
) -> DataFrame:
    """Run one concentration step per initialization. The cutoff bin gets a fractional weight."""

    def bin_by_distance(vectors: np.ndarray, fits: list[Fit]) -> Iterator[tuple]:
        for init_id, fit in enumerate(fits):
            yield init_id, fit, vectors, cov.distance_bins(
                cov.squared_distances(vectors, *fit)
            )

    bins = _aggregate_bin_moments(
        chunks, models, bin_by_distance, settings
    ).repartition("group")
    fit_window = Window.partitionBy("group", "start")
    n_rows = col("moments")[0]
    n_preceding = F.sum(n_rows).over(fit_window.orderBy("bin")) - n_rows
    n_remaining = ceil(F.sum(n_rows).over(fit_window) * settings.support) - n_preceding
    weighted = bins.withColumn("weight", least(n_remaining / n_rows, lit(1.0)))
    return _refit(weighted.filter(col("weight") > 0), settings.support, settings)


def _reweight(chunks: DataFrame, models: DataFrame, settings: McdSettings) -> DataFrame:
    """Refit each group to the inliers of its best fit."""
    threshold = cov.chi_square_quantile(settings.reweighting, len(settings.min_scales))

    def select_inliers(vectors: np.ndarray, fits: list[Fit]) -> Iterator[tuple]:
        best_fit = min(fits, key=_log_determinant)
        inliers = vectors[cov.squared_distances(vectors, *best_fit) <= threshold]
        yield 0, best_fit, inliers, np.zeros(len(inliers), np.uint8)

    bins = _aggregate_bin_moments(chunks, models, select_inliers, settings).repartition(
        "group"
    )
    return _refit(bins.withColumn("weight", lit(1.0)), settings.reweighting, settings)


def _aggregate_bin_moments(
    chunks: DataFrame, models: DataFrame, assign_bins: Callable, settings: McdSettings
) -> DataFrame:
    """Sum ``moments`` by group, initialization and bin, calling ``assign_bins`` on each chunk."""

    def compute_chunk_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row, (chunk, fits) in enumerate(
                zip(batch["vectors"], batch["fits"].to_pylist())
            ):
                assignments = assign_bins(
                    _chunk_to_matrix(chunk, settings), _estimate_fits(fits, settings)
                )
                for init_id, fit, vectors, bins in assignments:
                    bins, moments = cov.binned_moments(vectors, bins)
                    labels = (
                        np.full(len(bins), x)
                        for x in (row, init_id, _log_determinant(fit))
                    )
                    results.append((*labels, bins, moments))
            rows, init_ids, log_dets, bins, moments = map(np.concatenate, zip(*results))
            offsets = np.arange(len(moments) + 1, dtype=np.int32) * moments.shape[1]
            yield pa.record_batch(
                {
                    "group": batch["group"].take(rows),
                    "n_chunks": batch["n_chunks"].take(rows),
                    "start": init_ids.astype(np.int32),
                    "bin": bins.astype(np.int32),
                    "log_det": log_dets,
                    "moments": pa.ListArray.from_arrays(offsets, moments.ravel()),
                }
            )

    return (
        _join_models(chunks.drop("row"), models)
        .mapInArrow(compute_chunk_moments, MOMENT_BINS_SCHEMA)
        .groupBy("group", "n_chunks", "start", "bin")
        .agg(
            F.max("log_det").alias("log_det"),
            array(*_sums(1, settings)).alias("moments"),
        )
    )


def _refit(bins: DataFrame, support: float, settings: McdSettings) -> DataFrame:
    fit = _fit_struct(
        col("start"), support, F.max("log_det"), _sums(col("weight"), settings)
    )
    return (
        bins.groupBy("group", "n_chunks", "start")
        .agg(fit.alias("fit"))
        .groupBy("group", "n_chunks")
        .agg(sort_array(collect_list("fit")).alias("fits"))
    )


def _is_improving(models: DataFrame, settings: McdSettings) -> bool:
    """Return whether the last step reduced any log-determinant by more than the tolerance."""

    def compute_max_decrease(fits: pa.Array) -> pa.Array:
        decreases = (
            max(
                stored_fit["earlier_log_det"] - _log_determinant(fit)
                for stored_fit, fit in zip(
                    stored_fits, _estimate_fits(stored_fits, settings)
                )
            )
            for stored_fits in fits.to_pylist()
        )
        return pa.array(decreases, pa.float64())

    max_decrease = models.agg(
        F.max(arrow_udf(compute_max_decrease, "double")("fits"))
    ).first()[0]
    return max_decrease is not None and max_decrease > settings.tolerance


def _join_models(chunks: DataFrame, models: DataFrame) -> DataFrame:
    """Join each chunk to its group's fits, replicated per chunk to avoid skew from large groups."""
    replicas = models.withColumn(
        "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
    )
    return chunks.join(replicas, ["group", "chunk"])


def _fit_struct(
    init_id: Column, support: float, previous_log_det: Column, moments: list[Column]
) -> Column:
    return struct(
        init_id.alias("start"),
        lit(support).alias("share"),
        previous_log_det.alias("earlier_log_det"),
        array(*moments).alias("moments"),
    )


def _sums(weight: Column | int, settings: McdSettings) -> list[Column]:
    n_moments = cov.moment_vector_length(len(settings.min_scales))
    return [F.sum(col("moments")[k] * weight) for k in range(n_moments)]


def _estimate_fits(stored_fits: list[dict], settings: McdSettings) -> list[Fit]:
    min_scales = np.array(settings.min_scales)
    return [
        cov.estimate_mean_covariance(np.array(fit["moments"]), fit["share"], min_scales)
        for fit in stored_fits
    ]


def _chunk_to_matrix(chunk: pa.ListScalar, settings: McdSettings) -> np.ndarray:
    return chunk.values.to_numpy().reshape(-1, len(settings.min_scales))


def _log_determinant(fit: Fit) -> float:
    return np.linalg.slogdet(fit[1]).logabsdet

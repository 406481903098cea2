"""Exact k-nearest-neighbour search for low-dimensional data, without a cross join.

A k-d tree partitions the points into cells of similar row count. Each point first searches its own
cell to bound its search radius, then searches only the other cells within that radius.
Coordinates are jittered by up to 1e-9 so that large groups of duplicates can be split across cells.
The jitter only breaks ties; reported distances use the original coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, arrays_zip, col, inline

from tillroll.functions.draws import DEFAULT_SEED, uniform
from tillroll.kernels.kdtree import KdTree, build_tree, find_nearest_neighbours
from tillroll.operators.partitioning import get_core_count, get_target_partition_count
from tillroll.operators.ranking import top_per_group
from tillroll.sources.scratch import materialize

POINTS_PER_CELL = 200_000
SAMPLES_PER_CELL = 64
MAX_SAMPLE_SIZE = 2**21
JITTER = 1e-9

POINT_SCHEMA = "id bigint, true_place array<double>, place array<double>"
MATCH_SCHEMA = "reach double, neighbour_ids array<bigint>, distances array<double>"


def nearest_neighbours(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    n: int = 5,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return the ``n`` nearest other rows for each row, ranked by Euclidean ``distance``, then id.

    Materialize ``df`` first: it is scanned several times.
    """
    jittered = [
        col(name) + uniform(DEFAULT_SEED, name, key) * JITTER for name in feature_cols
    ]
    points = df.select(
        col(key).cast("bigint").alias("id"),
        array(*feature_cols).cast("array<double>").alias("true_place"),
        array(*jittered).alias("place"),
    )
    tree = _build_kd_tree(points, points_per_cell)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = tree.home_leaves(_to_matrix(batch["place"]))
            yield batch.append_column("cell", pa.array(cell_ids, pa.int32()))

    def search_own_cell(cell_points: pa.Table) -> pa.Table:
        matches = _query_neighbours(
            cell_points, cell_points, np.full(len(cell_points), np.inf), n
        )
        for name in ("true_place", "place", "cell"):
            matches = matches.append_column(name, cell_points[name])
        return matches

    def replicate_to_nearby_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = _to_matrix(batch["place"])
            row_idx, cell_ids = tree.leaves_within(
                coords, batch["reach"].to_numpy(), np.zeros_like(coords)
            )
            is_other_cell = cell_ids != tree.home_leaves(coords)[row_idx]
            yield batch.take(row_idx[is_other_cell]).append_column(
                "cell", pa.array(cell_ids[is_other_cell], pa.int32())
            )

    def search_nearby_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        return _query_neighbours(queries, cell_points, queries["reach"].to_numpy(), n)

    def group_by_cell(assigned_df: DataFrame) -> GroupedData:
        n_partitions = min(2**tree.depth, get_target_partition_count(df.sparkSession))
        return assigned_df.repartitionById(n_partitions, "cell").groupBy("cell")

    points_by_cell = group_by_cell(
        points.mapInArrow(assign_cells, f"{POINT_SCHEMA}, cell int")
    )
    local_matches_df = materialize(
        points_by_cell.applyInArrow(
            search_own_cell, f"{POINT_SCHEMA}, cell int, {MATCH_SCHEMA}"
        )
    )
    queries_df = local_matches_df.select(*points.columns, "reach").mapInArrow(
        replicate_to_nearby_cells, f"{POINT_SCHEMA}, reach double, cell int"
    )
    cogrouped = group_by_cell(queries_df).cogroup(
        group_by_cell(local_matches_df.select(*points.columns, "cell"))
    )
    cross_cell_matches_df = cogrouped.applyInArrow(
        search_nearby_cell, f"id bigint, {MATCH_SCHEMA}"
    )
    candidates_df = (
        cross_cell_matches_df.unionByName(
            local_matches_df.select(cross_cell_matches_df.columns)
        )
        .select("id", inline(arrays_zip("neighbour_ids", "distances")))
        .toDF(key, "neighbour_id", "distance")
    )
    nearest_df = top_per_group(
        candidates_df, [key], ["distance", "neighbour_id"], n, "neighbour_rank"
    )
    return nearest_df.select(key, "neighbour_rank", "neighbour_id", "distance")


def _build_kd_tree(points: DataFrame, points_per_cell: int) -> KdTree:
    """Build the k-d tree of cell boundaries from a sample of up to about ``MAX_SAMPLE_SIZE`` points."""
    n_points = points.count()
    n_cells = max(
        get_core_count(points.sparkSession), math.ceil(n_points / points_per_cell)
    )
    fraction = min(n_cells * SAMPLES_PER_CELL, MAX_SAMPLE_SIZE) / max(n_points, 1)
    sample = (
        points.filter(uniform(DEFAULT_SEED, "cells", "id") < fraction)
        .select("place")
        .toArrow()
    )
    depth = min(math.ceil(math.log2(n_cells)), max(0, len(sample).bit_length() - 3))
    return build_tree(_to_matrix(sample["place"]), depth)[0]


def _query_neighbours(
    queries: pa.Table, cell_points: pa.Table, sq_radii: np.ndarray, n: int
) -> pa.Table:
    """Find each query point's nearest neighbours in a cell, excluding self-matches.

    The ``reach`` column holds the squared search radius that contains them all.
    """
    matches = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
    if len(queries) and len(cell_points):
        matches += find_nearest_neighbours(
            _to_matrix(cell_points["place"]),
            _to_matrix(queries["place"]),
            sq_radii,
            n + 1,
        )
    query_idx, point_idx, sq_distances = map(np.concatenate, zip(*matches))

    max_sq_distances = np.zeros(len(queries))
    np.maximum.at(max_sq_distances, query_idx, sq_distances)
    has_enough_matches = np.bincount(query_idx, minlength=len(queries)) > n

    point_ids = cell_points["id"].to_numpy()
    is_other_point = queries["id"].to_numpy()[query_idx] != point_ids[point_idx]
    query_idx = query_idx[is_other_point]
    point_idx = point_idx[is_other_point]
    query_coords = queries["true_place"].take(query_idx)
    neighbour_coords = cell_points["true_place"].take(point_idx)
    distances = np.linalg.norm(
        _to_matrix(query_coords) - _to_matrix(neighbour_coords), axis=1
    )
    offsets = np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32)
    return pa.table(
        {
            "id": queries["id"],
            "reach": np.where(has_enough_matches, max_sq_distances, sq_radii),
            "neighbour_ids": pa.ListArray.from_arrays(offsets, point_ids[point_idx]),
            "distances": pa.ListArray.from_arrays(offsets, distances),
        }
    )


def _to_matrix(coords: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(coords).to_numpy()
    return values.reshape(len(coords), len(values) // max(len(coords), 1))

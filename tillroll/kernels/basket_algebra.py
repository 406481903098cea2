"""Multiplication of basket-item matrices, with one row per basket and one column per item."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.kernels.arrays import run_starts

TERMS_PER_SLICE = 2**18


class Baskets(NamedTuple):
    """A sparse binary matrix, stored as concatenated item indices and the length of each row."""

    items: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, item_lists: pa.ListArray, vocabulary: pa.Array) -> Baskets:
        """Encode item lists as indices into ``vocabulary``, which must contain every item."""
        items = (
            pc.index_in(item_lists.flatten(), vocabulary).to_numpy().astype(np.int64)
        )
        return cls(items, item_lists.value_lengths().to_numpy().astype(np.int64))

    def rows(self) -> np.ndarray:
        """Return the row index of each entry in ``items``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def dense(self, n_items: int) -> np.ndarray:
        """Convert to a dense boolean matrix."""
        matrix = np.zeros((len(self.sizes), n_items), dtype=bool)
        matrix[self.rows(), self.items] = True
        return matrix


class Cells(NamedTuple):
    """Matrix product cells, each with the total weight and minimum owner ID of its source rows."""

    left: np.ndarray
    right: np.ndarray
    weight: np.ndarray
    first_owner: np.ndarray

    def take(self, indexer: np.ndarray) -> Cells:
        """Select cells by boolean mask or index array."""
        return Cells(*(column[indexer] for column in self))


def build_vocabulary(*list_arrays: pa.ListArray) -> pa.Array:
    """Return the distinct items sorted ascending, so that indices preserve item ordering."""
    return pc.unique(pa.chunked_array([arr.flatten() for arr in list_arrays])).sort()


def factorize_ids(
    *list_arrays: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, list[Baskets]]:
    """Return the sorted distinct IDs and each input encoded as baskets of indices into them.

    Unlike a hash table, sorting uses about the same memory regardless of cardinality. A single copy
    of the IDs is sorted in place and then overwritten with their indices.
    """
    flat = np.concatenate(
        [pc.list_flatten(arr).to_numpy() for arr in list_arrays], dtype=np.int64
    )
    order = np.argsort(flat)
    flat.sort()
    is_run_start = np.ones(len(flat), dtype=bool)
    is_run_start[1:] = flat[1:] != flat[:-1]
    unique_ids = flat[is_run_start]
    counts = is_run_start.astype(np.int32)
    flat[order] = np.cumsum(counts, out=counts)
    flat -= 1
    sizes = [
        pc.list_value_length(arr).to_numpy().astype(np.int64) for arr in list_arrays
    ]
    encoded = np.split(
        flat, np.cumsum([lengths.sum() for lengths in sizes[:-1]], dtype=np.int64)
    )
    return unique_ids, list(map(Baskets, encoded, sizes))


def multiply(
    left: Baskets, right: Baskets, owner_ids: np.ndarray, weights: np.ndarray
) -> Iterator[Cells]:
    """Yield the non-empty cells of the sparse product ``left.T @ right`` in batches.

    Each cell is yielded once, fully aggregated. A left item with many terms spans several batches.
    """
    if not len(left.items) or not len(right.items):
        return
    n_cols = right.items.max() + 1
    right_starts = np.cumsum(right.sizes) - right.sizes
    item_order = np.argsort(left.items)
    items = left.items[item_order]
    rows = left.rows()[item_order]

    item_starts = run_starts(items)
    term_offsets = (np.cumsum(right.sizes[rows]) - right.sizes[rows])[item_starts]
    split_points = item_starts[run_starts(term_offsets // TERMS_PER_SLICE)][1:]
    for batch_items, batch_rows in zip(
        np.split(items, split_points), np.split(rows, split_points)
    ):
        sizes = right.sizes[batch_rows]
        offsets = right_starts[batch_rows] - (np.cumsum(sizes) - sizes)
        right_items = right.items[np.arange(sizes.sum()) + np.repeat(offsets, sizes)]
        for block in _split_column_blocks(Baskets(right_items, sizes)):
            cell_ids, total_weights, min_owner_ids = _aggregate_cells(
                np.repeat(batch_items * n_cols, block.sizes) + block.items,
                np.repeat(weights[batch_rows], block.sizes),
                np.repeat(owner_ids[batch_rows], block.sizes),
            )
            yield Cells(*np.divmod(cell_ids, n_cols), total_weights, min_owner_ids)


def to_square_matrix(cells: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    """Build a dense matrix from a table whose first columns are row item, column item and count."""
    rows, columns = (pc.index_in(cells[axis], vocabulary).to_numpy() for axis in (0, 1))
    matrix = np.zeros((len(vocabulary), len(vocabulary)))
    matrix[rows, columns] = cells[2].to_numpy()
    return matrix


def count_supersets(matrix: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    """Return each itemset's support: the number of dense matrix rows containing all its items."""
    padded = np.pad(matrix, ((0, -len(matrix) % 64), (0, 0)))
    bitmaps = np.ascontiguousarray(np.packbits(padded.T, axis=1)).view(np.uint64)
    n_batches = 1 + itemsets.size * bitmaps.shape[1] // TERMS_PER_SLICE
    counts = [
        np.bitwise_count(np.bitwise_and.reduce(bitmaps[batch], axis=1)).sum(
            axis=1, dtype=np.int64
        )
        for batch in np.array_split(itemsets, n_batches)
    ]
    return np.concatenate(counts)


def _split_column_blocks(matrix: Baskets) -> Iterator[Baskets]:
    """Split a matrix into non-empty column blocks of about ``TERMS_PER_SLICE`` entries."""
    items = matrix.items
    n_blocks = round(len(items) / TERMS_PER_SLICE)
    if n_blocks < 2:
        if len(items):
            yield matrix
        return
    lower_bounds = np.unique(
        np.sort(items)[np.arange(n_blocks) * len(items) // n_blocks]
    )
    row_ends = np.cumsum(matrix.sizes)
    for low, high in pairwise([*lower_bounds, items.max() + 1]):
        indices = np.flatnonzero((items >= low) & (items < high))
        yield Baskets(
            items[indices], np.diff(np.searchsorted(indices, row_ends), prepend=0)
        )


def _aggregate_cells(
    cell_ids: np.ndarray, weights: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate total weight and minimum owner ID by cell, sorting only if cell IDs are sparse."""
    min_cell_id = cell_ids.min()
    span = np.ptp(cell_ids) + 1
    if span > 4 * len(cell_ids):
        order = np.argsort(cell_ids)
        starts = run_starts(cell_ids[order])
        totals = np.add.reduceat(weights[order], starts)
        return (
            cell_ids[order[starts]],
            totals,
            np.minimum.reduceat(owner_ids[order], starts),
        )
    offsets = cell_ids - min_cell_id
    totals = np.zeros(span, dtype=np.int64)
    min_owner_ids = np.full(span, owner_ids.max())
    np.add.at(totals, offsets, weights)
    np.minimum.at(min_owner_ids, offsets, owner_ids)
    unique_offsets = np.flatnonzero(np.bincount(offsets))
    return (
        unique_offsets + min_cell_id,
        totals[unique_offsets],
        min_owner_ids[unique_offsets],
    )

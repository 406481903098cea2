"""Fit a biterm topic model to sparse word-pair counts, for a vocabulary of any size.

Pairs are hash-partitioned on both words into a grid of tiles. Each EM step joins a word's model
row to the tiles containing that word, then sums the per-tile results. Even a word that co-occurs
with every other word is therefore replicated to only one row and one column of tiles. All random
restarts are fitted simultaneously.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillroll.functions.draws import DEFAULT_SEED, uniform
from tillroll.kernels.biterms import PRIOR_COUNT, expected_counts
from tillroll.sources.scratch import materialize, release_scratch_tables

N_STARTS, MAX_STEPS, MIN_GAIN = 10, 100, 1e-5
PAIRS_PER_TILE = 2**17


def fit_topics(
    pairs: DataFrame,
    vocabulary: DataFrame,
    n_topics: int,
    seed: int = DEFAULT_SEED,
    max_steps: int = MAX_STEPS,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Fit the model and return each ``word`` with its expected ``counts`` per topic.

    Uses the restart with the highest log-likelihood and orders topics by descending total count.
    ``pairs`` must be materialized and hold the count ``n`` of each (``target``, ``item``) pair in
    both directions.
    """
    grid_size = max(1, math.ceil(math.sqrt(pairs.count() / pairs_per_tile)))
    row, column = (pmod(xxhash64(name), lit(grid_size)) for name in ("target", "item"))
    tiles = pairs.withColumn("tile", row * grid_size + column)
    tile_words = tiles.select("tile", explode(array("target", "item")).alias("word"))
    tile_words = materialize(tile_words.distinct())
    shape = (N_STARTS, n_topics)

    cell_ids = sequence(lit(1), lit(math.prod(shape)))
    initial_counts = transform(
        cell_ids, lambda i: uniform(seed, "topics", "word", i) + PRIOR_COUNT
    )
    model = materialize(
        vocabulary.select(
            "word", initial_counts.alias("counts"), _zeros(N_STARTS).alias("fits")
        )
    )
    totals, logliks = _collect_model_totals(model, shape)

    # A single tile needs no shuffle between EM steps, so run them all in one task.
    steps_per_batch = max_steps if grid_size == 1 else 1
    for _ in range(0, max_steps, steps_per_batch):
        prev_model, prev_logliks = model, logliks
        model = materialize(
            _run_em_step(tiles, tile_words, prev_model, totals, steps_per_batch)
        )
        release_scratch_tables(prev_model)
        totals, logliks = _collect_model_totals(model, shape)
        if _has_converged(prev_logliks, logliks):
            break

    best_restart = int(logliks.argmax())
    topic_indices = best_restart * n_topics + np.argsort(
        -totals[best_restart], kind="stable"
    )
    counts = array(*(col("counts")[index] for index in topic_indices.tolist()))
    return model.select("word", counts.alias("counts"))


def _run_em_step(
    tiles: DataFrame,
    tile_words: DataFrame,
    model: DataFrame,
    totals: np.ndarray,
    n_steps: int,
) -> DataFrame:
    prior_total = PRIOR_COUNT * model.count() if n_steps > 1 else None

    def compute_tile_counts(pairs: pa.Table, tile_model: pa.Table) -> pa.Table:
        left, right = (
            pc.index_in(pairs[name], tile_model["word"]).to_numpy()
            for name in ("target", "item")
        )
        order = np.argsort(left)
        coo_entries = left[order], right[order], pairs["n"].to_numpy()[order]
        current_counts = (
            pc.list_flatten(tile_model["counts"]).to_numpy().reshape(-1, *totals.shape)
        )
        counts, logliks = expected_counts(current_counts, totals, *coo_entries)
        for _ in range(n_steps - 1):
            current_counts = counts + PRIOR_COUNT
            prev_logliks = logliks
            counts, logliks = expected_counts(
                current_counts, counts.sum(axis=0) + prior_total, *coo_entries
            )
            if _has_converged(prev_logliks.sum(axis=0), logliks.sum(axis=0)):
                break
        counts = counts.reshape(len(tile_model), -1)
        return pa.table(
            {"word": tile_model["word"], "counts": list(counts), "fits": list(logliks)}
        )

    model_by_tile = tile_words.join(model.drop("fits"), "word").groupBy("tile")
    partial_counts = (
        tiles.groupBy("tile")
        .cogroup(model_by_tile)
        .applyInArrow(
            compute_tile_counts, "word string, counts array<double>, fits array<double>"
        )
    )
    priors = model.select(
        "word", array_repeat(lit(PRIOR_COUNT), totals.size), _zeros(N_STARTS)
    )
    return partial_counts.union(priors).groupBy("word").agg(*_sums(totals.shape))


def _collect_model_totals(
    model: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the total count per restart and topic, and the log-likelihood per restart."""
    counts, logliks = (
        np.array(sums, float) for sums in model.agg(*_sums(shape)).first()
    )
    return counts.reshape(shape), logliks


def _has_converged(prev_logliks: np.ndarray, logliks: np.ndarray) -> bool:
    return bool((np.abs(logliks - prev_logliks) <= MIN_GAIN * np.abs(logliks)).all())


def _sums(shape: tuple[int, int]) -> list[Column]:
    array_lengths = {"counts": math.prod(shape), "fits": shape[0]}
    return [
        expr(f"array({', '.join(f'sum({name}[{k}])' for k in range(length))})").alias(
            name
        )
        for name, length in array_lengths.items()
    ]


def _zeros(n: int) -> Column:
    return array_repeat(lit(0.0), n)

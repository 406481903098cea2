"""Deterministic, hash-based random draws.

Each draw hashes the seed, a namespace and the row key. Unlike ``rand(seed)``, it is unaffected by
partitioning, row order or task retries. Draws in different namespaces are independent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
MANTISSA_BITS = 53


def random_bits(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{namespace}"), *key_cols)


def uniform(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(
        random_bits(seed, namespace, *key_cols), 64 - MANTISSA_BITS
    )
    return bits / float(2**MANTISSA_BITS)


def integer_between(draw: Column, low: int, high: int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return floor(draw * (high - low + 1)) + low


def choice(draw: Column, values: Sequence) -> Column:
    """Map a uniform draw to one of ``values`` with equal probability."""
    return get(lit(list(values)), floor(draw * len(values)).cast("int"))


def weighted_choice(draw: Column, weights: Mapping) -> Column:
    """Map a uniform draw to one of a few values, with probability proportional to ``weights``."""
    *values, last_value = weights
    total_weight = sum(weights.values())
    branches = [
        when(draw < cumulative_weight / total_weight, lit(value))
        for value, cumulative_weight in zip(values, accumulate(weights.values()))
    ]
    return coalesce(*branches, lit(last_value))

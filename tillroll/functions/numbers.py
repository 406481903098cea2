"""Null-safe sums, ratios and hashes, and rounding that ignores floating-point noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, rint, try_divide, xxhash64

NOISE_DIGITS = 11


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, ignoring nulls and returning 0 for an empty group."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_float_noise(value: Column | str) -> Column:
    """Round off the least significant digits of a mean, which depend on summation order."""
    return F.round(value, NOISE_DIGITS)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Test ``value > threshold`` with a relative tolerance, so a mean of 0.15s is not above 0.15."""
    return value - threshold > F.abs(lit(threshold)) * 10.0**-NOISE_DIGITS


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a floating-point value to ``digits`` decimal places, with ties to even."""
    return rint(value * 10**digits) / 10**digits


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since Spark's built-in hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))

"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_pushdown(column: Column | str) -> Column:
    """Wrap a ``withColumn`` expression to block predicate pushdown without changing its value.

    Spark pushes a filter below a projection by inlining the expression, so parsing would run once
    per reference. A filter cannot be pushed through a generator, even one that yields a single row.
    """
    return explode(array(column))

"""Read input tables from a data directory and validate their schemas before processing."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from tillroll.sources import files
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import Store


class InputError(Exception):
    """Raised when a job's inputs are missing or do not match their declared schemas."""


def resolve_table_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Resolve each table to ``<name>.parquet``, falling back to an earlier job's stored output.

    Raises a single ``InputError`` listing all missing tables.
    """
    paths = {
        name: _find_table_path(spark, str(data_dir).rstrip("/"), name) for name in names
    }
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise InputError(f"Missing from {data_dir}: {', '.join(missing)}")
    return list(paths.values())


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the declared columns of each table, reporting all schema mismatches in one error."""
    paths = resolve_table_paths(spark, data_dir, *names)
    store = Store(spark, data_dir)
    dfs = [
        _read_parquet(spark, path) if path.endswith(".parquet") else store.read(name)
        for name, path in zip(names, paths)
    ]
    mismatches = [
        message
        for name, df in zip(names, dfs)
        for message in _find_schema_mismatches(name, df)
    ]
    if mismatches:
        raise InputError(f"Unusable tables in {data_dir}: {'; '.join(mismatches)}")
    return [df.select(*SCHEMAS[name].names) for name, df in zip(names, dfs)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a single table."""
    return read_tables(spark, data_dir, name)[0]


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    path = f"{data_dir}/{name}.parquet"
    if files.exists(spark, path):
        return path
    return next(iter(Store(spark, data_dir).table(name).folders()), None)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    schema = _read_cached_schema(spark, path, files.get_modification_time(spark, path))
    return spark.read.schema(schema).parquet(path)


@lru_cache(maxsize=64)
def _read_cached_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Return the schema, cached until ``modified_at`` changes, as footer reads run a Spark job."""
    return spark.read.parquet(path).schema


def _find_schema_mismatches(name: str, df: DataFrame) -> list[str]:
    actual_types = {column.name: column.dataType for column in df.schema}
    mismatches = []
    for column in SCHEMAS[name]:
        actual = actual_types.get(column.name)
        is_parsed_discount = column.name == "discount_applied" and isinstance(
            actual, NumericType
        )
        if actual is None:
            mismatches.append(f"{name} has no column {column.name}")
        elif actual != column.dataType and not is_parsed_discount:
            expected = column.dataType.simpleString()
            mismatches.append(
                f"{name}.{column.name} is {actual.simpleString()}, not {expected}"
            )
    return mismatches

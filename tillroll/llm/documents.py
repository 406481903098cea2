"""Shared helpers for document operators: building row keys and joining results back to documents.

Each row has a composite key of ``doc_id`` and ``text_hash``, a hash of its text. Results therefore
join back to the correct rows even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.ranking import top_per_group
from tillroll.sources.tables import resolve_table_paths

KEY_COLUMNS = ("doc_id", "text_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(*resolve_table_paths(spark, data_dir, table_name))


def table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Fingerprint a table's current state using only file paths, sizes and modification times."""
    files = spark.read.load(
        resolve_table_paths(spark, data_dir, table_name),
        "binaryFile",
        recursiveFileLookup=True,
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]


def text_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only each document's ``KEY_COLUMNS`` and ``columns``, to avoid name collisions."""
    key_columns = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return docs.select(*key_columns, *columns)


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``keys`` on ``KEY_COLUMNS``, keeping all columns."""
    return _join_on_keys(docs, keys, "left_anti")


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in the materialized ``keys``.

    ``keys.n_rows`` holds the row count per key. Only duplicate rows are shuffled for deduplication.
    """
    has_duplicates = col("n_rows") > 1
    if keys.filter(has_duplicates).isEmpty():
        return _join_on_keys(docs, keys, "left_semi")
    duplicates = keyed(
        _join_on_keys(docs, keys.filter(has_duplicates), "left_semi"),
        struct("*").alias("row"),
    )
    deduplicated = top_per_group(duplicates, KEY_COLUMNS, KEY_COLUMNS, 1).select(
        "row.*"
    )
    return _join_on_keys(docs, keys.filter(~has_duplicates), "left_semi").union(
        deduplicated
    )


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(*KEY_COLUMNS).toDF(*KEY_COLUMNS)
    join_condition = docs.doc_id.eqNullSafe(keys.doc_id) & (
        xxhash64(docs.text) == keys.text_hash
    )
    return docs.join(keys, join_condition, how)

"""Result tables with atomic replace, append and upsert operations.

Every write goes to a new directory and becomes visible only once a manifest lists it (see
``versions``). Nothing is overwritten or deleted, so a failed run leaves the previous version
readable. Each table supports a single writer at a time.

Two optimizations keep small batches cheap as a table grows. Parts at the same level are compacted
into one, so the part count grows logarithmically with the number of batches. Large parts are also
bucketed by key, so a batch reads only the buckets that its keys map to.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from tillroll.operators.partitioning import estimate_size_bytes, fits_broadcast
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import generate_unique_path
from tillroll.sources.versions import VersionHistory, Part, Version

VERSION = "_version"
LIVE = "_live"
ARRIVED = "_arrived"
BUCKET = "_bucket"
# IDs differing only in these low bits share a bucket, so a batch of recent IDs spans few buckets.
ID_RUN_BITS = 12


@dataclass
class StoredTable:
    """A versioned table that can be fully replaced or appended to in named batches.

    ``keys`` uniquely identify a row in incremental writes. The first key is the bucketing column.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    fold_width: int = 8
    bucket_bytes: int = 2**25

    def __post_init__(self) -> None:
        self._history = VersionHistory(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._history.latest().number > 0

    def batches(self) -> list[str]:
        """Return the IDs of the last 100 committed batches, oldest first."""
        return list(self._history.latest().batches)

    def folders(self, before: str | None = None) -> list[str]:
        """Return the data directories of the current version, or the one ``before`` a batch."""
        return [self._folder(part) for part in self._history.before(before).parts]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current version of the table, or the one ``before`` a batch."""
        version = self._history.before(before)
        return self._rows(version, [self._folder(part) for part in version.parts])

    def read_around(self, df: DataFrame, before: str | None = None) -> DataFrame:
        """Read a superset of the stored rows that match ``df`` on the first key column.

        Prunes unrelated buckets, and also applies a semi join if only the keys fit in a broadcast.
        """
        version = self._history.before(before)
        keys_df = df.select(self.keys[0])
        paths = [self._folder(part) for part in version.parts if part.n_buckets == 1]
        if bucketed_parts := [part for part in version.parts if part.n_buckets > 1]:
            paths += self._touched_buckets(bucketed_parts, keys_df)
        stored_df = self._rows(version, paths)
        if fits_broadcast(keys_df) and not fits_broadcast(stored_df):
            return stored_df.join(keys_df, keys_df.columns, "left_semi")
        return stored_df

    def replace(self, df: DataFrame, batch_id: str = "all") -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self.adopt(self._write(df).folder, df.schema, batch_id)
        return self.read()

    def adopt(
        self, relative_dir: str, schema: StructType, batch_id: str = "all"
    ) -> None:
        """Commit an existing directory, relative to the table path, as the table's contents."""
        self._commit(batch_id, (Part(relative_dir),), schema)

    def append_unseen(self, batch_id: str, df: DataFrame) -> DataFrame:
        """Append the rows of ``df`` whose keys are new and return them as stored.

        ``df`` must already be deduplicated. A committed batch is not appended again.
        """
        if batch_id not in self.batches():
            if self.exists():
                new_df = df.join(self.read_around(df), list(self.keys), "left_anti")
                df = new_df.select(df.columns)
            self._append(batch_id, df)
        return self._rows_of(batch_id)

    def _append(self, batch_id: str, df: DataFrame) -> None:
        """Compact each level that has reached ``fold_width`` parts, then append a new part."""
        version = self._history.latest()
        parts, fan_in = version.parts, self.fold_width
        while len(parts) >= fan_in and parts[-fan_in].level == parts[-1].level:
            older_parts = parts[:-fan_in]
            level_df = self._load(
                version, [self._folder(part) for part in parts[-fan_in:]]
            )
            n_buckets = 2 ** math.ceil(
                math.log2(max(1, estimate_size_bytes(level_df) / self.bucket_bytes))
            )
            compacted_df = self._fold(level_df, has_older=bool(older_parts))
            parts = (
                *older_parts,
                self._write(compacted_df, parts[-1].level + 1, n_buckets),
            )
        self._commit(batch_id, (*parts, self._write(df)), df.schema)

    def _fold(self, df: DataFrame, has_older: bool) -> DataFrame:
        return df

    def _write(self, df: DataFrame, level: int = 0, n_buckets: int = 1) -> Part:
        part = Part(
            _generate_part_dir_name(self._history.latest().number + 1), level, n_buckets
        )
        bucket_cols = {BUCKET: self._bucket(df, n_buckets)} if n_buckets > 1 else {}
        if level:
            df = df.withColumns(bucket_cols).hint("rebalance", *bucket_cols)
        writer = df.write.partitionBy(*bucket_cols)
        writer.save(self._folder(part), self.file_format, **self.options)
        return part

    def _commit(
        self, batch_id: str, parts: tuple[Part, ...], schema: StructType
    ) -> None:
        self._history.commit(
            self._history.latest().followed_by(batch_id, parts, schema.jsonValue())
        )

    def _bucket(self, df: DataFrame, n_buckets: int) -> Column:
        key = col(self.keys[0])
        if isinstance(df.schema[self.keys[0]].dataType, IntegralType):
            key = shiftright(key.cast("bigint"), ID_RUN_BITS)
        return pmod(xxhash64(key), lit(n_buckets))

    def _touched_buckets(self, parts: Sequence[Part], keys_df: DataFrame) -> list[str]:
        """Return the existing bucket directories that the given keys map to.

        Bucket counts are powers of two, so IDs for the largest count give the others by modulo.
        """
        bucket_expr = self._bucket(keys_df, max(part.n_buckets for part in parts))
        paths = {
            f"{self._folder(part)}/{BUCKET}={bucket_id % part.n_buckets}"
            for (bucket_id,) in keys_df.select(bucket_expr).distinct().collect()
            for part in parts
        }
        return [path for path in paths if files.exists(self.spark, path)]

    def _rows(self, version: Version, paths: list[str]) -> DataFrame:
        return self._load(version, paths)

    def _rows_of(self, batch_id: str) -> DataFrame:
        version = self._history.after(batch_id)
        return self._rows(version, [self._folder(version.parts[-1])])

    def _load(self, version: Version, paths: list[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"No finished table at {self.path}")
        reader = self.spark.read.options(recursiveFileLookup=True, **self.options)
        return reader.load(paths, self.file_format, StructType.fromJson(version.schema))

    def _folder(self, part: Part) -> str:
        parent, _, name = self.path.rpartition("/")
        return posixpath.join(parent, posixpath.normpath(f"{name}/{part.folder}"))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where each batch writes only changed rows.

    Reads return the latest row for each key.
    """

    def upsert(
        self, batch_id: str, df: DataFrame, keep: Column | None = None
    ) -> DataFrame:
        """Insert or replace one row per key, and return those rows as stored.

        A row for which ``keep`` is false deletes its key. Each batch is applied only once.
        """
        version = self._history.latest()
        if batch_id not in version.batches:
            is_live = lit(True) if keep is None else keep
            self._append(
                batch_id, df.withColumns({VERSION: lit(version.number), LIVE: is_live})
            )
        return self._rows_of(batch_id)

    def merge(self, batch_id: str, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each non-null key's rows in ``df`` with its stored row and upsert the result."""
        combined_df = df.withColumn(ARRIVED, lit(True))
        if self.exists():
            combined_df = combined_df.unionByName(
                self.read_around(df), allowMissingColumns=True
            )
        merged_df = combined_df.groupBy(*self.keys).agg(
            *aggregates, bool_or(ARRIVED).alias(ARRIVED)
        )
        return self.upsert(batch_id, merged_df.filter(ARRIVED).drop(ARRIVED))

    def _fold(self, df: DataFrame, has_older: bool) -> DataFrame:
        """Keep the latest row per key, retaining tombstones while older parts may hold the key."""
        return self._newest(df) if has_older else self._newest(df).filter(LIVE)

    def _rows(self, version: Version, paths: list[str]) -> DataFrame:
        df = self._load(version, paths)
        return (
            (self._newest(df) if len(paths) > 1 else df)
            .filter(LIVE)
            .drop(VERSION, LIVE)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(desc(VERSION))
        ranked_df = df.withColumn("_age", row_number().over(version_window))
        return ranked_df.filter(col("_age") == 1).drop("_age")


class Store:
    """An output directory of named tables. ``root`` defaults to a unique path in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else generate_unique_path(spark)

    def table(self, name: str, *keys: str, **settings) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}", keys=keys, **settings)

    def keyed_table(self, name: str, *keys: str, **settings) -> KeyedTable:
        """Return a handle to the named table, with ``keys`` as its unique key."""
        return KeyedTable(self.spark, f"{self.root}/{name}", keys=keys, **settings)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named table with ``df`` and read it back."""
        return self.table(name).replace(df)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        writes = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def publish_split(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Publish the tables described by ``columns_by_table`` in a single pass over ``df``.

        ``destination`` evaluates to the name of each row's target table.
        """
        write_dir = f"{next(iter(columns_by_table))}/{_generate_part_dir_name(0)}"
        writer = df.withColumn("_table", destination).write.partitionBy("_table")
        writer.parquet(f"{self.root}/{write_dir}")
        for name, cols in columns_by_table.items():
            part_dir = f"{write_dir}/_table={name}"
            schema = StructType([df.schema[c] for c in cols])
            files.ensure_directory(self.spark, f"{self.root}/{part_dir}")
            self.table(name).adopt(f"../{part_dir}", schema)
        return [self.read(name) for name in columns_by_table]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a published or appended table."""
        return self.table(name).read()


def _generate_part_dir_name(version_number: int) -> str:
    """Return a unique directory name to avoid collisions with interrupted writes."""
    return f"{version_number:08d}-{uuid.uuid4().hex[:12]}"

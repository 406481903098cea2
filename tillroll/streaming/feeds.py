"""Helpers for reading input tables as file streams and processing their micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.operators.cleaning import clean_transactions, content_checksum
from tillroll.sources import files
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.sources.store import KeyedTable, Store
from tillroll.sources.tables import InputError, resolve_table_paths, read_table

REPLAY_BATCHES = 3
FILES_PER_BATCH = 2000
MAX_PART_ROWS = 50_000


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store: Store,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table, with its declared schema, in batches of up to ``files_per_batch`` files.

    A directory is streamed directly, picking up new files as they arrive. A single file is split
    once into a staging table in the store and replayed from there. If its contents change, later
    runs raise ``InputError``, because the stream cannot retract rows it has already processed.
    """
    df = read_table(spark, data_dir, name)
    (path,) = resolve_table_paths(spark, data_dir, name)
    default_max_files = FILES_PER_BATCH
    if not files.is_directory(spark, path):
        n_rows, checksum = df.agg(
            count("*"), content_checksum(df).cast("string")
        ).first()
        rows_per_file = min(math.ceil(n_rows / REPLAY_BATCHES), MAX_PART_ROWS)
        staging_table = store.table(
            f"feed_{name}", options={"maxRecordsPerFile": str(rows_per_file)}
        )
        if staging_table.batches() not in ([], [checksum]):
            raise InputError(
                f"{path} has changed since the stream in {store.root} read it. Use a new output "
                "folder, and deliver the table as a folder to which files are added."
            )
        df = (
            staging_table.read()
            if staging_table.exists()
            else staging_table.replace(df, checksum)
        )
        (path,) = staging_table.folders()
        default_max_files = min(
            math.ceil(len(df.inputFiles()) / REPLAY_BATCHES), default_max_files
        )
    reader = spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch or default_max_files
    )
    return reader.load(path, "parquet", df.schema)


def read_order_stream(
    store: Store, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream of cleaned order lines."""
    lines_df = read_table_stream(
        store.spark, data_dir, TRANSACTIONS, store, files_per_batch
    )
    return clean_transactions(lines_df)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> None:
    """Run a stream, calling ``process_batch`` with each micro-batch's new or updated rows and ID.

    Returns once all available data is processed, unless ``trigger_interval`` (e.g. ``'1 minute'``)
    is set. Progress is checkpointed in the store. On restart, an unfinished batch is replayed with
    the same ID. Stored table writes are idempotent per ID, which gives exactly-once results.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/progress_{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, str(batch_id)))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_into(table: KeyedTable) -> Callable[[DataFrame, str], None]:
    """Return a ``run_stream`` callback that upserts the updated rows of a streaming aggregation."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in table.batches():
            # Evaluate the replayed batch anyway: Spark commits a batch's state only while
            # computing it, and fails if that is skipped.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    return upsert_batch

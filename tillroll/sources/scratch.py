"""Intermediate results kept in shared storage so that they survive executor loss.

Only paths allocated by this module are ever deleted: by ``release_scratch_tables``, on exit from a
``scratch_scope``, or at the latest when the application exits.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scope_paths: ContextVar[list[str]] = ContextVar("scope_paths")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_writers: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else by ``setCheckpointDir``.

    Only a single-machine session may name neither; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_path(spark: SparkSession) -> str:
    """Return a unique path under this application's directory in shared storage."""
    return f"{_get_application_dir(spark)}/{uuid.uuid4().hex}"


def allocate_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, which are cleaned up like a scratch table."""
    scratch_dir = f"{_get_application_dir(spark)}/scratch"
    files.create_temp_directory(spark, scratch_dir)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    _scope_paths.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet scratch table and read it back to avoid recomputation.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = allocate_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    scratch_df = spark.read.schema(rows.schema).parquet(path)
    with _lock:
        _table_paths[scratch_df] = path
    return scratch_df


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_paths.get(df):
            files.delete(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit. Jobs in other threads are unaffected.

    In a session that runs multiple jobs, wrap each job and its output write in one scope.
    """
    allocated_paths: list[str] = []
    token = _scope_paths.set(allocated_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in allocated_paths:
            files.delete(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, for steps that run in every micro-batch.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes the checkpoint once it
    is unreferenced, so long-running streams do not accumulate files.
    """
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tillroll-{spark.sparkContext.applicationId}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends instead of waiting for garbage collection.

    The setting is session-wide, so the last concurrent writer to finish restores it.
    """
    with _lock:
        if not _active_writers[spark]:
            _original_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _original_cleanup_settings.pop(spark)
                )

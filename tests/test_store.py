"""Tests for table storage, input validation and the checkpoint directory."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from tests import shops
from tests.comparing import assert_rows_equal
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.schemas import CUSTOMERS, PRODUCTS, REVIEWS
from tillroll.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    release_scratch_tables,
    scratch_scope,
    get_checkpoint_dir,
)
from tillroll.sources.store import KeyedTable, Store
from tillroll.sources.tables import InputError, read_tables


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.publish(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])
    assert_rows_equal(store.publish("numbers", spark.range(1)), [(0,)])


def test_appended_batches_are_compacted(spark, tmp_path):
    table = Store(spark, tmp_path).table("log", "id", fold_width=3)
    for batch_id in range(20):
        table.append_unseen(str(batch_id), spark.range(batch_id + 1, numPartitions=1))
        assert len(table.folders()) <= 7
    assert_rows_equal(table.read(), zip(range(20)))


def test_small_merge_into_large_table_with_many_versions_reads_few_files(
    spark, tmp_path, monkeypatch
):
    def open_table() -> KeyedTable:
        return Store(spark, tmp_path).keyed_table(
            "totals", "id", fold_width=2, bucket_bytes=2**16
        )

    def make_batch(start: int, end: int):
        return spark.range(start, end, numPartitions=1).withColumn(
            "n", lit(1).cast("bigint")
        )

    for index, start in enumerate((0, 300_000, 600_000)):
        open_table().upsert(
            str(index), make_batch(start, min(start + 300_000, 600_001))
        )
    versions_dir = tmp_path / "totals" / "_versions"
    for index in range(4, 5001):
        (versions_dir / f"{index:08d}.json").write_text(
            (versions_dir / "00000003.json").read_text()
        )

    resolve_spy = Mock(wraps=files._resolve)
    monkeypatch.setattr(files, "_resolve", resolve_spy)
    monkeypatch.setattr(files, "names_in", None)
    table = open_table()
    batch_df = make_batch(599_999, 600_002).union(make_batch(7, 8))
    changed_df = table.merge("new", batch_df, F.sum("n").alias("n"))
    assert_rows_equal(changed_df, [(7, 2), (599_999, 2), (600_000, 2), (600_001, 1)])
    assert resolve_spy.call_count < 50
    assert (
        len(table.read_around(batch_df).inputFiles())
        <= 4
        < 30
        < len(table.read().inputFiles())
    )
    assert table.read().count() == 600_002


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    files.publish_text(spark, str(tmp_path / "manifest"), "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path / "manifest"), "second")
    assert files.read_text(spark, str(tmp_path / "manifest")) == "first"


def test_input_error_lists_all_missing_tables(spark, tmp_path):
    shops.write_rows(tmp_path / f"{PRODUCTS}.parquet", PRODUCTS, [])
    with pytest.raises(InputError, match=f"{CUSTOMERS}, {REVIEWS}$"):
        read_tables(spark, str(tmp_path), CUSTOMERS, PRODUCTS, REVIEWS)


def test_input_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    table = pa.table({"product_id": ["1"], "category": ["Hat"], "style_tag": ["Odd"]})
    pq.write_table(table, tmp_path / f"{PRODUCTS}.parquet")
    with pytest.raises(
        InputError, match="product_id is string, not bigint.*no column base_price"
    ):
        read_tables(spark, str(tmp_path), PRODUCTS)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    def table_exists(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        first_df = materialize(spark.range(3))
        second_df = materialize(spark.range(3))
        stored_df = Store(spark, tmp_path).publish("result", second_df)
        release_scratch_tables(first_df, stored_df)
        assert [table_exists(df) for df in (first_df, second_df, stored_df)] == [
            False,
            True,
            True,
        ]
    assert [table_exists(df) for df in (unscoped_df, second_df, stored_df)] == [
        True,
        False,
        True,
    ]
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_scratch_scope_applies_only_to_its_own_worker_threads(spark):
    create_table = partial(materialize, spark.range(3))
    with ThreadPoolExecutor(1) as other_pool:
        other_pool.submit(int).result()
        with scratch_scope(spark):
            dfs = [
                *run_concurrently(spark, create_table),
                other_pool.submit(create_table).result(),
            ]
    assert [files.exists(spark, df.inputFiles()[0]) for df in dfs] == [False, True]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

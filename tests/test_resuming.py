"""Test that interrupted jobs produce the same tables after a restart."""

from __future__ import annotations

import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import shops
from tests.comparing import assert_rows_equal
from tillroll.plans import full_run
from tillroll.sources import files
from tillroll.sources.schemas import REVIEWS, TRANSACTIONS
from tillroll.sources.store import Store
from tillroll.sources.tables import InputError
from tillroll.streaming import orders, reviews


@contextmanager
def crash_at(table: str, version: int, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after a table version is committed.

    In both cases, the data files have already been written.
    """
    publish_text = files.publish_text

    def publish_with_failure(spark, path: str, text: str) -> None:
        should_fail = f"/{table}/_versions/{version:08d}" in path
        if after_commit or not should_fail:
            publish_text(spark, path, text)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "publish_text", publish_with_failure)
        yield


def append_stream_files(folder: Path, part_number: int, **tables: list[tuple]) -> None:
    """Add a Parquet part file to each table's streaming source directory."""
    for name, rows in tables.items():
        shops.write_rows(
            folder / f"{name}.parquet" / f"part-{part_number}.parquet", name, rows
        )


def test_stream_rejects_modified_single_file_source(spark, tmp_path):
    def run_stream(*ids: int):
        data_dir = shops.write_shop(
            tmp_path / "data", shop_transactions=list(map(shops.line, ids))
        )
        return orders.stream_daily_revenue(spark, data_dir, tmp_path / "output")

    for same_ids in ((1, 2), (2, 1)):
        assert_rows_equal(run_stream(*same_ids).select("n_orders"), [(2,)])
    for changed_ids in ((1, 2, 3, 4, 5), (1, 3)):
        with pytest.raises(InputError, match="shop_transactions.parquet has changed"):
            run_stream(*changed_ids)


def test_stream_started_with_one_file_processes_burst_in_few_batches(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    table = Store(spark, output_dir).keyed_table("daily_revenue", "sale_date")
    append_stream_files(data_dir, 0, **{TRANSACTIONS: [shops.line(1)]})
    for part_number in range(1, 51):
        append_stream_files(
            tmp_path / "burst",
            part_number,
            **{TRANSACTIONS: [shops.line(1 + part_number)]},
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_daily_revenue, spark, str(data_dir), output_dir, "1 second"
        )

        def wait_for_batch(batch_id: str) -> None:
            deadline = time.monotonic() + 120
            while batch_id not in table.batches():
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.2)

        try:
            wait_for_batch("0")
            # Move each file into place atomically, as the streaming file source requires.
            for part_file in list(tmp_path.glob("burst/*/*")):
                part_file.rename(data_dir / part_file.parent.name / part_file.name)
            wait_for_batch("1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(future.result().select("n_orders", "total_revenue"), [(51, 510)])
    assert len(table.batches()) <= 3


def test_complaint_alert_clears_when_complaint_rate_drops(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    # These reviews are synthetic.
    review_rows = [
        (review_id, 1, 1, 1, "bad" if review_id < 4 else "good")
        for review_id in range(12)
    ]
    append_stream_files(data_dir, 0, **shops.SAMPLE_SHOP | {REVIEWS: review_rows})
    alerts_df = reviews.stream_complaint_alerts(spark, str(data_dir), output_dir)
    assert_rows_equal(alerts_df.drop("satisfaction_pct"), [(1, "Jacket", 12, 4)])
    append_stream_files(
        data_dir, 1, **{REVIEWS: [review_rows[0], (12, 1, 1, 5, "good")]}
    )
    assert reviews.stream_complaint_alerts(spark, str(data_dir), output_dir).isEmpty()


def test_full_run_skips_completed_steps_on_restart(spark, corner_shop, tmp_path):
    with crash_at("review_analysis_report", 1):
        full_run.full_analytics_run(spark, corner_shop, tmp_path)
    assert_rows_equal(
        full_run.full_analytics_run(spark, corner_shop, tmp_path),
        [
            ("shop_customers", "input", 4),
            ("shop_products", "input", 4),
            ("shop_transactions", "input", 8),
            ("shop_reviews", "input", 4),
            ("sentiment_lexicon", "input", 4),
            ("sales_overview_report", "output", 1),
            ("bought_together_recommendations", "output", 6),
            ("customer_segments", "output", 3),
            ("review_analysis_report", "output", 9),
            ("revenue_forecast", "output", 6),
        ],
    )
    assert all(
        len(Store(spark, tmp_path).table(name).batches()) == 1
        for name in full_run.ANALYSES
    )

"""Test that jobs scan order lines once, aggregate before shuffle joins and limit broadcasts."""

from __future__ import annotations

import logging
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import shops
from tests.comparing import assert_rows_equal, collect_rows
from tillroll.operators.joins import star_join
from tillroll.operators.partitioning import estimate_size_bytes, fits_broadcast
from tillroll.plans import customers, forecasts, generation, recommendations, sales
from tillroll.plans.inputs import read_enriched_sales
from tillroll.sources.schemas import CUSTOMERS
from tillroll.sources.tables import read_table


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the columns and physical plan of every DataFrame written during the test."""
    plans = []
    for name in ("parquet", "save"):

        def capture_and_write(
            writer, *args, original=getattr(DataFrameWriter, name), **options
        ):
            plans.append(f"Write {writer._df.columns}\n{get_executed_plan(writer._df)}")
            original(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, name, capture_and_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return plans


@pytest.mark.parametrize(
    "job",
    [
        customers.rfm_features,
        recommendations.bought_together_recommendations,
        sales.sales_overview_report,
    ],
)
def test_order_lines_are_scanned_once(spark, corner_shop, written_plans, job):
    written_plans.append(get_executed_plan(job(spark, corner_shop)))
    assert "".join(written_plans).count("shop_transactions.parquet") == 1


def test_logs_count_of_order_lines_with_known_product(
    spark, corner_shop, empty_shop, caplog
):
    caplog.set_level(logging.INFO, "tillroll")
    for data_dir in (corner_shop, empty_shop):
        recommendations.bought_together_recommendations(spark, data_dir)
    assert caplog.messages == [f"{n} order lines have a known product" for n in (8, 0)]


@pytest.mark.parametrize(
    "job", [sales.sales_overview_report, sales.revenue_by_category]
)
def test_order_lines_are_aggregated_before_customer_shuffle_join(
    spark, corner_shop, no_broadcast, written_plans, job
):
    written_plans.append(get_executed_plan(job(spark, corner_shop)))
    pattern = r"Join \[customer_id.*HashAggregate\(keys=\[customer_id.*shop_transactions.parquet"
    assert re.search(pattern, written_plans[0], re.DOTALL)


@pytest.fixture
def outgrown(spark, medium_shop) -> SparkSession:
    """Return a session whose broadcast threshold is just below the customer table's size.

    A two-column projection of the table is still small enough to broadcast.
    """
    session = spark.newSession()
    threshold = estimate_size_bytes(read_table(spark, medium_shop, CUSTOMERS)) - 1
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


def get_customer_join_strategies(plan: str) -> set[str]:
    return set(re.findall(r"(\w+Join) \[customer_id", plan))


def test_assign_discount_uses_shuffled_hash_join_for_large_dimension(
    spark, outgrown, medium_shop
):
    discounts_df = generation.assign_discount(outgrown, medium_shop)
    assert get_customer_join_strategies(get_executed_plan(discounts_df)) == {
        "ShuffledHashJoin"
    }
    assert "HashAggregate" not in get_executed_plan(discounts_df)
    assert_rows_equal(
        discounts_df, collect_rows(generation.assign_discount(spark, medium_shop))
    )


def test_star_join_broadcasts_small_fact_table(outgrown, medium_shop):
    customers_df = read_table(outgrown, medium_shop, CUSTOMERS)
    plan = get_executed_plan(
        star_join(outgrown.range(5).toDF("customer_id"), {"customer_id": customers_df})
    )
    assert (
        get_customer_join_strategies(plan) == {"BroadcastHashJoin"}
        and "BuildLeft" in plan
    )


def test_thinning_uses_shuffled_hash_join_for_large_dimension(
    spark, outgrown, medium_shop
):
    thinned_df = generation.seasonal_thinning(outgrown, medium_shop)
    assert get_customer_join_strategies(get_executed_plan(thinned_df)) == {
        "ShuffledHashJoin"
    }
    assert_rows_equal(
        thinned_df, collect_rows(generation.seasonal_thinning(spark, medium_shop))
    )


def test_city_forecasts_use_shuffled_hash_join_for_large_dimension(
    outgrown, medium_shop
):
    forecast_df = forecasts.city_category_forecasts(outgrown, medium_shop)
    assert get_customer_join_strategies(get_executed_plan(forecast_df)) == {
        "ShuffledHashJoin"
    }


def test_model_fit_uses_shuffled_hash_join_for_large_dimension(
    outgrown, medium_shop, written_plans
):
    forecasts.series_model_fit(outgrown, medium_shop)
    assert get_customer_join_strategies("".join(written_plans)) == {"ShuffledHashJoin"}


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory) -> str:
    """Write the sample shop with 2.5 million extra synthetic customers.

    The extra customers differ only by id and have no orders.
    """
    data_dir = shops.write_shop(tmp_path_factory.mktemp("crowded"), **shops.SAMPLE_SHOP)
    path = f"{data_dir}/{CUSTOMERS}.parquet"
    extra_ids = 10**6 + np.arange(2_500_000)
    original = pq.read_table(path)
    expanded = original.take(
        np.append(np.arange(len(original)), np.zeros_like(extra_ids))
    )
    expanded = expanded.set_column(
        0, "customer_id", [np.append(original["customer_id"], extra_ids)]
    )
    pq.write_table(expanded, path, compression="zstd")
    return data_dir


def test_thinning_does_not_broadcast_highly_compressed_customer_table(
    spark, crowded_shop, corner_shop
):
    assert fits_broadcast(read_table(spark, crowded_shop, CUSTOMERS))
    thinned_df = generation.seasonal_thinning(spark, crowded_shop)
    assert get_customer_join_strategies(get_executed_plan(thinned_df)) == {
        "ShuffledHashJoin"
    }
    assert_rows_equal(
        thinned_df, collect_rows(generation.seasonal_thinning(spark, corner_shop))
    )


def test_city_forecasts_broadcast_small_fact_table_instead_of_customers(
    spark, crowded_shop, corner_shop
):
    plan = get_executed_plan(forecasts.city_category_forecasts(spark, crowded_shop))
    assert re.findall(r"BroadcastHashJoin \[customer_id.*(Build\w+)", plan) == [
        "BuildLeft"
    ]
    assert_rows_equal(
        read_enriched_sales(spark, crowded_shop),
        collect_rows(read_enriched_sales(spark, corner_shop)),
    )


def test_model_fit_scales_partition_count_with_customer_count(
    spark, crowded_shop, corner_shop, written_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    models = forecasts.series_model_fit(session, crowded_shop)
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\w+, (\d+)\)", "".join(written_plans)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 3
    assert_rows_equal(
        models, collect_rows(forecasts.series_model_fit(spark, corner_shop))
    )

"""SparkSession and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillroll.session import build_session


def get_data_dir(scale: str) -> str:
    """Return the directory of the realistic test dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, where the optimizing JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate query plans for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Realistic dataset with about 4,000 order lines."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    """Realistic dataset with about 40,000 order lines, enough to evaluate a model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Realistic dataset with about 400,000 order lines from over 30,000 buyers."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sample dataset with eight order lines, small enough to compute results by hand."""
    return shops.write_shop(tmp_path_factory.mktemp("corner"), **shops.SAMPLE_SHOP)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset in which every table is empty."""
    return shops.write_shop(tmp_path_factory.mktemp("empty"))

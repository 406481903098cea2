"""Tests that every job with a reference SQL query matches that query's result exactly."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_matches_sql
from tillroll.cli import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(job_name: str) -> str | None:
    """Return the constant named after the job in its sibling ``*_sql`` module, if there is one."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def compare_all(spark: SparkSession, data_dir: str) -> dict[str, Future]:
    """Check each job against its SQL, concurrently because a single job leaves most cores idle."""

    def check_job(job_name: str) -> None:
        result_df = JOBS[job_name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_reference_sql(job_name))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            job_name: pool.submit(check_job, job_name) for job_name in JOBS_WITH_SQL
        }


@pytest.fixture(scope="module")
def realistic_outcomes(spark, small_shop) -> dict[str, Future]:
    return compare_all(spark, small_shop)


@pytest.fixture(scope="module")
def salted_keys() -> set[str]:
    return set()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_realistic_data(realistic_outcomes, name):
    realistic_outcomes[name].result()

"""Command-line interface to list jobs, or run a job and store its result."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    customers,
    estimates,
    forecasts,
    full_run,
    generation,
    loading,
    predictions,
    recommendations,
    reviews,
    sales,
)
from tillroll.session import build_session
from tillroll.sources.csv_imports import DISCOUNT_STYLES
from tillroll.sources.store import Store
from tillroll.sources.tables import InputError
from tillroll.streaming import orders as order_streams
from tillroll.streaming import reviews as review_streams

JOB_MODULES = (
    full_run,
    loading,
    sales,
    recommendations,
    customers,
    reviews,
    forecasts,
    predictions,
    estimates,
    generation,
    order_streams,
    review_streams,
)

# Job parameters exposed as CLI options. Each applies only to the jobs that accept it.
JOB_OPTIONS = {
    "refresh": {
        "action": "store_true",
        "help": "redo analyses that have already finished",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an unreadable date or discount",
    },
    "targets": {"nargs": "+", "help": "the labels to find companions for"},
    "categories": {"nargs": "+", "help": "the categories whose reviews to use"},
    "top_n": {"type": int, "help": "how many companions to give"},
    "fraction": {"type": float, "help": "the share of rows to sample"},
    "seed": {"type": int, "help": "the seed of random draws"},
    "required": {
        "nargs": "+",
        "help": "the CSV files to load, such as transactions.csv",
    },
    "discounts": {
        "choices": DISCOUNT_STYLES,
        "help": "how a CSV export writes its discounts",
    },
    "single_line": {"action": "store_true", "help": "no CSV field holds a line break"},
    "files_per_batch": {
        "type": int,
        "help": "the most files that a stream takes in at once",
    },
    "every": {
        "help": "keep a stream running, with a batch this often, such as '1 minute'"
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    options: Mapping[str, dict] = JOB_OPTIONS,
) -> int:
    """Run a CLI command and return its exit code: 1 if an input is missing or invalid."""
    jobs = discover_jobs(modules)
    parser = _build_parser(list(jobs), options)
    args = parser.parse_args(argv)
    if args.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        sys.stdout.write(
            "".join(f"{name:32} {summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job_options = {
        name: value for name in options if (value := getattr(args, name)) is not None
    }
    try:
        result_df = _run_job(jobs[args.job], parser, args, job_options)
    except InputError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    result_df.show(truncate=60)
    return 0


def _run_job(
    job: Callable,
    parser: argparse.ArgumentParser,
    args: argparse.Namespace,
    options: Mapping,
) -> DataFrame:
    """Run a job and publish its result under the job name, unless it writes its own tables."""
    job_params = inspect.signature(job).parameters
    for name in options.keys() - job_params.keys():
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    spark = _get_or_create_session()
    if "output_dir" in job_params:
        return job(spark, args.input, output_dir=args.output, **options)
    return Store(spark, args.output).publish(
        args.job, job(spark, args.input, **options)
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser(
    job_names: Sequence[str], options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and what they do")

    run_parser = subparsers.add_parser("run", help="run a job and store its result")
    run_parser.add_argument(
        "job",
        nargs="?",
        default=job_names[0],
        choices=job_names,
        metavar="job",
        help="one of those listed by 'jobs' (default: %(default)s)",
    )
    run_parser.add_argument("--input", required=True, help="the data folder")
    run_parser.add_argument(
        "--output", required=True, help="the folder for stored tables"
    )
    for name, settings in options.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", default=None, **settings)
    return parser

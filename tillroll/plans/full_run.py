"""Resumable pipeline that runs all five analyses."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.operators.quality import table_row_counts
from tillroll.plans.customers import customer_segments
from tillroll.plans.forecasts import revenue_forecast
from tillroll.plans.recommendations import bought_together_recommendations
from tillroll.plans.reviews import review_analysis_report
from tillroll.plans.sales import sales_overview_report
from tillroll.session import run_concurrently
from tillroll.sources.schemas import LEXICON, SHOP_TABLES
from tillroll.sources.store import Store
from tillroll.sources.tables import read_tables

log = logging.getLogger(__name__)

INPUTS = (*SHOP_TABLES, LEXICON)

# Each analysis publishes the table named after it last, so that table is its completion marker.
ANALYSES = {
    "sales_overview_report": sales_overview_report,
    "bought_together_recommendations": bought_together_recommendations,
    "customer_segments": customer_segments,
    "review_analysis_report": review_analysis_report,
    "revenue_forecast": revenue_forecast,
}


def full_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run the analyses with no existing output, and return input and output row counts.

    All inputs are validated up front. The analyses run concurrently, and a failure in one does
    not stop the others. With ``refresh``, existing outputs are recomputed and overwritten.
    """
    inputs = dict(zip(INPUTS, read_tables(spark, data_dir, *INPUTS)))
    store = Store(spark, output_dir)

    def load_or_run_analysis(name: str) -> DataFrame:
        if store.table(name).exists() and not refresh:
            log.info("Keeping the finished %s", name)
            return store.read(name)
        log.info("Running %s", name)
        return ANALYSES[name](spark, data_dir, store.root)

    results = run_concurrently(
        spark, *[partial(load_or_run_analysis, name) for name in ANALYSES]
    )
    outputs = dict(zip(ANALYSES, results))
    table_role = when(col("table_name").isin(*INPUTS), "input").otherwise("output")
    return table_row_counts(inputs | outputs).select(
        "table_name", table_role.alias("side"), "n_rows"
    )

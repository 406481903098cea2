"""Shopping trips: runs of one customer's order lines with only short pauses between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    floor,
    lag,
    lit,
    make_dt_interval,
    min_by,
    pmod,
    unix_date,
)

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.functions.money import money_sum
from tillroll.functions.parsing import parse_seconds
from tillroll.sources.scratch import materialize

SESSION_GAP_MINUTES = 30
SECONDS_PER_DAY = 24 * 60 * 60


def shopping_sessions(
    transactions: DataFrame, pause_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """A row per customer and session, from the lines that have a customer, a day and a time.

    Time is cut into slots as long as the pause, so a slot never spans two sessions. Lines are
    summed by slot first, and only slots are put in order: a customer has at most 48 a day, however
    much they buy. Moments are plain seconds, so the session's time zone plays no part.
    """
    pause = pause_minutes * 60
    midnight = unix_date("sale_date").cast("bigint") * SECONDS_PER_DAY
    second = midnight + parse_seconds(col("txn_time"))
    lines = (
        transactions.withColumn("second", prevent_pushdown(second))
        .dropna(subset=["customer_id", "second"])
        .withColumn("slot", floor(col("second") / (pause + 1)))
    )
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    slots = (
        lines.groupBy("customer_id", "slot")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("n_orders"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("gap", col("first") - lag("last").over(in_order))
        .withColumn("session_no", count_if(col("gap") > pause).over(in_order) + 1)
    )
    slots = materialize(slots)
    session = ["customer_id", "session_no"]
    products = (
        lines.select("customer_id", "slot", "product_id")
        .distinct()
        .join(slots, ["customer_id", "slot"])
        .groupBy(session)
        .agg(count_distinct("product_id").alias("n_products"))
    )
    totals = slots.groupBy(session).agg(
        _seconds_to_timestamp(F.min("first")).alias("started_at"),
        _seconds_to_timestamp(F.max("last")).alias("ended_at"),
        F.sum("n_orders").alias("n_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        min_by("gap", "slot").alias("gap_seconds"),
    )
    return totals.join(products, session).select(
        *session,
        "started_at",
        "ended_at",
        "n_orders",
        "n_products",
        "total_revenue",
        "gap_seconds",
    )


def _seconds_to_timestamp(second: Column) -> Column:
    day = date_from_unix_date(floor(second / SECONDS_PER_DAY).cast("int"))
    return day.cast("timestamp_ntz") + make_dt_interval(
        secs=pmod(second, lit(SECONDS_PER_DAY))
    )

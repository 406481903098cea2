"""Data quality checks: validation rules, referential integrity, profiling and price mismatches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tillroll.functions.evaluation import prevent_pushdown
from tillroll.functions.money import MONEY_TYPE, discounted_price
from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.parsing import extract_percent_number
from tillroll.operators.cleaning import join_products


class TableChecks(NamedTuple):
    """A table with its primary key, named row-level validation rules and foreign keys."""

    rows: DataFrame
    key: str
    rules: Mapping[str, Column]
    references: Sequence[str] = ()


def run_quality_checks(tables: Mapping[str, TableChecks]) -> DataFrame:
    """Return ``n_rows`` and ``n_failed`` for each ``table_name`` and ``check_name``.

    A rule fails when it is false or null, and a foreign key when it is null or unmatched. Tables
    with foreign keys also count duplicates: rows beyond the first for each primary key. Each table
    is scanned once, emitting a record per key value and rule violation, and a single aggregation
    counts those records per table.
    """
    subject = col("subject")
    table_by_key = {checks.key: name for name, checks in tables.items()}

    def explode_check_records(checks: TableChecks) -> DataFrame:
        def build_record(name: str, value: Column) -> Column:
            return struct(lit(name).alias("subject"), value.cast("bigint").alias("id"))

        key_records = [
            build_record(name, col(name)) for name in (checks.key, *checks.references)
        ]
        violations = [
            when(~rule.eqNullSafe(True), build_record(name, lit(0)))
            for name, rule in checks.rules.items()
        ]
        return checks.rows.select(inline(array(*key_records, *violations))).filter(
            subject.isNotNull()
        )

    def build_check_aggs(name: str, checks: TableChecks) -> Iterator[Column]:
        count = col(name)
        failures = {rule: when(subject == rule, count) for rule in checks.rules}
        for foreign_key in checks.references:
            is_unmatched = (subject == foreign_key) & (
                isnull("id") | (col(table_by_key[foreign_key]) == 0)
            )
            failures[f"unknown_{foreign_key.removesuffix('_id')}"] = when(
                is_unmatched, count
            )
        if checks.references:
            failures["repeated_id"] = when(
                (subject == checks.key) & (count > 0), count - 1
            )
        for check_name, n_failed in failures.items():
            yield struct(
                lit(name).alias("table_name"),
                lit(check_name).alias("check_name"),
                sum_or_zero(when(subject == checks.key, count)).alias("n_rows"),
                sum_or_zero(n_failed).alias("n_failed"),
            )

    check_aggs = [
        expr
        for name, checks in tables.items()
        for expr in build_check_aggs(name, checks)
    ]
    return (
        union_table_reports(
            {name: explode_check_records(checks) for name, checks in tables.items()}
        )
        .groupBy("subject", "id")
        .agg(*(count_if(col("table_name") == name).alias(name) for name in tables))
        .agg(array(*check_aggs).alias("report"))
        .select(inline("report"))
    )


def union_table_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table reports, adding a leading ``table_name`` column."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_table_reports(
        {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, non-null and exact distinct counts per column, plus total length for strings."""
    column_idx = col("column_no")
    value = col("value")
    count = col("count")
    string_values = array(*[col(name).cast("string") for name in df.columns])
    exploded_df = df.select(posexplode(string_values).alias("column_no", "value"))
    # Add a zero-count row per column so that every column is reported even for an empty table.
    zero_counts_df = df.sparkSession.range(0, len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(None).cast("string"), lit(0)
    )
    is_string = lit([isinstance(field.dataType, StringType) for field in df.schema])
    n_chars = when(get(is_string, column_idx), sum_or_zero(length(value) * count))
    return (
        exploded_df.groupBy(column_idx, value)
        .count()
        .union(zero_counts_df)
        .groupBy(column_idx)
        .agg(
            get(lit(df.columns), column_idx).alias("column_name"),
            F.sum(count).alias("n_rows"),
            sum_or_zero(when(value.isNotNull(), count)).alias("n_filled"),
            F.count(value).alias("n_distinct"),
            n_chars.alias("n_chars"),
        )
        .drop("column_no")
    )


def find_price_mismatches(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return order lines whose unit price differs from the list price less the stated discount."""
    discount = col("discount_applied")
    is_numeric = isinstance(
        transactions.schema["discount_applied"].dataType, NumericType
    )
    discount_pct = (
        discount.cast("decimal(34,20)") * 100
        if is_numeric
        else extract_percent_number(discount)
    )
    expected_price = discounted_price(col("base_price"), col("percent"))
    return (
        join_products(transactions, products, "base_price")
        .withColumn("percent", prevent_pushdown(discount_pct))
        .withColumn("expected_price", prevent_pushdown(expected_price))
        .withColumn(
            "price_gap",
            (col("total_amount_paid") - col("expected_price")).cast(MONEY_TYPE),
        )
        .filter(col("price_gap") != 0)
        .withColumn(
            "revenue_gap", (col("quantity") * col("price_gap")).cast(MONEY_TYPE)
        )
        .drop("percent")
    )

"""Decimal arithmetic for monetary amounts, so that totals do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, concat, floor, lit, raise_error, when

MONEY_TYPE = "decimal(38,2)"
PRICE_TYPE = "decimal(18,2)"


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Multiply the quantity by the unit price, which already includes any discount."""
    return (quantity * unit_price).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum an amount, ignoring nulls and returning 0 for an empty group."""
    return money_or_zero(F.sum(amount))


def discounted_price(price: Column, percent: Column) -> Column:
    """Apply a percentage discount to a price, rounding to cents with ties away from zero.

    Exact for percentages with up to 18 digits on each side of the decimal point; longer ones raise
    an error. Decimal precision is limited to 38 digits, so the integer and fractional parts are
    multiplied separately. Rounding depends only on the floor and ceiling of the second product.
    """
    percent_decimal = percent.try_cast("decimal(36,18)")
    percent_str = percent.cast("string")
    integer_part = percent_decimal.cast("decimal(19,0)")
    cents = (price * 100).cast("decimal(18,0)")
    frac_product = cents * (percent_decimal - integer_part).cast("decimal(18,18)")
    scaled_price = (
        cents * (100 - integer_part) * 2 - floor(frac_product) - ceil(frac_product)
    )
    exceeds_precision = percent_decimal.isNull() | percent_str.rlike(
        r"\.[0-9]{18}0*+[1-9]"
    )
    error_message = concat(
        lit("A percent has too many digits to be applied exactly: "), percent_str
    )
    return when(
        percent.isNotNull() & exceeds_precision, raise_error(error_message)
    ).otherwise(F.round(scaled_price * lit(Decimal("0.00005")), 2).cast(MONEY_TYPE))


def format_percent(percent: Column) -> Column:
    """Format an integer percentage as it appears on an order line, such as ``'15%'``."""
    return concat(percent.cast("string"), lit("%"))

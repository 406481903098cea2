"""Strict parsers for date, time and percentage strings. Malformed input becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    month,
    replace,
    substring,
    trim,
    trunc,
    when,
    year,
)

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Extract the hour from a valid time in strict ``HH:mm:ss`` format."""
    return when(text.rlike(TIME_PATTERN), substring(text, 1, 2).try_cast("int"))


def parse_seconds(text: Column) -> Column:
    """Convert a valid time in strict ``HH:mm:ss`` format to seconds since midnight."""
    minutes, seconds = (substring(text, start, 2).try_cast("int") for start in (4, 7))
    return (parse_hour(text) * 60 + minutes) * 60 + seconds


def extract_percent_number(text: Column) -> Column:
    """Extract the number from a percentage such as ``' 12.5 %'``, as a string to keep precision."""
    number_str = trim(replace(text, lit("%")))
    return when(number_str.rlike(DECIMAL_PATTERN), number_str)


def parse_percent(text: Column) -> Column:
    """Parse a percentage as a fraction: ``'15%'``, ``'15'`` and ``'15.00 %'`` all return 0.15."""
    return extract_percent_number(text).try_cast("double") / 100


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than a formatted string."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by 1 with each calendar month."""
    return year(date_col) * 12 + month(date_col)

"""Label formatting for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_number,
    lit,
    substring,
    trunc,
    when,
)

from wattloom.functions.columns import ColumnLike, as_column

NULL_PLACEHOLDER = "\N{EM DASH}"
LONGEST_WEEK_DAYS = 8


def format_quantity(value: ColumnLike, unit: str, decimals: int = 0) -> Column:
    """Format a value with its unit, e.g. ``12,345 MWh``, or return a dash for null."""
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    formatted = format_number(F.round(value, decimals) + 0.0, decimals)
    return coalesce(concat(formatted, lit(f" {unit}")), lit(NULL_PLACEHOLDER))


def format_datetime(
    timestamp_ntz: ColumnLike, date_pattern: str = "EEE dd MMM, "
) -> Column:
    """Format a wall-clock time, e.g. ``Tue 07 Apr, 08:35``, using ``date_pattern`` for the date prefix."""
    # Formatting the time with date_format would convert it through the session time zone.
    timestamp_ntz = as_column(timestamp_ntz)
    return concat(
        date_format(timestamp_ntz.cast("date"), date_pattern),
        substring(timestamp_ntz.cast("string"), 12, 5),
    )


def span_label(days: ColumnLike) -> Column:
    """Return ``One week`` for up to eight days, otherwise a day count such as ``12 days``."""
    days = as_column(days)
    return when(days <= LONGEST_WEEK_DAYS, "One week").otherwise(
        concat(days, lit(" days"))
    )


def format_date_range(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Format a dash-separated date range, showing the month and year once if both dates are in the same month."""
    is_same_month = trunc(start_date, "month") == trunc(end_date, "month")
    prefix = when(is_same_month, date_format(start_date, "dd'\N{EN DASH}'")).otherwise(
        date_format(start_date, "dd MMM yyyy' \N{EN DASH} '")
    )
    return concat(prefix, date_format(end_date, "dd MMM yyyy"))

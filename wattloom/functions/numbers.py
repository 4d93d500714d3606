"""Numeric parsing, safe division and energy unit conversion."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, nanvl, try_divide, when

from wattloom.domain import INTERVALS_PER_HOUR
from wattloom.functions.columns import ColumnLike, as_column

# Spark's own cast would also accept "1d", "0x1p3", "NaN" and tabs.
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def nan_to_null(value: ColumnLike) -> Column:
    return nanvl(value, lit(None))


def finite_or_null(value: ColumnLike) -> Column:
    return when(F.abs(value) < math.inf, as_column(value))


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def null_to_zero(value: ColumnLike) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnLike) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return null_to_zero(F.sum(value))


def sum_if(condition: Column, value: ColumnLike) -> Column:
    return total(when(condition, as_column(value)))


def positive_part(value: ColumnLike) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0.0))


def clamp(value: ColumnLike, limit: ColumnLike) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    value, limit = as_column(value), as_column(limit)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def ratio_if_positive(
    numerator: ColumnLike, denominator: ColumnLike, above: float = 0.0
) -> Column:
    """Return the ratio if the denominator exceeds ``above``, otherwise null."""
    return when(as_column(denominator) > above, try_divide(numerator, denominator))


def ratio_or_zero(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def energy_mwh(power_mw: ColumnLike) -> Column:
    """Convert power in MW to signed energy in MWh over one interval."""
    return as_column(power_mw) / float(INTERVALS_PER_HOUR)

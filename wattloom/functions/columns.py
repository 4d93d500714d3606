"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    get,
    lit,
    nullif,
    startswith,
    transform,
    try_element_at,
    when,
)

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the key of the first rule whose condition is true, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def map_lookup(key: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(map_col, as_column(key))


def first_non_empty(*columns: ColumnLike) -> Column:
    """Return the first value that is neither null nor an empty string."""
    return coalesce(*[nullif(as_column(column), lit("")) for column in columns])


def starts_with_any(column: ColumnLike, prefixes: Iterable[str]) -> Column:
    return any_of(startswith(column, lit(prefix)) for prefix in prefixes)


def matches_selection(
    column: ColumnLike, selected_values: Sequence[str] | None
) -> Column:
    """Build a filter that matches the user's selected values, or every row if nothing is selected."""
    return as_column(column).isin(*selected_values) if selected_values else lit(True)

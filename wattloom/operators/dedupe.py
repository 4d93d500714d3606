"""Deduplicate rows by key.

These operators use aggregations, so duplicates are reduced map-side before the shuffle and a hot key
with billions of rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by

from wattloom.functions.columns import ColumnLike, alias_columns


def _deduplicate_by_key(
    agg_func: Callable[[str, ColumnLike], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnLike,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_aggs = {
        name: agg_func(name, order_by) for name in df.columns if name not in keys
    }
    return df.groupBy(*keys).agg(*alias_columns(**value_aggs | aggregates))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike, **aggregates: Column
) -> DataFrame:
    """For each key, return the row with the lowest ``order_by``, which must be non-null and unique within a key.

    ``aggregates`` add or replace columns with values aggregated over all rows of the key.
    """
    return _deduplicate_by_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnLike, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by``."""
    return _deduplicate_by_key(max_by, df, keys, order_by, aggregates)

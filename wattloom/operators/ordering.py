"""Scalable row numbering, running sums and previous-row lookups.

An unpartitioned window runs in a single task, and a window partitioned by key sends a hot key to a
single task. These operators instead range-partition and sort the rows, compute within each partition,
and combine the results using one summary row per partition. ``order`` must uniquely identify each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    lag,
    max_by,
    struct,
    when,
)

from wattloom.functions.columns import ColumnLike, all_of, alias_columns
from wattloom.functions.numbers import null_to_zero
from wattloom.operators.lookup import broadcast_if_small
from wattloom.session import pin

WINDOW_LIMIT_SETTING = "spark.wattloom.maxRowsPerWindow"
_DEFAULT_WINDOW_LIMIT = 250_000

_RANGE, _PLACE = "_range", "_place_in_range"
# The low 33 bits of monotonically_increasing_id hold the row offset within the partition.
_ROW_OFFSET_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[ColumnLike], tasks: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID and the 1-based position within it.

    Range boundaries are sampled, so the result is checkpointed to keep the partitioning stable across
    downstream uses and retries after executor loss.
    """
    partitioned = (
        rows.repartitionByRange(tasks, *order)
        if tasks
        else rows.repartitionByRange(*order)
    )
    return pin(
        partitioned.sortWithinPartitions(*order).selectExpr(
            "*",
            f"spark_partition_id() AS {_RANGE}",
            f"(monotonically_increasing_id() & {_ROW_OFFSET_MASK}) + 1 AS {_PLACE}",
        )
    )


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    name: str,
    after: int = 0,
    tasks: int | None = None,
) -> NumberedRows:
    """Assign consecutive row numbers from ``after + 1``. Return the sorted rows and the highest number, ``last``.

    ``tasks`` sets the number of range partitions; by default Spark chooses it.
    """
    partitioned = _range_partition_and_sort(rows, order, tasks)
    row_counts = dict(partitioned.groupBy(_RANGE).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=after,
        )
    )
    row_number = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE}] + {_PLACE}"
    )
    return NumberedRows(
        partitioned.select(row_number.alias(name), *rows.columns), offsets[-1]
    )


def number_rows_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Assign row numbers starting at 1 within each non-null key."""
    numbered = number_rows(rows, [*keys, *order], name).rows
    key_offsets = broadcast_if_small(
        numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    )
    return (
        numbered.join(key_offsets, list(keys))
        .withColumn(name, col(name) - col("_start") + 1)
        .drop("_start")
    )


def with_running_sums(
    rows: DataFrame, order: Sequence[ColumnLike], **measures: ColumnLike
) -> DataFrame:
    """Add each measure's running sum, including the current row, and its grand total as ``<name>_total``."""
    partitioned = _range_partition_and_sort(rows, order)
    total_window = Window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = total_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy(_RANGE)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            _RANGE,
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in measures]
            ).alias("_before"),
            *[
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(_RANGE)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: null_to_zero(f"_before.{name}")
        + null_to_zero(F.sum(measures[name]).over(running_window))
        for name in measures
    }
    return (
        partitioned.join(broadcast(partition_offsets), _RANGE)
        .withColumns(sums)
        .drop(_RANGE, _PLACE, "_before")
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, null for its first row.

    Keys must be non-null. Rows are counted per key unless ``sizes`` already provides each key's ``count``.
    Keys that fit in one task use a regular window; only hot keys are range-partitioned.
    """
    values = struct(*columns)
    lagged_values = lag(values).over(Window.partitionBy(*keys).orderBy(*order))
    max_window_rows = int(
        rows.sparkSession.conf.get(WINDOW_LIMIT_SETTING, str(_DEFAULT_WINDOW_LIMIT))
    )
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = sizes.filter(col("count") > max_window_rows).select(*keys)
    if hot_keys.isEmpty():
        return rows.withColumn("previous", lagged_values)
    hot_keys = broadcast_if_small(hot_keys)
    regular_rows, hot_rows = (
        rows.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    hot_with_previous = _previous_across_ranges(hot_rows, keys, order, values)
    return regular_rows.select(
        *rows.columns, lagged_values.alias("previous")
    ).unionByName(hot_with_previous)


def _previous_across_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Column
) -> DataFrame:
    """Lag ``values`` by key across range partitions, using the preceding partition's last row at each boundary."""
    partitioned = _range_partition_and_sort(rows, [*keys, *order])
    last_rows = partitioned.groupBy(_RANGE).agg(
        max_by(struct(*keys, *alias_columns(_values=values)), _PLACE).alias("_last")
    )
    boundary_rows = last_rows.select(
        _RANGE, lag("_last").over(Window.orderBy(_RANGE)).alias("_carried")
    )
    local_lag = lag(values).over(Window.partitionBy(_RANGE, *keys).orderBy(_PLACE))
    boundary_lag = when(
        all_of(equal_null(key, f"_carried.{key}") for key in keys),
        col("_carried._values"),
    )
    joined = partitioned.withColumn("previous", local_lag).join(
        broadcast(boundary_rows), _RANGE
    )
    return joined.select(
        *rows.columns, coalesce("previous", boundary_lag).alias("previous")
    )


def get_top_rows(rows: DataFrame, order: Sequence[ColumnLike], size: int) -> DataFrame:
    """Return the top ``size`` rows with their ``position``. Each task emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(size)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )

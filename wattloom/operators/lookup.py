"""Join lookup tables and aggregates onto a larger DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wattloom.functions.columns import alias_columns
from wattloom.operators.task_size import (
    Step,
    apply_partitioned_by_key,
    repartition_by_range_if_needed,
)
from wattloom.session import pin

BROADCAST_LIMIT_SETTING = "spark.wattloom.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def _byte_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + ifnull(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16 + 4 * ifnull(octet_length(to_json(`{field.name}`)), 0)"
    return "8"


def _fits_broadcast(df: DataFrame) -> bool:
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes_sql = " + ".join(["16L", *map(_byte_size_sql, df.schema)])
    [(total_bytes,)] = df.selectExpr(f"ifnull(sum({row_bytes_sql}), 0)").collect()
    return total_bytes <= limit_bytes


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Pin the smaller side of a join and add a join hint based on its measured size.

    Spark cannot estimate the size of an aggregated or exploded table, so it would shuffle the large
    side even for a tiny lookup. A lookup within the size limit is broadcast. Otherwise both sides are
    shuffled for a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    lookup = pin(lookup)
    return lookup.hint("broadcast" if _fits_broadcast(lookup) else "merge")


def left_join_preserving_order(
    df: DataFrame, lookup: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Left-join a lookup to a sorted DataFrame, re-sorting only if the lookup is too large to broadcast."""
    lookup = pin(lookup)
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    return df.join(lookup.hint("merge"), key, "left").orderBy(*order)


def join_with_partitioning(
    df: DataFrame, lookup: DataFrame, key: str, repartition: Step
) -> DataFrame:
    """Join a lookup from ``broadcast_if_small`` on ``key``, with the result partitioned by ``repartition``.

    A broadcast join preserves partitioning, so rows are shuffled before the lookup's columns are added.
    A sort-merge join changes the partitioning, so it must run first.
    """
    if _fits_broadcast(lookup):
        return repartition(df).join(broadcast(lookup), key)
    return repartition(df.join(lookup, key))


def join_in_bounded_partitions(
    df: DataFrame, lookup: DataFrame, key: str, prepare: Step
) -> DataFrame:
    """Join a lookup to ``prepare(df)`` on ``key``, with ``prepare`` as in ``apply_partitioned_by_key``.

    A lookup that is too large to broadcast needs a sort-merge join, which sorts each partition in full.
    Partitions are therefore sized to the data, even if the session has few shuffle partitions.
    """
    lookup = pin(lookup)
    if _fits_broadcast(lookup):
        return prepare(df).join(broadcast(lookup), key)
    return apply_partitioned_by_key(
        df,
        [key],
        lambda partitioned: partitioned.join(lookup.hint("merge"), key),
        prepare,
    )


def enrich_and_sort(
    df: DataFrame,
    lookup: DataFrame,
    join_func: Callable[[DataFrame, DataFrame], DataFrame],
    key: str,
    order: str,
) -> DataFrame:
    """Join a lookup on ``key`` to a stored or pinned DataFrame, in partitions small enough to sort the wide result.

    Rows are shuffled only before ``join_func`` widens them: by ``key`` for a sort-merge join, otherwise
    by range of ``order`` if needed.
    """
    lookup = pin(lookup)
    if _fits_broadcast(lookup):
        return join_func(repartition_by_range_if_needed(df, order), broadcast(lookup))
    return apply_partitioned_by_key(
        df, [key], lambda partitioned: join_func(partitioned, lookup.hint("merge"))
    )


def prepare_filter_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a pinned DataFrame's keys to filter a much larger table, broadcasting them if small to avoid a shuffle."""
    keys = df.select(*keys)
    return broadcast(keys) if _fits_broadcast(keys) else keys


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the much larger ``existing_df``. ``df`` is read repeatedly, so pin it first.

    An anti-join can only broadcast its right side, which is the large table here. If the keys of ``df`` fit,
    they are broadcast in a semi-join first, so the large table is scanned but never shuffled.
    """
    keys = list(keys)
    if _fits_broadcast(df.select(keys)):
        existing_df = existing_df.join(broadcast(df.select(keys)), keys, "left_semi")
    return df.join(existing_df, keys, "left_anti")


def with_grand_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without moving all rows to a single partition."""
    df = pin(df)
    grand_totals = df.agg(struct(*alias_columns(**aggregates))).scalar()
    return df.withColumn("_totals", grand_totals).select(*df.columns, "_totals.*")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows without moving a whole group to a single partition.

    The keys must not be null.
    """
    df = pin(df)
    group_totals = broadcast_if_small(
        df.groupBy(*keys).agg(*alias_columns(**aggregates))
    )
    return df.join(group_totals, list(keys)).select(*df.columns, *aggregates)

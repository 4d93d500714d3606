"""Union, unpivot and other DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline_outer,
    isnotnull,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    try_element_at,
)

from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import null_to_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    unpivot_cols: Sequence[str],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``unpivot_cols`` to long format, keeping ``id_cols`` and dropping null values."""
    return df.unpivot(
        list(id_cols), list(unpivot_cols), variable_col, value_col
    ).filter(isnotnull(value_col))


def fill_missing_combinations(
    df: DataFrame, key_col: str, label_col: str, labels: Sequence[str], value_col: str
) -> DataFrame:
    """Return a row for every combination of key and observed label, filling missing values with 0.

    ``df`` must be aggregated to one row per key and label, and ``labels`` must list all possible labels.
    """
    value_maps = df.groupBy(key_col).agg(
        map_from_entries(collect_list(struct(label_col, value_col))).alias("_cells")
    )
    combinations = value_maps.withColumn(label_col, explode(lit(list(labels))))
    is_observed = F.max(map_contains_key("_cells", col(label_col))).over(
        Window.partitionBy(label_col)
    )
    filled = null_to_zero(try_element_at("_cells", label_col))
    return (
        combinations.select(
            key_col, label_col, filled.alias(value_col), is_observed.alias("_occurs")
        )
        .filter("_occurs")
        .drop("_occurs")
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter on it, but not across a generator.
    """
    return df.select("*", inline_outer(array(struct(*alias_columns(**columns)))))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame into a fixed number of partitions.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them into one.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

"""Partition sizing based on row counts.

Spark sizes partitions by compressed bytes. Telemetry compresses to a few bytes per row, so one task can receive
tens of millions of rows, all of which a sort or high-cardinality aggregation must then buffer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, when, xxhash64

TASK_ROWS_SETTING = "spark.wattloom.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000
_SAMPLES_PER_TASK = 100
# Up to this many partitions, Spark writes shuffle output straight to disk; above it, rows are sorted in memory first.
_STREAMED_PARTITIONS = 200

Step = Callable[[DataFrame], DataFrame]


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_partition_count(spark: SparkSession, n_rows: float) -> int | None:
    """Return the partition count for ``n_rows``, or None to let Spark choose if they fit in one task.

    The count is capped at the largest of 200, the shuffle partition count and the default parallelism.
    """
    required_partitions = math.ceil(n_rows / _get_rows_per_task(spark))
    if required_partitions <= 1:
        return None
    max_partitions = max(
        _STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(
        min(required_partitions, max_partitions), spark.sparkContext.defaultParallelism
    )


def get_max_colocated_rows(spark: SparkSession) -> int:
    """Return how many rows can be colocated without causing skew: 0.1% of the target rows per task."""
    return max(1, _get_rows_per_task(spark) // 1000)


def repartition_by_range_if_needed(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition a stored or checkpointed DataFrame if it has too few partitions."""
    n_partitions = get_partition_count(df.sparkSession, df.count())
    return (
        df.repartitionByRange(n_partitions, *order)
        if n_partitions and df.rdd.getNumPartitions() < n_partitions
        else df
    )


def apply_partitioned_by_key(
    df: DataFrame, keys: Sequence[str], transform: Step, prepare: Step = lambda df: df
) -> DataFrame:
    """Run ``transform(prepare(df))`` on small partitions, for a per-key transform such as an aggregation or join.

    Rows are hash-partitioned by key before ``transform``. Hot keys that would exceed one task skip this, so Spark
    can still apply map-side aggregation or skew join splitting. Hot keys and the partition count are estimated from
    a sample, which does not affect the result. Sampling happens before ``prepare``, which must therefore be row-wise
    or a deduplication; duplicates can only make the partitions smaller than necessary.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_TASK / _get_rows_per_task(spark))
    estimated_counts = (
        prepare(df.sample(fraction, seed=0))
        .groupBy(key_hash.alias("key"))
        .agg((count("*") / fraction).alias("n"))
    )
    is_hot = col("n") > _get_rows_per_task(spark)
    [(n_rows, hot_key_hashes)] = estimated_counts.agg(
        F.sum("n"), collect_list(when(is_hot, col("key")))
    ).collect()
    df = prepare(df)
    n_partitions = get_partition_count(spark, n_rows or 0)
    if n_partitions is None:
        return transform(df)
    if not hot_key_hashes:
        return transform(df.repartition(n_partitions, *keys))
    regular_rows = df.filter(~key_hash.isin(hot_key_hashes))
    hot_rows = df.filter(key_hash.isin(hot_key_hashes))
    return transform(regular_rows.repartition(n_partitions, *keys)).unionByName(
        transform(hot_rows)
    )

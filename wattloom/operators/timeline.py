"""Time series operators: as-of joins, trailing-window aggregates and fixed-interval lags."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    equal_null,
    explode,
    explode_outer,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from wattloom.functions import times
from wattloom.functions.columns import ColumnLike, as_column
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.reshape import spread

_HALF_HOUR = timedelta(minutes=30)
_MAX_HALF_HOURS_PER_ROW = 48
_YEAR = timedelta(days=365)
_MAX_YEAR_INDEX = 100
_TICK = timedelta(microseconds=1)
_SPANS_PER_BLOCK = 8


def _half_hour_index(time: ColumnLike) -> Column:
    return times.period_index(time, _HALF_HOUR)


def _year_index(time: ColumnLike) -> Column:
    """Return years since the epoch, clamped to ``[0, _MAX_YEAR_INDEX]``. Null maps to the maximum."""
    return greatest(
        least(times.period_index(time, _YEAR), lit(_MAX_YEAR_INDEX)), lit(0)
    )


class Timeline:
    """A time series indexed for as-of joins from a much larger table.

    Each row is valid until the next row for its key and is exploded into every half-hour bucket it
    overlaps, so a lookup is an equi-join with few candidate rows. The large table is never sorted, and
    is not shuffled if the series can be broadcast. Rows valid for more than a day (those before an
    outage, or the latest for a key) use yearly buckets instead, which allows unbounded lookback
    without a row explosion across long gaps.

    ``series`` must have at most one row per key and timestamp, so a key grows only with the time range.
    """

    def __init__(self, series: DataFrame, key: str, time: str):
        self._key, self._time = key, time
        self._values = [name for name in series.columns if name != key]
        intervals = series.withColumn(
            "_until", lead(time).over(Window.partitionBy(key).orderBy(time))
        )
        bounds = (time, times.shift_timestamp("_until", -_TICK))
        first_bucket, last_bucket = map(_half_hour_index, bounds)
        is_short = coalesce(
            last_bucket - first_bucket < _MAX_HALF_HOURS_PER_ROW, lit(False)
        )
        buckets = when(is_short, sequence(first_bucket, last_bucket)).otherwise(
            sequence(*map(_year_index, bounds))
        )
        self._spans = broadcast_if_small(
            intervals.withColumns(
                {"_is_short": is_short, "_bucket": explode_outer(buckets)}
            )
        )

    def attach(
        self, df: DataFrame, key: ColumnLike, time: ColumnLike, output_col: str
    ) -> DataFrame:
        """Add the struct ``output_col``: the key's latest series row at or before ``time``, or null."""
        probes = df.withColumns({"_key": as_column(key), "_time": as_column(time)})
        probes = self._join(
            probes, self._spans.filter("_is_short"), _half_hour_index("_time"), "_short"
        )
        probes = self._join(
            probes, self._spans.filter("NOT _is_short"), _year_index("_time"), "_long"
        )
        matched_row = coalesce("_short", "_long")
        values = struct(*[matched_row[field].alias(field) for field in self._values])
        return probes.select(
            *df.columns, when(matched_row.isNotNull(), values).alias(output_col)
        )

    def _join(
        self, probes: DataFrame, intervals: DataFrame, bucket: Column, output_col: str
    ) -> DataFrame:
        """Add the struct ``output_col``: the interval in the probe's bucket that contains its timestamp, or null."""
        interval, time = col(output_col), col("_time")
        in_bucket = (interval[self._key] == col("_key")) & (
            interval["_bucket"] == bucket
        )
        in_interval = (interval[self._time] <= time) & coalesce(
            time < interval["_until"], lit(True)
        )
        return probes.join(
            intervals.select(struct("*").alias(output_col)),
            in_bucket & in_interval,
            "left",
        )


def compute_trailing_aggregates(
    series: DataFrame, key: str, time: str, lookback: timedelta, **aggregates: Column
) -> DataFrame:
    """Compute aggregates over ``[t - lookback, t]`` at every timestamp ``t`` where they can change.

    They change only when a row enters or leaves the window. A ``Timeline`` over the result can therefore
    serve any number of trailing-window lookups without a range join against the original series.
    """
    expiry_events = series.select(
        key, times.shift_timestamp(time, lookback + _TICK).alias(time)
    )
    events = series.unionByName(expiry_events, allowMissingColumns=True)
    # Each time block also includes the preceding lookback period, so blocks can be processed independently.
    block_duration = _SPANS_PER_BLOCK * lookback
    primary_block = times.period_index(time, block_duration)
    blocks = array_distinct(
        array(
            primary_block,
            times.period_index(times.shift_timestamp(time, lookback), block_duration),
        )
    )
    trailing_window = (
        Window.partitionBy(key, "_block")
        .orderBy("_micros")
        .rangeBetween(-times.to_microseconds(lookback), 0)
    )
    block_events = events.withColumns(
        {"_block": explode(blocks), "_micros": unix_micros(time)}
    )
    return (
        spread(block_events, key, "_block")
        .select(
            key,
            time,
            (col("_block") == primary_block).alias("_own"),
            lead(time)
            .over(Window.partitionBy(key, "_block").orderBy("_micros"))
            .alias("_next"),
            *[
                aggregate.over(trailing_window).alias(name)
                for name, aggregate in aggregates.items()
            ],
        )
        .filter(col("_own") & ~equal_null("_next", time))
        .drop("_own", "_next")
    )


def with_time_lag(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    lag: timedelta,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``earlier``: a struct of ``columns`` from the key's row at exactly ``time - lag``, or null.

    The window is partitioned by key and timestamp modulo ``lag``, which splits hot keys and avoids
    a self-join. ``df`` must have at most one row per key and timestamp.
    """
    phase_window = Window.partitionBy(*keys, "_phase").orderBy(time)
    is_exact_lag = F.lag(time).over(phase_window) == times.shift_timestamp(time, -lag)
    lagged_values = when(is_exact_lag, F.lag(struct(*columns)).over(phase_window))
    return (
        df.withColumn("_phase", times.period_offset_micros(time, lag))
        .withColumn("earlier", lagged_values)
        .drop("_phase")
    )

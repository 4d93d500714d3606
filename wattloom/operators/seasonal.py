"""Forecasting for time series with daily seasonality and occasional spikes.

Each value is modelled as its key's median for that time of day plus a residual that decays by a fitted
hourly factor. Residuals are clipped because spikes are poor predictors of the next hour. The model is
a DataFrame, so fitting and scoring use aggregations and joins and scale to any number of keys.

A series has the columns ``key``, ``time`` and ``value``, with one non-null value per key and time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile,
)

from wattloom.domain import DAY, HOUR
from wattloom.functions import times
from wattloom.functions.columns import ColumnLike, as_column, alias_columns
from wattloom.functions.numbers import clamp, null_to_zero
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.timeline import with_time_lag

SLOT_DURATION = timedelta(minutes=15)
# Residuals are clipped at this multiple of the median per-slot interquartile range.
CAP_IQR_MULTIPLIER = 3.0


def _seasonal_baseline(time: ColumnLike):
    return get("profile", times.slot_of_day(time, SLOT_DURATION))


def fit(series: DataFrame) -> DataFrame:
    """Fit each key's daily ``profile``, residual ``cap`` and hourly residual ``persistence``.

    Exact quartiles are computed per key and slot, so each group has only a few values per day of history.
    """
    slot_quartiles = series.groupBy(
        "key", times.slot_of_day("time", SLOT_DURATION).alias("slot")
    ).agg(percentile("value", [0.25, 0.5, 0.75]).alias("quartiles"))
    slot_medians_sql = "map_from_entries(collect_list(struct(slot, quartiles[1])))"
    profiles = slot_quartiles.groupBy("key").agg(
        *alias_columns(
            known=expr(slot_medians_sql),
            level=expr("median(quartiles[1])"),
            cap=expr("median(quartiles[2] - quartiles[0])") * CAP_IQR_MULTIPLIER,
        )
    )
    profile_sql = f"transform(sequence(0, {DAY // SLOT_DURATION - 1}), slot -> ifnull(try_element_at(known, slot), level))"
    profiles = broadcast_if_small(
        profiles.selectExpr("key", f"{profile_sql} AS profile", "cap")
    )

    residual = clamp(col("value") - _seasonal_baseline("time"), "cap")
    residuals = series.join(profiles, "key").select(
        "key", "time", residual.alias("deviation")
    )
    slope = expr(
        "try_divide(sum(deviation * earlier.deviation), sum(pow(earlier.deviation, 2)))"
    )
    # Round off floating-point noise from summation order so that refitting gives the same model.
    persistence = least(greatest(F.round(slope, 6), lit(0.0)), lit(1.0))
    lagged_residuals = with_time_lag(residuals, ["key"], "time", HOUR, ["deviation"])
    return (
        lagged_residuals.groupBy("key")
        .agg(persistence.alias("persistence"))
        .join(profiles, "key")
    )


def predict(
    df: DataFrame,
    model: DataFrame,
    name: str,
    *,
    key: str,
    time: ColumnLike,
    last_time: ColumnLike,
    last_value: ColumnLike,
) -> DataFrame:
    """Add the forecast for ``time`` from the last observation. Keys not in the model fall back to ``last_value``."""
    residual = clamp(as_column(last_value) - _seasonal_baseline(last_time), "cap")
    decayed_residual = residual * F.pow(
        "persistence", times.elapsed(last_time, time, HOUR)
    )
    joined = df.join(
        broadcast_if_small(model.withColumnRenamed("key", key)), key, "left"
    )
    return joined.select(
        *df.columns,
        coalesce(
            _seasonal_baseline(time) + null_to_zero(decayed_residual), last_value
        ).alias(name),
    )

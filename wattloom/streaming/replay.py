"""Batch jobs over the messages received so far."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    sequence,
    struct,
    timestamp_micros,
)

from wattloom.domain import HOUR, INTERVAL, MEASURES
from wattloom.functions import times
from wattloom.jobs import job
from wattloom.operators.dedupe import last_per_key
from wattloom.plans.market import with_trailing_market
from wattloom.sources.inputs import Inputs
from wattloom.streaming import messages

MAX_FILL_GAP = HOUR


def resample_with_forward_fill(
    records: DataFrame, max_gap: timedelta = MAX_FILL_GAP
) -> DataFrame:
    """Resample each facility's values to five-minute intervals, forward-filling for at most ``max_gap``.

    Only the last message at or before an interval boundary is used, so messages are first deduplicated to one per
    interval. This bounds each facility's window partition by its time range rather than its message count.
    """
    start_index = times.period_index(
        times.shift_timestamp("event_time", INTERVAL - timedelta(microseconds=1)),
        INTERVAL,
    )
    indexed = records.select(
        "facility_code",
        start_index.alias("mark"),
        "event_time",
        "arrival_no",
        *MEASURES,
    )
    latest_per_interval = last_per_key(
        indexed, ["facility_code", "mark"], struct("event_time", "arrival_no")
    )

    next_index = lead("mark").over(Window.partitionBy("facility_code").orderBy("mark"))
    expiry_index = times.period_index(
        times.shift_timestamp("event_time", max_gap), INTERVAL
    )
    end_index = least(
        coalesce(next_index - 1, times.period_index("event_time", INTERVAL)),
        expiry_index,
    )
    return (
        latest_per_interval.withColumn("last_mark", end_index)
        .filter("mark <= last_mark")
        .withColumn("mark", explode(sequence("mark", "last_mark")))
        .withColumn(
            "interval_ts",
            timestamp_micros(col("mark") * times.to_microseconds(INTERVAL)),
        )
        .withColumnRenamed("event_time", "source_ts")
        .selectExpr(
            "facility_code",
            "interval_ts",
            "source_ts",
            "source_ts < interval_ts AS is_filled",
            *MEASURES,
        )
    )


@job
def change_feed_fill(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild regular five-minute series from change-only messages by forward-filling."""
    return resample_with_forward_fill(
        messages.parse_timestamped_records(
            Inputs(spark, source).deliveries(), *MEASURES
        )
    )


@job
def trailing_market_window(
    spark: SparkSession, source: str, hours: float = 6.0
) -> DataFrame:
    """Aggregate network price and demand over a trailing window ending at each live message's event time."""
    inputs = Inputs(spark, source)
    events = messages.parse_timestamped_records(inputs.deliveries())
    return with_trailing_market(
        events, inputs.market(), "event_time", timedelta(hours=hours)
    )

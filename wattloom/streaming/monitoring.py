"""Windowed aggregates of the live stream, kept in Spark's state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx

from wattloom.domain import HOUR
from wattloom.functions import times
from wattloom.functions.columns import alias_columns
from wattloom.jobs import job
from wattloom.operators.dedupe import last_per_key
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store
from wattloom.streaming import messages
from wattloom.streaming.runner import AVAILABLE_NOW, Pace, for_each_batch

DELIVERY_LAG = "delivery_lag"
LATE_THRESHOLD_MS = 300_000
# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 1000


def compute_hourly_lag(decoded_df: DataFrame) -> DataFrame:
    """Compute delivery lag statistics per hour of receipt, for a streaming or batch DataFrame."""
    lag_ms = times.elapsed("published_at", "received_at", timedelta(milliseconds=1))
    lag_df = decoded_df.select(
        times.period_start("received_at", HOUR).alias("hour_start"), lag_ms.alias("lag")
    )
    percentiles = percentile_approx("lag", [0.5, 0.95], LAG_ACCURACY)
    return (
        lag_df.filter("lag IS NOT NULL")
        .groupBy("hour_start")
        .agg(
            *alias_columns(
                n_messages=count("*"),
                n_late=count_if(col("lag") > LATE_THRESHOLD_MS),
                avg_lag_ms=avg("lag"),
                max_lag_ms=F.max("lag"),
                p50_lag_ms=percentiles[0],
                p95_lag_ms=percentiles[1],
            )
        )
    )


@job
def stream_delivery_lag(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the hourly publisher-to-subscriber lag of live messages.

    There is no watermark, so no message is dropped; the state is one small sketch per hour.
    """
    store = Store(spark, target)
    table = store[DELIVERY_LAG]
    deliveries_df = Inputs(spark, source).delivery_stream(pace.files_per_batch)
    hourly_lag_df = compute_hourly_lag(messages.decode(deliveries_df, ["published_at"]))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # An hour's count only grows, so the row with the highest count is the latest and replays are idempotent.
        table.replace(
            last_per_key(table.read_with(batch_df), ["hour_start"], "n_messages")
        )

    return for_each_batch(hourly_lag_df, upsert_batch, store, DELIVERY_LAG, pace)

"""Streaming jobs that store every message, either decoded or enriched with market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wattloom.domain import NETWORK
from wattloom.functions import times
from wattloom.jobs import job
from wattloom.plans.market import build_market_timeline
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store
from wattloom.streaming import messages
from wattloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    is_batch_committed,
    run,
)

DECODED_TABLE = "decoded_messages"
ENRICHED_TABLE = "enriched_messages"


def join_market_as_of_event(records: DataFrame, market: DataFrame) -> DataFrame:
    """Join each record to the network-wide and regional market data as of its event time."""
    timeline = build_market_timeline(market)
    with_network = timeline.attach(records, lit(NETWORK), "event_time", "network")
    return timeline.attach(
        with_network, "network_region", "event_time", "region"
    ).selectExpr(
        *records.columns,
        "network.interval_ts AS market_ts",
        "network.price",
        "network.demand",
        "region.interval_ts AS region_market_ts",
        "region.price AS region_price",
    )


@job
def stream_decode_messages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Decode the live stream into typed records, rejecting messages that are malformed or lack a facility code.

    The output is a Parquet directory partitioned by status. Only rejected messages keep their raw payload.
    """
    store = Store(spark, target)
    decoded = messages.decode(
        Inputs(spark, source).delivery_stream(pace.files_per_batch)
    )
    output = decoded.withColumn(
        "payload", when(col("status") != messages.ACCEPTED, col("payload"))
    )
    run(
        output.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", store / DECODED_TABLE),
        store,
        DECODED_TABLE,
        pace,
    )
    stored = spark.read.schema(output.schema).parquet(store / DECODED_TABLE)
    return stored.select("arrival_no", "status", *messages.RECORD_FIELDS)


@job
def stream_market_enrichment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Store every live message enriched with the price and demand as of its event time.

    The market export is re-read for each micro-batch, so a running stream picks up new market data.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(store[ENRICHED_TABLE], batch_id):
            enriched = join_market_as_of_event(batch, inputs.market())
            store[ENRICHED_TABLE].append(
                enriched, times.utc_date("event_time"), batch_id=batch_id
            )

    records = messages.parse_timestamped_records(
        inputs.delivery_stream(pace.files_per_batch), "network_region"
    )
    return for_each_batch(records, process_batch, store, ENRICHED_TABLE, pace)

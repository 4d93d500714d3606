"""End-to-end streaming pipeline: a publisher and a subscriber that communicate only through a topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.defaults import BACKFILL_WINDOW, RELAY_PAUSE
from wattloom.domain import TimeWindow
from wattloom.jobs import job
from wattloom.plans.refresh import load_cache
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store
from wattloom.sources.topic import Topic
from wattloom.streaming import messages
from wattloom.streaming.publisher import CHANGES_TOPIC, run_change_publisher
from wattloom.streaming.runner import AVAILABLE_NOW, Pace
from wattloom.streaming.subscriber import (
    COUNTERS_STATE,
    HISTORY_STATE,
    LATEST_STATE,
    subscribe,
)


@job
def subscribe_to_topic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume a publisher's topic directory and maintain the latest records, recent history and counters.

    Returns each facility's current state. The corresponding publisher job is ``publish_change_feed``.
    """
    store = Store(spark, target)
    subscribe(
        Topic(spark, source).delivery_stream(pace.files_per_batch),
        store,
        [LATEST_STATE, HISTORY_STATE, COUNTERS_STATE],
        pace=pace,
    )
    return (
        store[LATEST_STATE.table]
        .read()
        .drop("arrival_no")
        .withColumnRenamed("n_messages", "n_received")
    )


@job
def live_relay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish changed readings, consume them, and return the subscriber's state for each facility."""
    if pace.every:
        raise ValueError(
            "to keep the relay running, start publish_change_feed and subscribe_to_topic separately"
        )
    store = Store(spark, target)
    run_change_publisher(Inputs(spark, source), store, pace)
    return subscribe_to_topic(spark, store / CHANGES_TOPIC, store.path, pace)


@job
def raw_to_live(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    pause_at: datetime = RELAY_PAUSE,
    strict: bool = False,
) -> DataFrame:
    """Load cached responses, publish the wide table's changes, and return the decoded messages.

    The publisher stops before ``pause_at``, then resumes from its stored state. If the data quality gate fails,
    nothing is published and the result is empty.
    """
    store = Store(spark, target)
    checks_passed = not load_cache(
        Inputs(spark, source), store, window, strict
    ).gate.failed
    if checks_passed:
        for until in (pause_at, None):
            run_change_publisher(
                Inputs(spark, store.path), Store(spark, store.path), until=until
            )
        subscribe_to_topic(spark, store / CHANGES_TOPIC, store.path)
    decoded = messages.decode(Topic(spark, store / CHANGES_TOPIC).read())
    decoded = decoded.select(
        "seq", "event_time", "facility_code", *messages.FACILITY_FIELDS
    )
    return decoded if checks_passed else decoded.limit(0)

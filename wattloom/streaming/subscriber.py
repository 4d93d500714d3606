"""Subscriber that decodes each micro-batch once and merges it into the requested state tables.

State is stored in regular tables, so dashboards can read it at any time. Each update is an
aggregation, so skewed facilities are reduced map-side before the shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, unix_micros

from wattloom import schemas
from wattloom.domain import DAY, HOUR, INTERVAL, MEASURES
from wattloom.functions import times
from wattloom.functions.numbers import total
from wattloom.jobs import job
from wattloom.operators.dedupe import last_per_key
from wattloom.session import run_concurrently, pin
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store, Table
from wattloom.streaming import messages
from wattloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    cached,
    for_each_batch,
    is_batch_committed,
)

HISTORY_INTERVALS = DAY // INTERVAL
# The history table is partitioned by this duration, so a batch rewrites about an eighth of it.
HISTORY_PARTITION_DURATION = 3 * HOUR
_HISTORY_FIELDS = ("network_region", "fueltech_id", *MEASURES)

# Maps each counter to the SQL predicate a decoded message must satisfy to increment it.
_COUNTER_CONDITIONS = {
    "n_messages": "true",
    "n_received": f"status = '{messages.ACCEPTED}'",
    "n_decode_errors": f"status = '{messages.DECODE_ERROR}'",
    "n_no_facility": f"status = '{messages.NO_FACILITY}'",
    "n_bad_time": f"status = '{messages.ACCEPTED}' AND event_time IS NULL",
}

View = Callable[[], DataFrame]


@dataclass(frozen=True)
class StateTableSpec:
    """A state table's name, required message fields, and the function that merges a batch and records progress."""

    table: str
    fields: tuple[str, ...]
    fold: Callable[[Table, DataFrame, dict], None]


def _update_latest(table: Table, decoded: DataFrame, progress: dict) -> None:
    updates = messages.accepted(decoded).selectExpr(
        "facility_code",
        "arrival_no",
        "1L AS n_messages",
        "event_time",
        *messages.FACILITY_FIELDS,
    )
    latest = last_per_key(
        table.read_with(updates),
        ["facility_code"],
        "arrival_no",
        n_messages=F.sum("n_messages"),
    )
    table.replace(latest, **progress)


def _update_history(table: Table, decoded: DataFrame, progress: dict) -> None:
    """Upsert a batch into the history, rewriting only partitions with new rows or evicted timestamps.

    Retained timestamps are stored in the table's progress metadata as epoch microseconds. Once the buffer is full,
    its oldest timestamp never decreases, so evicted rows are never needed again.
    """
    timestamped = decoded.filter("event_time IS NOT NULL")
    updates = timestamped.selectExpr(
        "event_time AS interval_ts", "facility_code", "arrival_no", *_HISTORY_FIELDS
    )
    if not decoded.is_cached:
        updates = pin(updates)
    timestamps_desc = (
        updates.select(unix_micros("interval_ts").alias("instant"))
        .distinct()
        .orderBy(desc("instant"))
    )
    incoming_ts = {ts for (ts,) in timestamps_desc.take(HISTORY_INTERVALS)}
    stored_ts = set(table.progress().get("instants", []))
    retained_ts = set(heapq.nlargest(HISTORY_INTERVALS, stored_ts | incoming_ts))

    affected_partitions = {
        ts // times.to_microseconds(HISTORY_PARTITION_DURATION)
        for ts in (incoming_ts & retained_ts) | (stored_ts - retained_ts)
    }
    recent = table.read_with(updates, affected_partitions).filter(
        unix_micros("interval_ts") >= min(retained_ts, default=0)
    )
    table.replace_periods(
        last_per_key(recent, schemas.WIDE_KEY, "arrival_no"),
        times.period_index("interval_ts", HISTORY_PARTITION_DURATION),
        expired=affected_partitions,
        instants=sorted(retained_ts),
        **progress,
    )


def _update_counters(table: Table, decoded: DataFrame, progress: dict) -> None:
    increments = decoded.selectExpr(
        *[
            f"IF({condition}, 1L, 0L) AS {name}"
            for name, condition in _COUNTER_CONDITIONS.items()
        ],
        "event_time AS last_event_time",
        "event_time AS max_event_time",
        f"IF(status = '{messages.ACCEPTED}', arrival_no, NULL) AS last_arrival_no",
    )
    counters = table.read_with(increments).agg(
        *[total(name).alias(name) for name in _COUNTER_CONDITIONS],
        max_by("last_event_time", "last_arrival_no").alias("last_event_time"),
        F.max("max_event_time").alias("max_event_time"),
        F.max("last_arrival_no").alias("last_arrival_no"),
    )
    table.replace(counters, **progress)


LATEST_STATE = StateTableSpec(
    "latest_by_facility", ("event_time", *messages.FACILITY_FIELDS), _update_latest
)
HISTORY_STATE = StateTableSpec(
    "recent_history", ("event_time", *_HISTORY_FIELDS), _update_history
)
COUNTERS_STATE = StateTableSpec(
    "subscriber_counters", ("event_time",), _update_counters
)


def subscribe(
    deliveries: DataFrame,
    store: Store,
    states: Sequence[StateTableSpec],
    views: Mapping[str, View] | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Update the state tables from each micro-batch, then materialise each view under its name."""
    views = views or {}
    subscriber_name = "+".join([*(state.table for state in states), *views])
    views_refreshed = False

    def update_state(state: StateTableSpec, decoded: DataFrame, batch_id: int) -> None:
        table = store[state.table]
        if not is_batch_committed(table, batch_id):
            state.fold(
                table, decoded, {"batch_id": batch_id, "subscriber": subscriber_name}
            )

    def refresh_views() -> None:
        nonlocal views_refreshed
        run_concurrently(
            store.spark,
            *[lambda view=view: store[view].replace(views[view]()) for view in views],
        )
        views_refreshed = True

    def process_batch(decoded: DataFrame, batch_id: int) -> None:
        first_state, *other_states = states
        with cached(decoded) if other_states else nullcontext():
            # Run the first update alone to populate the cache. Concurrent updates would each decode uncached partitions.
            update_state(first_state, decoded, batch_id)
            run_concurrently(
                store.spark,
                *[
                    partial(update_state, state, decoded, batch_id)
                    for state in other_states
                ],
            )
        refresh_views()

    for state in states:
        if (
            store[state.table].progress().get("subscriber", subscriber_name)
            != subscriber_name
        ):
            raise ValueError(
                f"{store / state.table} is kept by another job; give each job its own target"
            )
    stream = messages.decode(
        deliveries, [field for state in states for field in state.fields]
    )
    for_each_batch(
        stream.drop("received_at", "payload"),
        process_batch,
        store,
        subscriber_name,
        pace,
        keeps=states[0].table,
    )
    if not views_refreshed:
        refresh_views()


def get_station_detail(latest: DataFrame, facility_code: str) -> DataFrame:
    """Return a facility's latest record, or an empty DataFrame if it has sent no messages."""
    return latest.filter(col("facility_code") == facility_code)


def _maintain_state_table(
    state: StateTableSpec,
    spark: SparkSession,
    source: str,
    target: str | None,
    pace: Pace,
) -> DataFrame:
    store = Store(spark, target)
    subscribe(
        Inputs(spark, source).delivery_stream(pace.files_per_batch),
        store,
        [state],
        pace=pace,
    )
    return store[state.table].read()


@job
def stream_latest_by_facility(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    facility_code: str | None = None,
) -> DataFrame:
    """Maintain the latest record per facility by arrival order, regardless of event time.

    All facilities are always stored; ``facility_code`` only filters the returned DataFrame.
    """
    latest = _maintain_state_table(LATEST_STATE, spark, source, target, pace)
    return (
        latest if facility_code is None else get_station_detail(latest, facility_code)
    )


@job
def stream_history_buffer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a rolling history of the latest 288 intervals, with the last record per facility and interval."""
    return _maintain_state_table(HISTORY_STATE, spark, source, target, pace)


@job
def stream_counters(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the subscriber's health metrics: message counts by outcome, and the last and maximum event times."""
    return _maintain_state_table(COUNTERS_STATE, spark, source, target, pace).drop(
        "last_arrival_no"
    )

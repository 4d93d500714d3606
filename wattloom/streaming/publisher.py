"""Publish readings to a topic, either incrementally or as a change feed."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.defaults import INITIAL_PUBLISH_WATERMARK
from wattloom.domain import INTERVAL, MEASURES, utc
from wattloom.functions import times
from wattloom.functions.columns import all_of, alias_columns
from wattloom.jobs import job
from wattloom.operators.dedupe import last_per_key
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.ordering import (
    NumberedRows,
    number_rows,
    with_running_sums,
    with_previous_row,
)
from wattloom.plans.readings import drop_null_keys
from wattloom.session import run_concurrently, pin
from wattloom.sources.files import Journal
from wattloom.sources.inputs import Inputs, create_file_stream_reader
from wattloom.sources.store import Store, TableVersion
from wattloom.sources.topic import Topic
from wattloom.streaming import messages
from wattloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    for_each_range,
    is_batch_committed,
    run,
)

log = logging.getLogger(__name__)

READINGS_TOPIC = "readings_topic"
PUBLISH_WATERMARKS = "publish_marks"
CHANGES_TOPIC = "changes_topic"
LAST_VALUES = "last_published_values"
LATE_READINGS = "late_readings"
# Floating-point sums of unit values depend on summation order. Round them to avoid publishing spurious changes.
SUM_DECIMALS = 6

PUBLICATION_ORDER = [*schemas.WIDE_KEY, "line_no"]
_SERIES_ORDER = ("interval_ts", "line_no")


def _get_current_watermark(watermark_log: Journal, topic: Topic) -> dict:
    """Return the publish watermark. If it has no ``last_event_ts``, all readings are still pending."""
    receipt = topic.receipt()
    try:
        watermark = watermark_log.latest() or {}
        if watermark.get("last_event_ts"):
            utc(watermark["last_event_ts"])
    except (ValueError, TypeError, AttributeError):
        log.warning(
            "the mark in %s is unreadable, so everything is published",
            watermark_log.folder.path,
        )
        watermark = {}
    if "segment" not in watermark:
        # Record the topic's current segment before sending, so a crash right after the send can be detected.
        watermark = {**watermark, "segment": receipt["segment"]}
        watermark_log.add(watermark)
    elif receipt["segment"] > watermark["segment"]:
        watermark = receipt
        watermark_log.add(watermark)
    return watermark


def _is_after_watermark(watermark: dict) -> Column:
    if not watermark.get("last_event_ts"):
        return lit(True)
    event_ts = col("interval_ts")
    watermark_ts = times.instant(utc(watermark["last_event_ts"]))
    if not watermark.get("cut_after"):
        return event_ts > watermark_ts
    code, line_no = watermark["cut_after"]
    after_cutoff = (col("facility_code") > code) | (
        (col("facility_code") == code) & (col("line_no") > line_no)
    )
    return (event_ts >= watermark_ts) & ((event_ts > watermark_ts) | after_cutoff)


def _take_earliest_intervals(readings: DataFrame, n_rows: int) -> DataFrame:
    """Return the earliest whole intervals needed to reach ``n_rows``. The global window has only one row per interval."""
    counts = readings.groupBy(
        times.period_index("interval_ts", INTERVAL).alias("number")
    ).count()
    limit_reached = counts.withColumn(
        "so_far", F.sum("count").over(Window.orderBy("number"))
    ).filter(col("so_far") >= n_rows)
    [(last_interval,)] = limit_reached.agg(F.min("number")).collect()
    if last_interval is None:
        return readings
    return readings.filter(
        col("interval_ts")
        < timestamp_micros(lit((last_interval + 1) * times.to_microseconds(INTERVAL)))
    )


def publish_after_watermark(
    readings: DataFrame, topic: Topic, watermark_log: Journal, limit: int | None = None
) -> int:
    """Publish readings after the watermark in time order, advance the watermark, and return the message count.

    If ``limit`` is reached mid-interval, the watermark records the last row sent so the next run resumes after it.
    """
    pending = drop_null_keys(readings).filter(
        _is_after_watermark(_get_current_watermark(watermark_log, topic))
    )
    if limit is not None:
        pending = _take_earliest_intervals(pending, limit)
    previous_seq = topic.receipt()["last_seq"]
    numbered, max_seq = number_rows(
        pending, PUBLICATION_ORDER, "seq", after=previous_seq
    )
    last_seq = max_seq if limit is None else min(max_seq, previous_seq + limit)
    if last_seq <= previous_seq:
        return 0
    last_row = numbered.filter(col("seq") == last_seq)
    [(last_event_ts, *cutoff_key)] = last_row.select(
        times.iso_text("interval_ts"), "facility_code", "line_no"
    ).collect()
    receipt = topic.send(
        numbered.filter(col("seq") <= last_seq).withColumn(
            "payload", messages.encode_message()
        ),
        last_seq,
        last_event_ts=last_event_ts,
        cut_after=cutoff_key if last_seq < max_seq else None,
        messages=last_seq - previous_seq,
        updated_at=datetime.now(UTC).isoformat(),
    )
    watermark_log.add(receipt)
    return receipt["messages"]


def with_change_flag(
    readings: DataFrame, decimals: int | None = None, sizes: DataFrame | None = None
) -> DataFrame:
    """Add a ``changed`` column, true if a reading is its facility's first or differs from the previous one.

    Pass ``sizes`` (a ``count`` of readings per facility) to avoid an extra scan.
    """

    def comparison_value(name: str) -> Column:
        return col(name) if decimals is None else F.round(name, decimals)

    lagged = with_previous_row(
        readings, ["facility_code"], _SERIES_ORDER, MEASURES, sizes
    )
    is_unchanged = all_of(
        comparison_value(name).eqNullSafe(comparison_value(f"previous.{name}"))
        for name in MEASURES
    )
    return lagged.select(
        *readings.columns, (isnull("previous") | ~is_unchanged).alias("changed")
    )


class ChangeFeed:
    """Publishes changed readings to a topic and tracks each facility's last values.

    Sending a segment commits the batch. The receipt references the matching version of the last-values table,
    so the publisher can recover that state after a crash right after the send.
    """

    def __init__(self, store: Store, decimals: int | None = None):
        self.topic = Topic(store.spark, store / CHANGES_TOPIC)
        self.last_values = store[LAST_VALUES]
        self._late = store[LATE_READINGS]
        self._decimals = decimals
        receipt = self.topic.receipt()
        if receipt.get("batch_id", -1) > self.last_values.progress().get(
            "batch_id", -1
        ):
            self.last_values.publish(TableVersion(**receipt["last_values"]))

    def _in_time(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Return readings after their facility's last processed one. Late readings are stored and logged."""
        if not self.last_values.exists():
            return readings
        position = struct(*_SERIES_ORDER)
        watermarks = broadcast_if_small(
            self.last_values.read().select("facility_code", position.alias("reached"))
        )
        joined = readings.join(watermarks, "facility_code", "left")
        late = joined.filter(position <= col("reached")).select(readings.columns)
        if not is_batch_committed(self._late, batch_id) and (n_late := late.count()):
            log.warning(
                "%d readings landed after later ones were published; see %s",
                n_late,
                self._late.folder.path,
            )
            self._late.append(late, times.utc_date("interval_ts"), batch_id=batch_id)
        return joined.filter(isnull("reached") | (position > col("reached"))).select(
            readings.columns
        )

    def publish(self, readings: DataFrame, batch_id: int) -> None:
        """Publish a batch's changed readings, using each facility's stored last values as the baseline row."""
        if is_batch_committed(self.last_values, batch_id):
            return
        combined = self.last_values.read_with(
            self._in_time(drop_null_keys(readings), batch_id).withColumn(
                "is_new", lit(True)
            )
        )
        previous_seq = self.topic.receipt()["last_seq"]
        # A single pass computes both the last values and the row counts used to detect skewed facilities.
        series = combined.select("facility_code", *_SERIES_ORDER, *MEASURES)
        facilities = pin(
            last_per_key(
                series, ["facility_code"], struct(*_SERIES_ORDER), count=count("*")
            )
        )

        def number_changes() -> NumberedRows:
            changes = with_change_flag(
                combined, self._decimals, sizes=facilities
            ).filter("changed AND is_new")
            return number_rows(
                pin(changes.select(schemas.READING.names)),
                PUBLICATION_ORDER,
                "seq",
                after=previous_seq,
            )

        def stage_last_values() -> tuple[TableVersion, str | None]:
            staged = self.last_values.draft(facilities.drop("count"))
            [(max_event_ts,)] = (
                self.last_values.read(version=staged)
                .agg(times.iso_text(F.max("interval_ts")))
                .collect()
            )
            return staged, max_event_ts

        (numbered, last_seq), (staged, watermark_ts) = run_concurrently(
            combined.sparkSession, number_changes, stage_last_values
        )
        progress = {
            "batch_id": batch_id,
            "last_event_ts": watermark_ts,
            "total_published": last_seq,
        }
        version = replace(staged, progress=progress)
        if last_seq > previous_seq:
            envelopes = numbered.withColumn("payload", messages.encode_message())
            self.topic.send(
                envelopes, last_seq, batch_id=batch_id, last_values=vars(version)
            )
        self.last_values.publish(version)


def _publish_consolidated(
    inputs: Inputs, feed: ChangeFeed, until: datetime | None
) -> None:
    """Publish changes in the stored wide table after the watermark and before ``until``."""
    progress = feed.last_values.progress()
    pending = inputs.readings().filter(_is_after_watermark(progress))
    if until:
        pending = pending.filter(col("interval_ts") < times.instant(until))
    if not pending.isEmpty():
        feed.publish(pending, progress.get("batch_id", -1) + 1)


def run_change_publisher(
    inputs: Inputs,
    store: Store,
    pace: Pace = AVAILABLE_NOW,
    until: datetime | None = None,
) -> Topic:
    """Publish changes from an archive as files arrive, or from a stored wide table after each load."""
    if consolidated := inputs.consolidated():
        feed = ChangeFeed(store, SUM_DECIMALS)
        _publish_consolidated(inputs, feed, until)
        if pace.every:
            writer = (
                create_file_stream_reader(store.spark, None)
                .text(consolidated.records_pattern())
                .writeStream
            )
            run(
                writer.foreachBatch(
                    lambda *_: _publish_consolidated(inputs, feed, until)
                ),
                store,
                "loads",
                pace,
            )
    elif until:
        raise ValueError("only a stored wide table can be published up to a given time")
    else:
        feed = ChangeFeed(store)
        for_each_range(
            inputs.landed_readings(),
            unix_micros("interval_ts"),
            feed.publish,
            store,
            LAST_VALUES,
            pace,
        )
    return feed.topic


def read_sent_messages(topic: Topic, *fields: str) -> DataFrame:
    """Read each message's ``seq``, ``line_no`` and the requested payload fields as published."""
    message = from_json(
        "payload", StructType([schemas.MESSAGE[name] for name in fields])
    )
    return (
        topic.read()
        .withColumn("message", message)
        .select("seq", "line_no", "message.*")
    )


def compute_feed_statistics(readings: DataFrame) -> DataFrame:
    """Count published and skipped readings per interval, with a running total of published readings."""
    interval_counts = (
        with_change_flag(drop_null_keys(readings).select(*PUBLICATION_ORDER, *MEASURES))
        .groupBy("interval_ts")
        .agg(
            *alias_columns(
                n_published=count_if("changed"), n_skipped=count_if(~col("changed"))
            )
        )
    )
    running_totals = with_running_sums(
        interval_counts, ["interval_ts"], round_no=lit(1), total_published="n_published"
    )
    return running_totals.select(
        "interval_ts", "round_no", "n_published", "n_skipped", "total_published"
    )


@job
def publish_new_readings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_mark: datetime | None = INITIAL_PUBLISH_WATERMARK,
    limit: int | None = None,
) -> DataFrame:
    """Publish readings newer than the stored watermark as JSON, in time order and without resending any.

    ``first_mark`` is the initial watermark for a new target. Returns all messages in the target's topic.
    """
    store = Store(spark, target)
    topic = Topic(spark, store / READINGS_TOPIC)
    watermark_log = Journal(spark, store / PUBLISH_WATERMARKS)
    if first_mark and watermark_log.is_empty() and not topic.receipt()["segment"]:
        watermark_log.add({"last_event_ts": first_mark.isoformat(), "segment": 0})
    log.info(
        "published %d messages",
        publish_after_watermark(
            Inputs(spark, source).readings(), topic, watermark_log, limit
        ),
    )
    return read_sent_messages(
        topic, "event_time", "facility_code", "network_id", *messages.FACILITY_FIELDS
    ).drop("line_no")


@job
def publish_change_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    until: datetime | None = None,
) -> DataFrame:
    """Publish only the readings whose power or emissions changed; return them as read back from the topic.

    All available rows are published in time order, regardless of source file. A row that arrives after a newer one
    for its facility was published is written to ``late_readings`` instead. If ``source`` is the target of a load,
    its wide table is published, optionally limited to intervals before ``until``.
    """
    topic = run_change_publisher(
        Inputs(spark, source), Store(spark, target), pace, until
    )
    published = read_sent_messages(topic, "event_time", "facility_code", *MEASURES)
    return published.select(
        "line_no",
        times.parse_instant("event_time").alias("interval_ts"),
        "facility_code",
        *MEASURES,
    )


@job
def change_feed_rounds(spark: SparkSession, source: str) -> DataFrame:
    """Count the readings that the change feed publishes and skips in each interval."""
    return compute_feed_statistics(Inputs(spark, source).readings())

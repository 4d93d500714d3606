"""Streaming output must not depend on batch boundaries, restarts or mid-batch failures."""

import json
import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_delivery,
    entry,
    make_reading,
    records,
    run_sql,
    stopping_before,
    collect_sorted_tuples,
)
from wattloom import schemas
from wattloom.operators import ordering
from wattloom.operators.ordering import number_rows
from wattloom.plans.catalogue import facility_dimension
from wattloom.plans.warehouse import FACTS, warehouse_load
from wattloom.sources.files import Journal
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store
from wattloom.sources.topic import Topic
from wattloom.streaming import (
    accounts,
    live_views,
    monitoring,
    publisher,
    relay,
    subscriber,
)
from wattloom.streaming import records as stored_records
from wattloom.streaming.reconciliation import live_reconciliation
from wattloom.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_quarters(data_dir, name, *sort_keys, scale="sf0.001"):
    table = pq.read_table(data_dir / scale / f"{name}.parquet").sort_by(
        [(key, "ascending") for key in sort_keys]
    )
    chunk_size = -(-table.num_rows // 4)
    return [
        table.slice(start, chunk_size) for start in range(0, table.num_rows, chunk_size)
    ]


@pytest.mark.parametrize(
    "stop_at", [publisher.LAST_VALUES, subscriber.COUNTERS_STATE.table]
)
def test_relay_recovers_from_publisher_or_subscriber_failure(
    spark, data_dir, source, target, stop_at
):
    first_chunk, *remaining_chunks = split_into_quarters(
        data_dir, "facility_readings", "interval_ts", "line_no"
    )
    relay.live_relay(spark, source.add("facility_readings", first_chunk), target)
    for chunk in remaining_chunks:
        source.add("facility_readings", chunk)
    with stopping_before(stop_at, nth=2):
        relay.live_relay(spark, source, target, ONE_FILE_PER_BATCH)
    assert_same_rows(
        relay.live_relay(spark, source, target), run_sql(source, "live_relay")
    )

    store = Store(spark, target)
    changes = run_sql(source, "publish_change_feed")
    assert_same_rows(publisher.publish_change_feed(spark, source, target), changes)
    assert collect_sorted_tuples(
        store[subscriber.COUNTERS_STATE.table].read(), "n_messages", "n_decode_errors"
    ) == [(changes.num_rows, 0)]
    assert collect_sorted_tuples(
        store[subscriber.HISTORY_STATE.table].read(), "count(DISTINCT interval_ts)"
    ) == [(288,)]
    progress = store[publisher.LAST_VALUES].progress()
    max_event_ts = max(
        row["interval_ts"] for row in records(run_sql(source, "compared_readings"))
    )
    assert (progress["total_published"], progress["last_event_ts"]) == (
        changes.num_rows,
        max_event_ts.isoformat(),
    )


def test_change_feed_from_files_in_arrival_order_matches_single_batch(
    spark, data_dir, source, target
):
    for chunk in split_into_quarters(
        data_dir, "facility_readings", "line_no", scale="sf0.01"
    ):
        source.add("facility_readings", chunk)
    with stopping_before(publisher.LAST_VALUES, nth=2):
        relay.live_relay(spark, source, target, ONE_FILE_PER_BATCH)
    assert_same_rows(
        relay.live_relay(spark, source, target), run_sql(source, "live_relay")
    )
    assert_same_rows(
        publisher.publish_change_feed(spark, source, target),
        run_sql(source, "publish_change_feed"),
    )
    assert Topic(spark, f"{target}/{publisher.CHANGES_TOPIC}").receipt()["segment"] == 4
    assert not Store(spark, target)[publisher.LATE_READINGS].exists()


def test_late_reading_is_stored_without_reverting_state(spark, source, target, caplog):
    caplog.set_level(logging.WARNING, "wattloom")
    publisher.publish_change_feed(
        spark, source.add("facility_readings", [make_reading(1, minutes=10)]), target
    )
    source.add(
        "facility_readings",
        [
            make_reading(2, minutes=5, power=99.0),
            make_reading(3, "B"),
            make_reading(4, minutes=15),
        ],
    )
    assert collect_sorted_tuples(
        publisher.publish_change_feed(spark, source, target), "line_no"
    ) == [(1,), (3,)]
    assert collect_sorted_tuples(
        Store(spark, target)[publisher.LATE_READINGS].read(), "line_no", "power_mw"
    ) == [(2, 99.0)]
    assert "1 readings landed after later ones" in caplog.text


def test_change_feed_scans_first_batch_only_twice(spark, source, target):
    source.add(
        "facility_readings",
        [make_reading(i, f"F{i % 3}", i * 5, float(i)) for i in range(30)],
    )
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    feed = publisher.ChangeFeed(Store(spark, target))
    feed.publish(Inputs(spark, source).readings().filter(counting_udf()), 0)
    assert (feed.topic.receipt()["last_seq"], rows_read.value) == (30, 2 * 30)
    assert feed.last_values.read().columns == [
        "facility_code",
        "interval_ts",
        "line_no",
        "power_mw",
        "emissions_tco2e",
    ]


def test_relay_splits_skewed_facility_with_null_and_duplicate_rows(
    spark, source, target, as_if_large
):
    hot_key_rows = [make_reading(i, "A", i // 2 * 5, float(i // 3)) for i in range(40)]
    edge_cases = [
        make_reading(50, None),
        make_reading(51, ""),
        make_reading(52, "B", interval_ts=None),
        make_reading(53, "B", power=None),
    ]
    with patch.object(
        ordering, "_previous_across_ranges", wraps=ordering._previous_across_ranges
    ) as split_spy:
        for rows in (
            [],
            hot_key_rows[:20] + edge_cases + edge_cases,
            [*hot_key_rows[20:], make_reading(54, "B", 5, float("nan"))],
        ):
            state_df = relay.live_relay(
                spark, source.add("facility_readings", rows), target
            )
    assert split_spy.call_count == 2
    assert collect_sorted_tuples(
        state_df, "facility_code", "n_received", "power_mw"
    ) == [("A", 14, 13.0), ("B", 1, None)]


def test_additional_state_updates_start_after_batch_is_decoded(spark, source, target):
    source.add("live_messages", [make_delivery(i, minutes=i * 5) for i in range(30)])
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_at_start = []
    counting_udf = udf(lambda payload: rows_read.add(1) or payload, "string")
    deliveries_df = (
        Inputs(spark, source)
        .delivery_stream()
        .withColumn("payload", counting_udf("payload"))
    )
    probe = subscriber.StateTableSpec(
        "probe", (), lambda *_: rows_read_at_start.append(rows_read.value)
    )
    subscriber.subscribe(
        deliveries_df,
        Store(spark, target),
        [subscriber.LATEST_STATE, subscriber.HISTORY_STATE, probe],
    )
    assert (rows_read_at_start, rows_read.value) == ([30], 30)


@pytest.mark.parametrize("beside, copies", [([subscriber.COUNTERS_STATE], 0), ([], 1)])
def test_history_materializes_batch_only_if_not_cached(
    spark, source, target, beside, copies
):
    valid_rows = [
        make_delivery(1),
        make_delivery(2, power=99.0),
        make_delivery(3, "B", 5, None),
    ]
    invalid_rows = [
        make_delivery(4, None),
        make_delivery(5, ""),
        make_delivery(6, event_time=None),
        make_delivery(7) | {"payload": None},
    ]
    deliveries_df = Inputs(
        spark, source.add("live_messages", valid_rows + invalid_rows + valid_rows)
    ).delivery_stream()
    store = Store(spark, target)
    with patch.object(subscriber, "pin", wraps=subscriber.pin) as pin_spy:
        subscriber.subscribe(deliveries_df, store, [subscriber.HISTORY_STATE, *beside])
    history = collect_sorted_tuples(
        store[subscriber.HISTORY_STATE.table].read(),
        "interval_ts",
        "facility_code",
        "arrival_no",
        "power_mw",
    )
    assert history == [(timestamp_at(0), "A", 2, 99.0), (timestamp_at(5), "B", 3, None)]
    assert pin_spy.call_count == copies


def test_out_of_order_delivery_corrects_hourly_totals(spark, source, target):
    first_batch = [
        make_delivery(5, power=120.0, network_region="SA1"),
        make_delivery(6, "B", 55, 24.0),
        make_delivery(7, minutes=60),
    ]
    source.add("live_messages", first_batch).add(
        "live_messages", [make_delivery(3, power=60.0), make_delivery(8, "C", 65)]
    )
    source.add("live_messages", [make_delivery(1), make_delivery(4, power=240.0)])
    with stopping_before(accounts.COUNTED_READINGS, nth=2):
        accounts.stream_hourly_region_totals(spark, source, target, ONE_FILE_PER_BATCH)
    hourly_df = accounts.stream_hourly_region_totals(
        spark, source, target, ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(hourly_df) == [
        (timestamp_at(0), "NSW1", 2, 3.0, 2.0),
        (timestamp_at(60), "NSW1", 2, 2.0, 2.0),
    ]


def test_write_back_follows_arrival_order_and_restores_facts_after_reload(
    spark, source, target
):
    source.add("facility_catalogue", [entry(1, "B")]).add(
        "facility_readings", [make_reading(1, "B")]
    )
    source.add(
        "live_messages", [make_delivery(3, "B", 5, 120.0), make_delivery(4, "B", 10)]
    )
    source.add("live_messages", [make_delivery(1, "B", 0), make_delivery(2, "B", 5)])
    inserted_df = accounts.stream_write_back(spark, source, target, ONE_FILE_PER_BATCH)
    assert collect_sorted_tuples(inserted_df) == [
        (2, 1, timestamp_at(5), 12.0, 1.0),
        (3, 1, timestamp_at(10), 12.0, 1.0),
    ]

    warehouse_load(spark, source.add("facility_catalogue", [entry(2, "A")]), target)
    restored_df = accounts.stream_write_back(spark, source, target)
    assert collect_sorted_tuples(restored_df) == [
        (2, 2, timestamp_at(5), 12.0, 1.0),
        (3, 2, timestamp_at(10), 12.0, 1.0),
    ]
    assert collect_sorted_tuples(live_reconciliation(spark, source, target)) == [
        ("B", timestamp_at(0).date(), 1, 0, 2, 0, 0.0, 0.0)
    ]


def test_write_back_restarts_after_concurrent_reload(
    spark, source, target, monkeypatch
):
    source.add("facility_catalogue", [entry(1, "B")]).add("facility_readings", [])
    source.add("live_messages", [make_delivery(1, "B", 0)]).add(
        "live_messages", [make_delivery(2, "B", 5)]
    )

    def write_back_and_reload(*args):
        monkeypatch.undo()
        accounts.write_back(*args)
        warehouse_load(spark, source.add("facility_catalogue", [entry(2, "A")]), target)

    monkeypatch.setattr(accounts, "write_back", write_back_and_reload)
    inserted_df = accounts.stream_write_back(spark, source, target, ONE_FILE_PER_BATCH)
    assert collect_sorted_tuples(
        inserted_df, "obs_id", "facility_id", "interval_ts"
    ) == [(1, 2, timestamp_at(0)), (2, 2, timestamp_at(5))]


def test_decoder_accepts_only_a_single_complete_json_object(spark, source):
    # Synthetic payloads that try to escape the JSON wrapper used during parsing.
    valid_json = '{"facility_code":"A"}'
    malformed = [
        valid_json + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} junk',
            ",{}]} junk",
            "]}",
            "," + valid_json,
        )
    ]
    malformed += ['1],"items":[' + valid_json, '{"facility_code":"A","lat":NaN}']
    payloads = [*malformed, '{"facility_code":"A","x":' + "1" * 1200 + "}"]
    source.add(
        "live_messages",
        [make_delivery(i) | {"payload": payload} for i, payload in enumerate(payloads)],
    )
    decoded = collect_sorted_tuples(
        stored_records.stream_decode_messages(spark, source), "arrival_no", "status"
    )
    assert [status for _, status in decoded] == ["decode_error"] * len(malformed) + [
        "accepted"
    ]


def test_landing_files_are_ingested_once_regardless_of_age(
    spark, data_dir, source, target
):
    dataset_dir = data_dir / "sf0.01"
    source.add(
        "facility_catalogue", pq.read_table(dataset_dir / "facility_catalogue.parquet")
    )
    files = pq.read_table(dataset_dir / "series_payloads.parquet").to_pylist()
    for i, file in enumerate(files):
        source.write(f"series_payloads/{file['file_name']}", file["body"])
        if i == 9:
            accounts.stream_payload_ingest(spark, source, target)
        os.utime(
            f"{source}/series_payloads/{file['file_name']}",
            (10**9, 10**9) if i > 9 else None,
        )
    with stopping_before(accounts.INGESTED_SUMS, nth=2):
        accounts.stream_payload_ingest(
            spark, source, target, pace=Pace(files_per_batch=15)
        )
    assert_same_rows(
        accounts.stream_payload_ingest(spark, source, target),
        run_sql(dataset_dir, "stream_payload_ingest"),
    )
    assert Store(spark, target)[accounts.UNREADABLE_FILES].read().count() == 1


def test_rejected_payloads_are_preserved_across_restarts(spark, source, target):
    stored_records.stream_decode_messages(
        spark, source.add("live_messages", [make_delivery(1)]), target
    )
    # The malformed payload is synthetic.
    source.add(
        "live_messages",
        [
            make_delivery(2) | {"payload": '{"facility_code": "A", '},
            make_delivery(3) | {"payload": "{}"},
        ],
    )
    assert stored_records.stream_decode_messages(spark, source, target).count() == 3
    assert collect_sorted_tuples(
        spark.read.parquet(f"{target}/{stored_records.DECODED_TABLE}"),
        "status",
        "payload",
    ) == [
        ("accepted", None),
        ("decode_error", '{"facility_code": "A", '),
        ("no_facility", "{}"),
    ]


def test_lag_monitor_recovers_from_failure(spark, source, target):
    monitoring.stream_delivery_lag(
        spark,
        source.add("live_messages", [make_delivery(1), make_delivery(2, minutes=60)]),
        target,
    )
    source.add(
        "live_messages", [make_delivery(3, published_at=timestamp_at(-9).isoformat())]
    )
    with stopping_before(monitoring.DELIVERY_LAG):
        monitoring.stream_delivery_lag(spark, source, target)
    hourly_df = monitoring.stream_delivery_lag(spark, source, target)
    metrics = collect_sorted_tuples(
        hourly_df, "hour_start", "n_messages", "n_late", "max_lag_ms"
    )
    assert metrics == [(timestamp_at(0), 2, 1, 6e5), (timestamp_at(60), 1, 0, 6e4)]


def test_state_is_readable_while_stream_ingests_new_files(spark, source, target):
    counters = Store(spark, target)[subscriber.COUNTERS_STATE.table]

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while counters.progress().get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)
        return collect_sorted_tuples(counters.read(), "n_messages")

    source.add("live_messages", [make_delivery(1)])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            subscriber.stream_counters, spark, source, target, Pace(every="1 second")
        )
        try:
            assert wait_for_batch(0) == [(1,)]
            source.add("live_messages", [make_delivery(2), make_delivery(3)])
            assert wait_for_batch(1) == [(3,)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(stream_future.result(), "n_messages") == [(3,)]


def test_stream_handles_extreme_timestamps(spark, source):
    extreme_timestamps = ["0001-01-01T00:00:00+10:00", "9999-12-31T23:00:00-10:00"]
    for first_arrival_no in (1, 3):
        source.add(
            "live_messages",
            [
                make_delivery(i, event_time=ts)
                for i, ts in enumerate(extreme_timestamps, first_arrival_no)
            ],
        )
    hourly_df = accounts.stream_hourly_region_totals(
        spark, source, pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(hourly_df, "n_readings") == [(1,), (1,)]


def test_enrichment_handles_missing_market_data(spark, source):
    enriched_df = stored_records.stream_market_enrichment(
        spark, source.add("live_messages", [make_delivery(1)])
    )
    assert collect_sorted_tuples(enriched_df) == [
        (1, "A", "NSW1", timestamp_at(0), None, None, None, None, None)
    ]


def test_live_views_apply_filters_and_prefer_stored_facility_dimension(
    spark, source, target, tmp_path
):
    previous_source = type(source)(tmp_path).add(
        "facility_catalogue", [entry(1, "A", location={"lat": -20.0, "lon": 140.0})]
    )
    facility_dimension(spark, previous_source, target)
    deliveries = [
        make_delivery(1, lat=None),
        make_delivery(2, "B", fueltech_id="wind"),
        make_delivery(3, "C", network_region="SA1"),
    ]
    source.add("live_messages", deliveries)
    snapshot_df = live_views.live_map_snapshot(
        spark, source, target, regions=["NSW1"], technologies=["coal_black"]
    )
    assert collect_sorted_tuples(
        snapshot_df, "facility_code", "lat", "lon", "from_catalogue"
    ) == [("A", -20.0, 140.0, True)]
    latest_df = Store(spark, target)[subscriber.LATEST_STATE.table].read()
    assert collect_sorted_tuples(
        subscriber.get_station_detail(latest_df, "B"), "arrival_no"
    ) == [(2,)]
    assert collect_sorted_tuples(
        subscriber.stream_latest_by_facility(spark, source, facility_code="C"),
        "arrival_no",
    ) == [(3,)]


def test_publisher_with_limit_publishes_exactly_once(spark, source, target):
    rows = [
        make_reading(i, code, minutes)
        for i, (code, minutes) in enumerate(zip("BAABCA", [0, 0, 0, 5, 0, 5]))
    ]
    source.add("facility_readings", [*rows, make_reading(9, minutes=-1440)])
    with stopping_before(publisher.PUBLISH_WATERMARKS, nth=2):
        publisher.publish_new_readings(spark, source, target, limit=1)
    published_counts = [
        publisher.publish_new_readings(spark, source, target, limit=2).count()
        for _ in range(4)
    ]
    assert published_counts == [3, 5, 6, 6]
    assert_same_rows(
        publisher.publish_new_readings(spark, source, target),
        run_sql(source, "publish_new_readings"),
    )
    watermark = Journal(spark, f"{target}/{publisher.PUBLISH_WATERMARKS}").latest()
    assert (
        watermark["last_event_ts"],
        watermark["messages"],
        watermark["last_seq"],
    ) == (timestamp_at(5).isoformat(), 1, 6)
    assert watermark["updated_at"]


def test_publisher_with_limit_sorts_only_required_intervals(spark, source, monkeypatch):
    source.add(
        "facility_readings",
        [make_reading(i, "ABC"[i % 3], 5 * (i // 3)) for i in range(300)],
    )
    sorted_row_counts = []

    def number_rows_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args, **kwargs)

    monkeypatch.setattr(publisher, "number_rows", number_rows_spy)
    assert publisher.publish_new_readings(spark, source, limit=4).count() == 4
    assert sorted_row_counts == [6]


@pytest.mark.parametrize("damage", ["not JSON", '{"last_event_ts": "soon"}', "[1]"])
def test_corrupt_watermark_publishes_all_readings(spark, source, target, damage):
    source.add(
        "facility_readings",
        [make_reading(1, minutes=-9999, power=float("inf"), facility_name=None)],
    )
    topic = Topic(spark, f"{target}/topic")
    watermarks = Journal(spark, f"{target}/marks")
    watermarks.add({"last_event_ts": timestamp_at(0).isoformat()})
    # Overwriting the first record also invalidates its checksum; the other cases are added as new records.
    Path(f"{target}/marks/{1 if damage == 'not JSON' else 2:012d}.json").write_text(
        damage
    )
    assert (
        publisher.publish_after_watermark(
            Inputs(spark, source).readings(), topic, watermarks
        )
        == 1
    )
    message = json.loads(topic.read().first().payload)
    assert list(message) == schemas.MESSAGE.names
    assert (message["power_mw"], message["facility_name"], message["interval"]) == (
        None,
        None,
        "5m",
    )

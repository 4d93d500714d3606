"""Tests for reading raw input formats and publishing tables."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, raise_error, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    timestamp_at,
    entry,
    make_reading,
    records,
    run_sql,
    settings,
    stopping_before,
    table,
    collect_sorted_tuples,
)
from wattloom.functions.times import utc_date
from wattloom.operators.ordering import number_rows
from wattloom.plans.catalogue import catalogue_units
from wattloom.plans.census import census_explorer
from wattloom.plans.housekeeping import stored_folders
from wattloom.plans.market import market_ingest, market_staging
from wattloom.plans.readings import readings_csv_round_trip
from wattloom.plans.responses import fetch_gap_plan, payload_observations
from wattloom.sources import store as store_module
from wattloom.sources.files import RETAINED_VERSIONS
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import MissingTableError, Store
from wattloom.streaming.accounts import UNREADABLE_FILES, stream_payload_ingest


def test_reads_catalogue_from_json_document(spark, source):
    entries = [
        {
            "facility_code": "A",
            "location": {"lat": 0, "latitude": -33},
            "units": [{"code": "A1"}, {"code": "A2"}],
        },
        {"name": "without a code"},
        {"code": "B", "network_id": ""},
    ]
    source.write("facility_catalogue.json", json.dumps({"data": entries}, indent=2))
    assert collect_sorted_tuples(
        catalogue_units(spark, source),
        "entry_no",
        "unit_no",
        "unit_code",
        "lat",
        "network_id",
    ) == [
        (1, 1, "A1", -33.0, "NEM"),
        (1, 2, "A2", -33.0, "NEM"),
        (3, 0, None, None, "NEM"),
    ]


@pytest.mark.parametrize(
    "job, cache",
    [
        (payload_observations, "series_payloads"),
        (fetch_gap_plan, "series_payloads"),
        (market_ingest, "market_payloads"),
    ],
)
def test_reads_cache_from_folder_of_json_files(spark, data_dir, source, job, cache):
    parquet_dir = data_dir / "sf0.01"
    source.add(
        "facility_catalogue", pq.read_table(parquet_dir / "facility_catalogue.parquet")
    )
    for file in pq.read_table(parquet_dir / f"{cache}.parquet").to_pylist():
        source.write(f"{cache}/{file['file_name']}", file["body"])
    assert_same_rows(job(spark, source), run_sql(parquet_dir, job.__name__))


def test_fetch_plan_is_empty_once_planned_files_exist(spark, source):
    source.add("facility_catalogue", [entry(i, f"F{i:02d}") for i in range(26)])
    plan = records(fetch_gap_plan(spark, source))
    assert (
        sorted(len(request["facility_codes"]) for request in plan) == [1] * 4 + [25] * 4
    )
    for i, request in enumerate(plan):
        source.write(f"series_payloads/{request['file_name']}", "{}" * (i % 3))
    assert fetch_gap_plan(spark, source).isEmpty()


def test_empty_cache_files_are_reported_as_unreadable(spark, source, target, caplog):
    caplog.set_level(logging.WARNING, "wattloom")
    file_name = "batch_000__20260417_20260424.json"
    source.add("facility_catalogue", [entry(1, "A")]).write(
        f"series_payloads/{file_name}", ""
    )
    assert payload_observations(spark, source).isEmpty()
    assert f"1 unreadable files, such as {file_name}" in caplog.text
    for _ in range(2):
        assert stream_payload_ingest(spark, source, target).isEmpty()
    assert collect_sorted_tuples(Store(spark, target)[UNREADABLE_FILES].read()) == [
        (file_name,)
    ]


def test_reads_catalogue_from_folder_of_json_documents(spark, source):
    for page, codes in enumerate(["BA", "C"]):
        source.write(
            f"facility_catalogue.json/{page}.json",
            json.dumps({"data": [{"code": code} for code in codes]}),
        )
    assert collect_sorted_tuples(
        Inputs(spark, source).catalogue(), "entry_no", "code"
    ) == [(1, "B"), (2, "A"), (3, "C")]


@pytest.mark.parametrize(
    "note, is_split", [('a ""quoted"", note', True), ("two\nlines", False)]
)
def test_csv_is_split_across_tasks_unless_multiline(spark, source, note, is_split):
    source.write(
        "unit_observations.csv",
        "unit_code,value\n" + "".join(f'U{i},"{note}"\n' for i in range(2000)),
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = (
            Inputs(spark, source)
            .observations()
            .withColumn("task", spark_partition_id())
        )
        actual = collect_sorted_tuples(
            df,
            "count(DISTINCT unit_code)",
            "collect_set(value)",
            "count(DISTINCT task) > 1",
        )
    assert actual == [(2000, [note.replace('""', '"')], is_split)]


def test_market_staging_accepts_missing_input_or_csv_without_demand(spark, source):
    assert market_staging(spark, source).isEmpty()
    lines = [
        "network_region,price,interval_ts",
        "NEM,2,2026-04-02 10:05:00+10:00",
        "NEM,,2026-04-02T00:00:00Z",
    ]
    lines += ["NEM,NaN,2026-04-02T00:00:00Z", "NEM,-1,2026-04-02T00:00:00"]
    source.write("market_series.csv", "\r\n".join(lines))
    assert collect_sorted_tuples(market_staging(spark, source)) == [
        (1, timestamp_at(5), "NEM", 2, 2.0, None),
        (4, timestamp_at(0), "NEM", 1, -1.0, None),
    ]


def test_census_explorer_accepts_missing_or_precomputed_census(spark, source):
    assert census_explorer(spark, source).isEmpty()
    source.write(
        "station_census.csv",
        "station_id,state,primary_fuel,production_mwh\n1,NT,Gas,\n2,NSW,Wind,324\n",
    )
    assert collect_sorted_tuples(
        census_explorer(spark, source), "station_id", "marker_size"
    ) == [(2, 5.0)]
    assert collect_sorted_tuples(
        census_explorer(spark, source, states=(), fuels=()), "position", "station_id"
    ) == [(1, 2), (2, 1)]


def test_csv_export_is_sorted_with_utc_timestamps_and_header_is_validated(
    spark, source, target
):
    source.add(
        "facility_readings",
        [
            make_reading(1, "B", 5),
            make_reading(2, "B", 0, power=0.1 + 0.2),
            make_reading(3, "A", 5),
        ],
    )
    assert collect_sorted_tuples(
        readings_csv_round_trip(spark, source, target), "power_mw"
    )[0] == (0.1 + 0.2,)
    [export_path] = Path(target).rglob("part-*.csv")
    header, *lines = export_path.read_text().splitlines()
    expected_keys = [
        f"2026-04-02T00:0{minute}:00.000000+00:00,{code}"
        for minute, code in ("0B", "5A", "5B")
    ]
    assert [line[:34] for line in lines] == expected_keys
    export_path.with_name("part-swapped.csv").write_text(
        "\n".join([header.replace("lat,lon", "lon,lat"), *lines])
    )
    with pytest.raises(Exception, match="header"):
        Store(spark, target)["consolidated_csv"].read().collect()


def test_failed_write_preserves_previous_table_version(spark, target):
    numbers_table = Store(spark, target + " [odd] {name}")["numbers"]
    with pytest.raises(MissingTableError):
        numbers_table.read()
    numbers_table.replace(spark.range(3), step=1)
    with stopping_before("numbers"):
        numbers_table.replace(spark.range(5), step=2)
    with pytest.raises(Exception, match="lost"):
        numbers_table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("lost")).alias("id")
            )
        )
    assert (numbers_table.read().count(), numbers_table.progress()) == (3, {"step": 1})


def test_task_retries_during_write_cause_no_gaps_or_duplicates(
    spark, target, as_if_large
):
    def fail_odd_partitions_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise RuntimeError("lost by the test")

    numbered_df = number_rows(
        spark.range(5000, numPartitions=7), [desc("id")], "no"
    ).rows
    stored_df = Store(spark, target)["numbers"].replace(
        numbered_df.mapInArrow(fail_odd_partitions_once, numbered_df.schema)
    )
    assert len(stored_df.inputFiles()) > 1
    assert collect_sorted_tuples(stored_df) == [
        (row_no, 5000 - row_no) for row_no in range(1, 5001)
    ]


def test_retention_removes_only_old_versions_written_by_current_run(spark, target):
    previous_run_df = Store(spark, target)["numbers"].replace(spark.range(1))
    numbers_table = Store(spark, target)["numbers"]
    for row_count in range(RETAINED_VERSIONS + 2):
        numbers_table.replace(spark.range(row_count, numPartitions=1))
    assert len(list(Path(target, "numbers").glob("rows-*"))) == RETAINED_VERSIONS + 1
    assert (
        len(list(Path(target, "numbers/_versions").glob("*.json")))
        == RETAINED_VERSIONS + 1
    )
    assert (previous_run_df.count(), numbers_table.read().count()) == (
        1,
        RETAINED_VERSIONS + 1,
    )


def test_stored_folders_are_readable_by_external_tools(spark, target):
    for row_count in (1, 2):
        Store(spark, target)["numbers"].replace(spark.range(row_count))
    folders = collect_sorted_tuples(stored_folders(spark, target), "is_current", "path")
    assert [
        (is_current, pq.read_table(path).num_rows) for is_current, path in folders
    ] == [(False, 1), (True, 2)]


def test_append_compacts_fragmented_date_partition(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PERIOD", 3)
    events_table = Store(spark, target)["events"]
    for batch_id, minutes in enumerate([-5, 0, 5, 10]):
        events_table.append(
            table(spark, "t timestamp", [(timestamp_at(minutes),)]),
            utc_date("t"),
            batch_id=batch_id,
        )
    assert (len(events_table.current().folders), events_table.progress()) == (
        2,
        {"batch_id": 3},
    )
    assert collect_sorted_tuples(events_table.read(["2026-04-02"])) == [
        (timestamp_at(0),),
        (timestamp_at(5),),
        (timestamp_at(10),),
    ]


def test_append_avoids_frequent_recompaction(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PERIOD", 2)
    events_table = Store(spark, target)["events"]
    folder_counts = []
    for minutes in range(4):
        events_table.append(
            table(spark, "t timestamp", [(timestamp_at(minutes),)]), utc_date("t")
        )
        folder_counts.append(len(events_table.current().folders))
    assert (folder_counts, events_table.read().count()) == ([1, 1, 2, 1], 4)


def test_merge_rewrites_only_matching_folders_and_combines_only_incoming_keys(
    spark, target
):
    sums_table = Store(spark, target)["sums"]
    combined_rows = []

    def sum_by_key(df):
        combined_rows.extend(collect_sorted_tuples(df, "k", "n"))
        return df.groupBy("t", "k").agg(F.sum("n").alias("n"))

    def merge(*keys):
        updates_df = table(
            spark,
            "t timestamp, k int, n long",
            [(timestamp_at(0), key, 1) for key in keys],
        )
        return sums_table.merge(updates_df, ["t", "k"], sum_by_key, utc_date("t"))

    assert merge(1, 2) == 0
    initial_files = sums_table.read().inputFiles()
    assert (merge(3, 4), merge(4, 5)) == (0, 1)
    assert collect_sorted_tuples(sums_table.read(), "k", "n") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 1),
    ]
    assert combined_rows == [(4, 1), (4, 1), (5, 1)] and set(initial_files) < set(
        sums_table.read().inputFiles()
    )

"""Tests for the loading jobs: stored output, logging, failure handling and recovery."""

import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get, lit

from tests.odd_rows import write_edge_case_rows
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    entry,
    make_reading,
    response,
    run_sql,
    settings,
    stopping_before,
    collect_sorted_tuples,
    unit,
)
from wattloom import cli, schemas
from wattloom.defaults import ARCHIVE_WINDOW
from wattloom.domain import utc
from wattloom.operators.lookup import BROADCAST_LIMIT_SETTING
from wattloom.plans import catalogue, marts, quality, refresh, warehouse
from wattloom.plans.observations import consolidate_observations, observation_drop_audit
from wattloom.plans.quality import DataQualityError
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import MissingTableError, StaleTableError, Store

NOON = "2026-04-20T12:00:00+10:00"


def cache_file_path(batch_no: int) -> str:
    return f"series_payloads/batch_{batch_no:03d}__20260417_20260424.json"


@pytest.fixture
def cache(source):
    """Create two facilities (one without coordinates) and a cached response for their units and an unknown unit."""
    coal_units = [unit(code, "coal_black", 500.0) for code in ("A1", "A2")]
    source.add(
        "facility_catalogue",
        [entry(1, "A", *coal_units), entry(2, "B", unit("B1"), location=None)],
    )
    power = {
        "A1": [[NOON, 100]],
        "A2": [[NOON, "150"]],
        "B1": [[NOON, -5]],
        "STRAY": [[NOON, 1]],
    }
    return source.write(
        cache_file_path(0),
        response(power=power, emissions={"A1": [[NOON, 80]], "A2": [[NOON, 120]]}),
    )


@pytest.fixture
def archive(source):
    source.add(
        "facility_catalogue", [entry(1, "A", unit("A1")), entry(2, "B", unit("B1"))]
    )
    readings = [
        make_reading(1),
        make_reading(2, "B"),
        make_reading(3, minutes=1440),
        make_reading(4, power=0.0),
    ]
    return source.add("facility_readings", readings)


def list_paths(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_consolidation_sums_units_and_stores_dropped_rows_unchanged(
    spark, cache, target
):
    fields = ("interval_ts", "unit_code", "metric", "value")
    rows = [
        ("2026-05-12T10:00:00+10:00", "A1", "POWER", "100"),
        ("2026-05-12T00:00:00Z", "A2", "power_mw", " 150 "),
        ("2026-05-12T00:00:00", "A2", "co2_emissions", "80"),
        ("2026-05-19T00:00:00Z", "A1", "power", " 7"),
    ]
    cache.add(
        "unit_observations", [dict(zip(fields, row), facility_code="A") for row in rows]
    )
    wide_df = consolidate_observations(spark, cache, target)
    assert collect_sorted_tuples(wide_df) == [
        (
            utc("2026-05-12"),
            "A",
            "A Farm",
            "NSW1",
            "coal_black",
            1000.0,
            -33.0,
            151.0,
            250.0,
            80.0,
        )
    ]
    audit_df = observation_drop_audit(spark, cache, target)
    assert collect_sorted_tuples(audit_df) == [
        ("A", "kept", 3, 0.75),
        ("A", "outside_window", 1, 0.25),
    ]
    assert (
        collect_sorted_tuples(
            Store(spark, target)["dropped_observations"].read(), *fields
        )
        == rows[3:]
    )


def test_cache_load_builds_facts_and_logs_skipped_inputs(spark, cache, target, caplog):
    caplog.set_level(logging.INFO, "wattloom")
    cache.write(cache_file_path(1), '{"data": [')  # Deliberately truncated JSON
    facts_df = refresh.raw_to_warehouse(spark, cache, target)
    assert collect_sorted_tuples(
        facts_df,
        "obs_id",
        "facility_code",
        "power_mw",
        "emissions_tco2e",
        "lat",
        "geocode_source",
    ) == [
        (1, "A", 250.0, 200.0, -33.0, "api"),
        (2, "B", -5.0, None, -32.16, "region_centroid"),
    ]
    assert "1 unreadable files, such as batch_001" in caplog.text
    assert "1 unit codes without a facility, such as STRAY" in caplog.text
    assert "'market_price_demand': 0" in caplog.text


def test_quality_gate_failure_leaves_stored_tables_unchanged(
    spark, cache, target, capsys
):
    refresh.raw_to_warehouse(spark, cache, target)
    paths_before = list_paths(target)
    cache.write(cache_file_path(1), response(emissions={"B1": [[NOON, -1]]}))
    assert refresh.raw_to_warehouse(spark, cache, target).isEmpty()
    assert (
        cli.main(
            [
                "raw_to_warehouse",
                cache,
                "--target",
                target,
                "--window",
                "2026-04-17/2026-04-24",
            ]
        )
        == 1
    )
    assert "the quality gate failed: emissions_non_negative" in capsys.readouterr().err
    assert list_paths(target) == paths_before

    assets = collect_sorted_tuples(refresh.full_refresh(spark, cache, target))
    assert [asset for asset in assets if asset[1:] != ("skipped", None)] == [
        ("catalogue_units", "built", 3)
    ]
    store = Store(spark, target)
    assert collect_sorted_tuples(
        store["gate_report"].read().filter("NOT passed"), "check_name"
    ) == [("emissions_non_negative",)]
    assert collect_sorted_tuples(store[warehouse.FACTS].read(), "emissions_tco2e") == [
        (None,),
        (200.0,),
    ]


def test_interrupted_refresh_recovers_on_rerun(spark, cache, target):
    with stopping_before(marts.FACT_MART):
        refresh.full_refresh(spark, cache, target)
    row_counts = dict(
        collect_sorted_tuples(
            refresh.full_refresh(spark, cache, target), "asset", "n_rows"
        )
    )
    assert [row_counts[asset] for asset in refresh.ASSETS] == [
        3,
        2,
        2,
        2,
        2,
        0,
        2,
        2,
        2,
        1,
        2,
    ]
    store = Store(spark, target)
    assert {name: store[name].read().count() for name in refresh.ASSETS} == row_counts
    assert collect_sorted_tuples(
        store["test_results"].read(), "count(*)", "every(passed)"
    ) == [(39, True)]
    metadata_df = store["run_metadata"].read().filter("asset = 'consolidated'")
    assert collect_sorted_tuples(
        metadata_df, "n_facilities", "cached_files", "window_start"
    ) == [(2, 1, utc("2026-04-17"))]


def test_quality_gate_passes_valid_rows_and_reports_missing_columns(
    spark, source, tmp_path
):
    source.add("facility_readings", [make_reading(1), make_reading(2, "B", power=-5.0)])
    assert collect_sorted_tuples(
        quality.quality_gate(spark, source, strict=True), "count(*)", "every(gate_ok)"
    ) == [(9, True)]

    incomplete_source = type(source)(tmp_path).add(
        "facility_readings",
        pa.Table.from_pylist([make_reading(1)]).drop(["fueltech_id"]),
    )
    failed_df = quality.quality_gate(spark, incomplete_source).filter("NOT passed")
    assert collect_sorted_tuples(failed_df, "detail") == [
        ("1 missing columns fueltech_id",)
    ]
    with pytest.raises(DataQualityError, match="schema_columns_present"):
        quality.quality_gate(spark, incomplete_source, strict=True)


def test_quality_gate_parses_string_timestamps(spark, archive):
    ts_strings = lit(
        [
            "2026-04-02T10:00:00+10:00",
            "soon",
            "2026-04-03T00:00:00",
            "2026-04-02T00:00:00Z",
        ]
    )
    wide_df = (
        Inputs(spark, archive)
        .readings()
        .withColumn("interval_ts", get(ts_strings, col("line_no").cast("int") - 1))
    )
    assert quality.run_quality_gate(wide_df, ARCHIVE_WINDOW).failed == [
        "no_null_keys",
        "unique_grain",
        "timestamps_in_window",
    ]


def test_quality_gate_fails_fast_on_empty_table(spark, source):
    report_df = quality.quality_gate(spark, source.add("facility_readings", []))
    assert collect_sorted_tuples(report_df, "check_name", "passed") == [
        ("row_count_positive", False),
        ("schema_columns_present", True),
    ]


def test_quality_gate_counts_all_violations_and_quarantine_removes_them(
    spark, source, target
):
    write_edge_case_rows(source)
    report_df = quality.quality_gate(spark, source)
    assert_same_rows(
        report_df.select("check_name", "violations"), run_sql(source, "gate_violations")
    )
    quarantined_df = quality.readings_quarantine(spark, source, target)
    clean_df = Store(spark, target)["clean_readings"].read()
    assert quality.run_quality_gate(clean_df, ARCHIVE_WINDOW).failed == []
    line_numbers = collect_sorted_tuples(clean_df, "line_no") + collect_sorted_tuples(
        quarantined_df, "line_no"
    )
    assert sorted(line_numbers) == collect_sorted_tuples(
        Inputs(spark, source).readings(), "line_no"
    )


def test_load_with_duplicate_keys_is_not_published(spark, archive, target):
    store = Store(spark, target)
    tables = warehouse.load_archive(Inputs(spark, archive), store)
    duplicated_df = tables[warehouse.FACTS].union(tables[warehouse.FACTS])
    with pytest.raises(
        DataQualityError,
        match=r"unique\(facility_power_emissions.facility_id\+interval_ts\)",
    ):
        warehouse.store_warehouse(store, tables | {warehouse.FACTS: duplicated_df})
    assert store[warehouse.FACTS].read().count() == 3
    assert_same_rows(
        warehouse.warehouse_load(spark, archive, target), tables[warehouse.FACTS]
    )


def test_load_check_rejects_partially_published_load(spark, archive, target):
    warehouse.warehouse_load(spark, archive, target)
    archive.add("facility_catalogue", [entry(3, "0_FIRST", unit("F1", "coal_black"))])
    with stopping_before(warehouse.FACTS):
        warehouse.warehouse_load(spark, archive, target)
    with pytest.raises(MissingTableError, match="did not finish"):
        warehouse.warehouse_load_check(spark, archive, target)
    warehouse.warehouse_load(spark, archive, target)
    assert collect_sorted_tuples(
        warehouse.warehouse_load_check(spark, archive, target)
    ) == [("Renewable", 3, 2, 3.0, 3.0)]


def test_load_check_is_read_only_and_uses_stored_warehouse(
    spark, archive, target, caplog
):
    caplog.set_level(logging.INFO, "wattloom")
    dry_run_rows = collect_sorted_tuples(
        warehouse.warehouse_load_check(spark, archive, target)
    )
    assert not Path(target).exists()
    assert (
        "{'facility': 2, 'fuel_type': 1, 'facility_power_emissions': 3}" in caplog.text
    )
    warehouse.warehouse_load(spark, archive, target)
    archive.add("facility_readings", [make_reading(9, minutes=5)])
    assert (
        collect_sorted_tuples(warehouse.warehouse_load_check(spark, archive, target))
        == dry_run_rows
    )


def test_adhoc_sql_requires_marts_and_is_read_only(spark, archive, target):
    with pytest.raises(MissingTableError, match="run marts_build first"):
        marts.marts_adhoc_sql(spark, archive, target)
    marts.marts_build(spark, archive, target)
    assert spark.table("stg_power_emissions").count() == 3
    paths_before = list_paths(target)
    assert collect_sorted_tuples(
        marts.marts_adhoc_sql(
            spark, archive, target, "SELECT count(*) FROM dim_facility;"
        )
    ) == [(2,)]
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        marts.marts_adhoc_sql(
            spark,
            archive,
            target,
            "INSERT INTO dim_facility SELECT * FROM dim_facility",
        )
    assert list_paths(target) == paths_before


def test_failed_data_tests_store_violating_values(spark, archive, target):
    archive.add("facility_readings", [make_reading(9, minutes=5, emissions=-2.5)])
    with pytest.raises(DataQualityError, match="non_negative"):
        marts.marts_test_suite(spark, archive, target, strict=True)
    assert collect_sorted_tuples(
        Store(spark, target)["test_offenders"].read(), "offending_value", "n_rows"
    ) == [("-2.5", 1)]


def write_csv_export(folder, *readings):
    """Write the readings archive as one ten-column CSV export without line numbers and return the input folder."""
    lines = [
        ",".join(str(row[name]) for name in schemas.WIDE.names) for row in readings
    ]
    return folder.write(
        "facility_readings.csv", "\n".join([",".join(schemas.WIDE.names), *lines])
    )


def test_dimension_jobs_cannot_reassign_surrogate_keys_of_stored_facts(
    spark, archive, target
):
    warehouse.warehouse_load(spark, archive, target)
    assert catalogue.facility_dimension(spark, archive, target).count() == 2
    archive.add("facility_catalogue", [entry(3, "0_FIRST", unit("F1", "coal_black"))])
    for job in (catalogue.facility_dimension, catalogue.fuel_type_dimension):
        with pytest.raises(StaleTableError, match="load the warehouse again"):
            job(spark, archive, target)
    assert collect_sorted_tuples(
        warehouse.warehouse_load_check(spark, archive, target)
    ) == [("Renewable", 3, 2, 3.0, 3.0)]

    Store(spark, target)["fuel_type"].replace(
        catalogue.fuel_type_dimension(spark, archive)
    )
    with pytest.raises(StaleTableError):
        warehouse.warehouse_load_check(spark, archive, target)


def test_stale_marts_are_rejected_or_rebuilt(spark, archive, target):
    marts.marts_build(spark, archive, target)
    warehouse.warehouse_load(
        spark, archive.add("facility_readings", [make_reading(9, minutes=5)]), target
    )
    assert collect_sorted_tuples(
        marts.mart_region_intensity(spark, archive, target), "energy_mwh"
    ) == [(4.0,)]
    with pytest.raises(StaleTableError, match="run marts_build again"):
        marts.marts_adhoc_sql(spark, archive, target)
    marts.marts_test_suite(spark, archive, target, strict=True)
    assert marts.list_mart(spark, target, marts.FACT_MART).count() == 4


def test_quality_gate_error_lists_unexpected_regions(spark, source):
    regions = ["WEM", "NSW1", "NT1", "WEM"]
    source.add(
        "facility_readings",
        [
            make_reading(i, str(i), network_region=region)
            for i, region in enumerate(regions)
        ],
    )
    with pytest.raises(
        DataQualityError,
        match="regions_in_domain; 2 regions outside the market NT1 WEM",
    ):
        quality.quality_gate(spark, source, strict=True)


@pytest.mark.parametrize("broadcast_limit", ["-1", "99999999"])
@pytest.mark.parametrize("job", [consolidate_observations, refresh.raw_to_warehouse])
def test_wide_table_is_written_sorted_with_or_without_broadcast(
    spark, data_dir, target, job, broadcast_limit
):
    with settings(
        spark, LARGE_DATA_SETTINGS | {BROADCAST_LIMIT_SETTING: broadcast_limit}
    ):
        job(spark, str(data_dir / "sf0.001"), target)
    files = sorted(Path(target, "consolidated").rglob("*.parquet"))
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=schemas.WIDE_KEY).to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)

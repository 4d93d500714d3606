"""Integration tests: reports, profiles and publishers need only the tables written by the daily job."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SourceFolder,
    entry,
    run_in_parallel,
    make_market_row,
    response,
    stopping_before,
    collect_sorted_tuples,
    unit,
)
from wattloom import cli
from wattloom.domain import TimeWindow, utc
from wattloom.jobs import all_jobs
from wattloom.plans import (
    facilities,
    grid,
    marts,
    periods,
    profiling,
    refresh,
    valuation,
)
from wattloom.sources.store import MissingTableError, Store
from wattloom.streaming import publisher, relay
from wattloom.streaming.runner import Pace

FIRST = "2026-04-20T02:00:00Z"
SECOND = "2026-04-20T02:05:00Z"
THIRD = "2026-04-28T02:00:00Z"
LAST_DAY = TimeWindow.of("2026-04-28", "2026-04-29")
REPORTS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__ in (grid.__name__, facilities.__name__, valuation.__name__)
}


def cache(folder: Path, coal_emissions: float) -> SourceFolder:
    """Write source data for a coal plant at 120, 120 and 240 MW and a wind farm with one 60 MW reading."""
    source = SourceFolder(folder)
    source.add(
        "facility_catalogue",
        [entry(1, "A", unit("A1", "coal_black")), entry(2, "B", unit("B1"))],
    )
    power = {
        "A1": [[FIRST, 120], [SECOND, 120.0000001], [THIRD, 240]],
        "B1": [[THIRD, 60]],
    }
    emissions = {
        "A1": [[timestamp, coal_emissions] for timestamp in (FIRST, SECOND, THIRD)]
    }
    prices = [
        make_market_row(i, 0, price, region="NSW1") | {"interval_ts": utc(THIRD)}
        for i, price in enumerate([9, 50])
    ]
    source.add("market_series", prices)
    return source.write(
        "series_payloads/batch_000__20260417_20260424.json",
        response(power=power, emissions=emissions),
    )


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("refreshed"))
    refresh.full_refresh(spark, cache(tmp_path_factory.mktemp("cache"), 10), target)
    return target


def test_all_reports_run_read_only_on_stored_marts(spark, refreshed):
    paths_before = set(Path(refreshed).rglob("*"))
    futures = run_in_parallel(
        REPORTS, lambda name: REPORTS[name](spark, refreshed, period=LAST_DAY).collect()
    )
    results = {name: future.result() for name, future in futures.items()}
    # These reports are empty because the day has no night readings, second region, storage or high-output technology.
    empty_reports = [
        "night_bands",
        "region_intensity_ratios",
        "storage_value_daily",
        "technology_intensity",
    ]
    assert [name for name in results if not results[name]] == empty_reports
    assert [
        (row.n_rows, row.renewable_share) for row in results["grid_headline_kpis"]
    ] == [(2, 0.2)]
    assert sorted(row.revenue_aud for row in results["facility_market_value"]) == [
        250.0,
        1000.0,
    ]
    assert {
        (row.facility_name, row.value) for row in results["facility_leaderboard"]
    } == {
        ("A Farm", 20.0),
        ("B Farm", 5.0),
        ("A Farm", 10.0),
    }
    assert set(Path(refreshed).rglob("*")) == paths_before


def test_period_filter_prunes_date_partitions(spark, refreshed):
    assert {
        Path(file).parent.name
        for file in grid.fuel_mix_table(spark, refreshed, LAST_DAY).inputFiles()
    } == {"period=2026-04-28"}


def test_reports_default_to_full_history(spark, refreshed):
    metrics_df = (
        periods.dashboard_periods(spark, refreshed)
        .filter("panel = 'facility'")
        .drop("panel")
    )
    assert collect_sorted_tuples(metrics_df) == [
        (date(2026, 4, 20), "A", 1, 2, 1, 20.0, 20.0, 1.0, 1.0),
        (date(2026, 4, 27), "A", 1, 1, 1, 20.0, 10.0, 0.5, 0.8),
        (date(2026, 4, 27), "B", 2, 1, 1, 5.0, None, None, 0.2),
    ]


def test_reports_raise_when_marts_are_missing(spark, target):
    with pytest.raises(MissingTableError, match="run marts_build first"):
        periods.dashboard_periods(spark, target)


def test_list_mart_supports_descending_order(spark, refreshed, target):
    options = [
        "--name",
        marts.FACT_MART,
        "--order-by",
        "interval_ts:desc",
        "facility_code",
        "--save",
        target,
    ]
    assert cli.main(["list_mart", refreshed, *options]) == 0
    assert pq.read_table(target)["obs_id"].to_pylist() == [3, 4, 2, 1]


def test_profiles_stored_wide_table(spark, refreshed, target):
    profile_df = profiling.wide_table_profile(spark, refreshed, target).filter(
        "column_name RLIKE 'code|emissions'"
    )
    assert collect_sorted_tuples(
        profile_df, "column_name", "n_rows", "missing_pct", "n_distinct", "p50"
    ) == [
        ("emissions_tco2e", 4, 25.0, None, 10.0),
        ("facility_code", 4, 0.0, 2, None),
    ]
    assert Store(spark, target).names() == sorted(profiling.PROFILES)


def test_both_publishers_publish_from_stored_wide_table(spark, refreshed, target):
    assert [
        publisher.publish_new_readings(spark, refreshed, target, limit=3).count()
        for _ in range(2)
    ] == [3, 4]
    with stopping_before(publisher.LAST_VALUES):
        publisher.publish_change_feed(spark, refreshed, target, until=utc(SECOND))
    for _ in range(2):
        changes_df = publisher.publish_change_feed(spark, refreshed, target)
        assert collect_sorted_tuples(changes_df, "interval_ts", "power_mw") == [
            (utc(FIRST), 120),
            (utc(THIRD), 60),
            (utc(THIRD), 240),
        ]


def test_running_publisher_processes_incremental_loads(spark, tmp_path, target):
    source = cache(tmp_path / "cache", 10)
    last_values = Store(spark, target)[publisher.LAST_VALUES]

    def wait_for_published(expected_count):
        deadline = monotonic() + 180
        while last_values.progress().get("total_published") != expected_count:
            assert monotonic() < deadline and not publisher_future.done()
            sleep(0.1)

    refresh.raw_to_warehouse(
        spark, source, target, TimeWindow.of("2026-04-17", "2026-04-24")
    )
    with ThreadPoolExecutor(1) as pool:
        publisher_future = pool.submit(
            publisher.publish_change_feed, spark, target, target, Pace(every="1 second")
        )
        try:
            wait_for_published(1)
            refresh.raw_to_warehouse(spark, source, target)
            wait_for_published(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_tuples(publisher_future.result(), "power_mw") == [
        (60,),
        (120,),
        (240,),
    ]


@pytest.mark.parametrize(
    "job", [periods.period_reports, profiling.consolidated_profile, relay.raw_to_live]
)
def test_failed_quality_gate_returns_no_rows_even_with_populated_target(
    spark, refreshed, tmp_path, job
):
    assert job(spark, cache(tmp_path, coal_emissions=-1), refreshed).isEmpty()

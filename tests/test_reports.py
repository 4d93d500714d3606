"""Tests for report parameters and query plans."""

import pytest

from tests.support import (
    timestamp_at,
    entry,
    make_market_row,
    get_query_plan,
    make_reading,
    table,
    collect_sorted_tuples,
    unit,
)
from wattloom import cli
from wattloom.plans import facilities, filings, grid, market, valuation
from wattloom.sources.inputs import Inputs


@pytest.fixture
def fleet(source):
    solar = entry(
        2,
        "B",
        unit("B1", "solar_utility", 100.0),
        name="Sun (east)",
        network_region="SA1",
    )
    source.add(
        "facility_catalogue",
        [entry(1, "A", unit("A1", "wind", 4.0)), solar, entry(3, "IDLE", name=None)],
    )
    return source.add(
        "facility_readings",
        [
            make_reading(1),
            make_reading(2, minutes=115),
            make_reading(3, "B", power=1200.0),
        ],
    )


def test_explorer_treats_empty_selection_as_no_filter(spark, fleet):
    kpis_df = facilities.facility_kpis(spark, fleet)

    def get_matching_codes(**filters):
        return [
            code
            for (code,) in collect_sorted_tuples(
                facilities.build_explorer_view(kpis_df, **filters), "facility_code"
            )
        ]

    assert get_matching_codes() == ["A", "B", "IDLE"]
    assert (
        get_matching_codes(include_idle=False)
        == get_matching_codes(search="^(a|sun) ", regex=True)
        == ["A", "B"]
    )
    assert (
        get_matching_codes(search="(EAST")
        == get_matching_codes(regions=["SA1"])
        == get_matching_codes(fuel_groups=["Solar"])
        == ["B"]
    )
    assert collect_sorted_tuples(
        facilities.build_explorer_view(kpis_df, size_by="energy_mwh"), "marker_size"
    ) == [(5.0,), (5.0,), (12.0,)]
    with pytest.raises(ValueError):
        facilities.build_explorer_view(kpis_df, size_by="lat")


def test_capacity_factor_optionally_includes_last_interval(spark, fleet):
    reports = [
        facilities.facility_kpis(spark, fleet, count_last_interval=include_last)
        for include_last in (False, True)
    ]
    factors = [
        dict(collect_sorted_tuples(report_df, "facility_code", "capacity_factor"))
        for report_df in reports
    ]
    assert [factor["A"] for factor in factors] == pytest.approx(
        [2 / (4 * 115 / 60), 2 / (4 * 2)]
    )


def test_drilldown_falls_back_to_largest_producer(spark, fleet):
    for requested_code, expected_code in (("A", "A"), (None, "B"), ("nobody's", "B")):
        assert set(
            collect_sorted_tuples(
                facilities.facility_drilldown(spark, fleet, requested_code),
                "facility_code",
            )
        ) == {(expected_code,)}
    assert "EqualTo(facility_code,A)" in get_query_plan(
        facilities.facility_drilldown(spark, fleet, "A")
    )


def test_unpriced_market_row_supersedes_older_rows_unless_skipped(spark, source):
    source.add(
        "market_series",
        [
            make_market_row(1, 0, 50.0),
            make_market_row(2, 5, 60.0),
            make_market_row(3, 5, float("nan")),
        ],
    )
    probe_df = table(spark, "region string, t timestamp", [("NEM", timestamp_at(7))])
    for skip, expected_price in ((False, None), (True, 50.0)):
        timeline = market.build_market_timeline(
            Inputs(spark, source).market(), skip_unpriced=skip
        )
        assert collect_sorted_tuples(
            timeline.attach(probe_df, "region", "t", "m"), "m.price"
        ) == [(expected_price,)]


def test_reports_prune_unused_columns_and_avoid_sort_aggregate(spark, data_dir):
    plan = get_query_plan(
        grid.hourly_generation_by_fuel(spark, str(data_dir / "sf0.001"))
    )
    assert (
        "facility_name" not in plan
        and "emissions_tco2e" not in plan
        and "SortAggregate" not in plan
    )


def test_price_lookup_uses_hash_joins(spark, data_dir):
    plan = get_query_plan(
        valuation.facility_market_value(spark, str(data_dir / "sf0.001"))
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        join_strategy in plan
        for join_strategy in ("NestedLoop", "Cartesian", "SortMergeJoin")
    )


def test_cli_passes_options_to_job(spark, fleet, capsys):
    options = [
        "--search",
        "",
        "--regions",
        "--fuel-groups",
        "Solar",
        "--no-include-idle",
    ]
    assert cli.main(["facility_explorer", fleet, *options]) == 0
    stdout = capsys.readouterr().out
    assert "Sun (east)" in stdout and "A Farm" not in stdout


def test_cli_sorts_result(spark, fleet, capsys):
    assert cli.main(["facility_kpis", fleet, "--order-by", "n_obs", "--show", "1"]) == 0
    assert "IDLE" in capsys.readouterr().out


def test_cli_saves_result(spark, fleet, target):
    assert cli.main(["region_totals", fleet, "--save", target]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(target), "network_region", "energy_mwh"
    ) == [("NSW1", 102.0)]


def test_latest_filing_per_year_is_used_and_yoy_change_requires_prior_year(
    spark, source
):
    filing_rows = [
        ("Alpha", 2020, 10.0),
        ("Alpha", 2021, 99.0),
        (" ALPHA", 2021, 7.0),
        *[("Alpha", 2023, 5.0)] * 2,
    ]
    fields = ("station_name", "fy_start", "total_emissions_tco2e")
    reports = [
        dict(zip(fields, row), report_id=i, reporting_entity="Co")
        for i, row in enumerate(filing_rows)
    ]
    facts_df = filings.annual_report_facts(spark, source.add("annual_reports", reports))
    assert collect_sorted_tuples(facts_df, "fy_start", "n_filings", "is_restated") == [
        (2020, 1, 0),
        (2021, 2, 1),
        (2023, 2, 0),
    ]
    emissions_df = filings.corporate_emissions(spark, source)
    assert collect_sorted_tuples(emissions_df, "fy_start", "change_tco2e") == [
        (2020, None),
        (2021, -3.0),
        (2023, None),
    ]

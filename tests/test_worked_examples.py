"""End-to-end job tests on a small fleet, checked against hand-calculated values.

A is a coal plant in NSW: 10 and 20 MWh with 9 and 21 t of emissions, plus a reading that duplicates the key of its
first. B is a wind farm in VIC with 5 MWh on each of two days. C is a battery in NSW that charges 2 MWh, and W is
outside the market. Minute 0 is 11:00 in Sydney.
"""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    SourceFolder,
    timestamp_at,
    make_delivery,
    entry,
    run_in_parallel,
    make_market_row,
    make_reading,
    response,
    collect_sorted_tuples,
    unit,
)
from wattloom.jobs import all_jobs
from wattloom.plans.facilities import night_bands

THURSDAY = date(2026, 4, 2)
FRIDAY = date(2026, 4, 3)
ELEVEN = datetime(2026, 4, 2, 11)
CACHE_FILE = "batch_000__20260417_20260424.json"
OPTIONS = {"technology_intensity": {"min_mwh": 5}, "readings_preview": {"size": 3}}

# Maps each job to the columns to compare (with an optional WHERE clause) and the expected rows in sorted order.
EXAMPLES = {
    "mart_dim_facility": (
        "facility_id facility_code state fuel_category is_renewable capacity_registered_mw",
        [
            (1, "A", "NSW", "Fossil", False, 200),
            (2, "B", "VIC", "Renewable", True, 50),
            (3, "C", "NSW", "Storage", False, 20),
        ],
    ),
    "mart_facility_interval": (
        "obs_id local_hour energy_mwh intensity_tco2e_mwh",
        [
            (1, 11, 10, 0.9),
            (2, 11, 5, 0),
            (4, 11, 20, 1.05),
            (5, 12, -2, None),
            (6, 11, 5, 0),
        ],
    ),
    "mart_fuel_mix_daily": (
        "interval_date fuel_category n_observations n_facilities energy_mwh emissions_tco2e intensity_tco2e_mwh",
        [
            (THURSDAY, "Fossil", 2, 1, 30, 30, 1),
            (THURSDAY, "Renewable", 1, 1, 5, 0, 0),
            (THURSDAY, "Storage", 1, 1, -2, None, None),
            (FRIDAY, "Renewable", 1, 1, 5, 0, 0),
        ],
    ),
    "mart_region_intensity": (
        "network_region n_facilities energy_mwh intensity_tco2e_mwh renewable_share",
        [("NSW1", 2, 28, 30 / 28, 0), ("VIC1", 1, 10, 0, 1)],
    ),
    "mart_diurnal_profile": (
        "*",
        [
            (11, "Fossil", 2, 180, 30, 30),
            (11, "Renewable", 2, 60, 10, 0),
            (12, "Storage", 1, -24, -2, None),
        ],
    ),
    "warehouse_row_counts": (
        "*",
        [
            ("facility", 4),
            ("facility_power_emissions", 6),
            ("fuel_type", 4),
            ("market_price_demand", 4),
        ],
    ),
    "grid_headline_kpis": (
        "*",
        [
            (
                5,
                3,
                2,
                38e-6,
                30e-6,
                30 / 38,
                10 / 38,
                30 / 38,
                timestamp_at(0),
                timestamp_at(1440),
                1,
                "One week",
            )
        ],
    ),
    "period_caption": (
        "first_label last_label size_label",
        [("Thursday at 11:00", "Friday at 11:00", "5 readings")],
    ),
    "fuel_mix_table": (
        "position source energy_gwh energy_pct emissions_pct",
        [
            (1, "Coal", 0.03, 3000 / 38, 100),
            (6, "Wind", 0.01, 1000 / 38, 0),
            (8, "Storage", -0.002, -200 / 38, 0),
            (10, "Renewables", 0.01, 1000 / 38, 0),
            (11, "Fossils", 0.03, 3000 / 38, 100),
        ],
    ),
    "average_day_by_fuel": (
        "* WHERE mwh_per_hour <> 0 OR is_peak",
        [
            (11, "Coal", 30, True),
            (11, "Storage", 0, True),
            (11, "Wind", 5, True),
            (12, "Storage", -2, False),
        ],
    ),
    "generation_extremes": (
        "*",
        [
            ("Coal", 0, 0.01, 0.03, ELEVEN),
            ("Storage", -0.002, -0.002 / 3, 0, ELEVEN),
            ("Wind", 0, 0.01 / 3, 0.005, ELEVEN),
        ],
    ),
    "cleanest_hours": (
        "*",
        [("NSW1", 11, 30, 30, 1, 1, 1), ("VIC1", 11, 10, 0, 0, 1, 0)],
    ),
    "emissions_concentration": ("*", [("A", 1, 30, 30, 1, 1)]),
    "technology_intensity": (
        "*",
        [
            ("coal_black", "Coal", 30, 1, 30 / 38, 38 / 30),
            ("wind", "Wind", 10, 0, 30 / 38, 0),
        ],
    ),
    "mix_against_market": (
        "generation_mw charging_mw renewable_share price generation_hour_ago_mw WHERE network_region = 'NSW1'",
        [(0, 24, None, 100, 120), (120, 0, 0, 50, None), (240, 0, 0, 50, None)],
    ),
    "market_extremes": (
        "* WHERE network_region = 'NSW1' AND measure = 'price'",
        [
            (
                "NSW1",
                "price",
                2,
                75,
                50,
                timestamp_at(0),
                100,
                timestamp_at(30),
                "Thu 02 Apr, 00:30",
            )
        ],
    ),
    "dataset_shape": ("*", [(7, timestamp_at(0), timestamp_at(1440), 4, 4, 3, 4)]),
    "readings_preview": ("position line_no", [(1, 1), (2, 5), (3, 3)]),
    "missing_value_rates": (
        "* WHERE n_missing > 0",
        [("emissions_tco2e", 7, 1, 100 / 7), ("lat", 7, 1, 100 / 7)],
    ),
    "measure_statistics": (
        "n_values mean_value min_value p25 p50 p75 max_value",
        [(6, 61 / 6, 0, 0.25, 5, 18, 30), (7, 828 / 7, -24, 36, 60, 180, 360)],
    ),
    "measure_histograms": (
        "bin_no bin_start n_values WHERE measure = 'power_mw' AND n_values > 0",
        [(1, 0, 1), (3, 12, 1), (11, 60, 2), (21, 120, 1), (41, 240, 1), (60, 354, 1)],
    ),
    "facility_counts": (
        "member n_facilities n_rows position WHERE dimension = 'network_region'",
        [("NSW1", 2, 4, 1), ("VIC1", 1, 2, 2), ("WEM", 1, 1, 3)],
    ),
    "technology_shares": (
        "energy_rank energy_mwh emissions_pct intensity intensity_rank",
        [
            (1, 60, 6000 / 61, 1, 1),
            (2, 10, 0, 0, 4),
            (3, 1, 100 / 61, 1, 2),
            (4, 0, 0, 0, 3),
        ],
    ),
    "diurnal_mean_power": (
        "* WHERE power_mw <> 0",
        [(11, "Coal", 240), (11, "Gas", 12), (11, "Wind", 60), (12, "Storage", -24)],
    ),
    "thermal_correlation": (
        "* WHERE scope <> 'all'",
        [("coal_black", 3, 3, 2520 / math.sqrt(28800 * 222)), ("gas_ocgt", 1, 1, None)],
    ),
    "filter_choices": (
        "* WHERE filter_name = 'state'",
        [("state", "NSW", 1), ("state", "NT", 2)],
    ),
    "geocode_readings": (
        "line_no lat lon state geocode_source WHERE line_no IN (4, 7)",
        [(4, -32.16, 147.02, "NSW", "region_centroid"), (7, -33, 151, None, "api")],
    ),
    "geocode_provenance": (
        "* WHERE network_region = 'NSW1'",
        [("NSW1", "api", 3, 1, True), ("NSW1", "region_centroid", 1, 1, True)],
    ),
    "constraint_offenders": (
        "*",
        [("accepted_values", "facility_readings.network_region", "WEM", 1)],
    ),
    "operating_facilities": ("*", [("A",), ("B",), ("C",)]),
    "facility_alias_groups": (
        "*",
        [("A", "A", 1, 0), ("B", "B", 2, 1), ("C", "B", 2, 1), ("W", "W", 1, 0)],
    ),
    "map_site_clusters": (
        "*",
        [
            ("A", "A", 2, -33.0005, 151, 250),
            ("B", "A", 2, -33.0005, 151, 250),
            ("W", "W", 1, -32, 116, 10),
        ],
    ),
    "station_facility_match": (
        "*",
        [(1, "Alpha", 2, "A", 6371 * math.radians(0.01)), (2, "Far", 0, None, None)],
    ),
    "annual_report_facts": (
        "station_key intensity_tco2e_mwh facility_id fuel_id",
        [("alpha", 0.8, 1, 2)],
    ),
    "reported_against_metered": (
        "facility_code n_readings metered_intensity intensity_gap",
        [("A", 2, 1, 0.2)],
    ),
    "unmapped_units": ("*", [("STRAY", 2, 1, CACHE_FILE, True)]),
    "repeated_observations": (
        "unit_code n_extra min_value max_value conflicting",
        [("A2", 1, 20, 40, True)],
    ),
    "telemetry_gaps": (
        "*",
        [
            (
                "A",
                "A1",
                timestamp_at(55, "2026-05-12"),
                timestamp_at(80, "2026-05-12"),
                4,
            )
        ],
    ),
    "emission_factor_fit": (
        "unit_code n_pairs fitted_factor catalogue_factor",
        [("A1", 12, 0.8, 0.9)],
    ),
    "unit_output_shares": (
        "*",
        [
            ("A", "A1", 13, 120, 130, 130 / 132.5, 100, 1.2),
            ("A", "A2", 1, 30, 2.5, 2.5 / 132.5, 100, 0.3),
        ],
    ),
    "change_feed_rounds": (
        "*",
        [
            (timestamp_at(0), 1, 4, 0, 4),
            (timestamp_at(5), 2, 1, 0, 5),
            (timestamp_at(60), 3, 1, 0, 6),
            (timestamp_at(1440), 4, 0, 1, 6),
        ],
    ),
    "change_feed_fill": (
        "interval_ts is_filled power_mw WHERE facility_code = 'A'",
        [
            (timestamp_at(0), False, 100),
            (timestamp_at(5), True, 100),
            (timestamp_at(10), True, 100),
            (timestamp_at(15), False, 240),
        ],
    ),
    "trailing_market_window": (
        "arrival_no n_points avg_price",
        [(1, 2, 20), (2, 1, 30), (3, 1, 30), (4, 2, 20)],
    ),
    "live_market_trend": ("interval_ts", [(timestamp_at(-350),), (timestamp_at(0),)]),
    "live_breakdown": (
        "member total WHERE metric = 'emissions_tco2e'",
        [("NSW1", 1), ("VIC1", 0), ("coal_black", 1)],
    ),
    "live_leaderboard": (
        "position facility_code value",
        [(1, "A", 1), (1, "A", 100), (2, "B", 0), (2, "B", 60)],
    ),
    "live_intensity_trend": (
        "*",
        [
            (timestamp_at(0), 100, 1, 100 / 12, 0.12),
            (timestamp_at(15), 300, 1, 25, 0.04),
        ],
    ),
    "live_reconciliation": (
        "* WHERE facility_code < 'C'",
        [
            ("A", THURSDAY, 1, 0, 1, 1, 0, 0),
            ("B", THURSDAY, 0, 0, 1, 1, None, None),
            ("B", FRIDAY, 0, 0, 0, 1, None, None),
        ],
    ),
}


def make_observation(unit_code: str, minutes: int, metric: str, value: int) -> dict:
    interval_ts = timestamp_at(minutes, "2026-05-12").isoformat()
    return {
        "interval_ts": interval_ts,
        "facility_code": "A",
        "unit_code": unit_code,
        "metric": metric,
        "value": str(value),
    }


def write_fleet(source: SourceFolder) -> SourceFolder:
    wind_fields = {"network_region": "VIC1", "fueltech_id": "wind"}
    tables = {
        "facility_catalogue": [
            entry(
                1,
                "A",
                *[
                    unit(code, "coal_black", 100.0, emissions_factor_co2=0.9)
                    for code in ("A1", "A2")
                ]
            ),
            entry(
                2,
                "B",
                unit("B1", capacity=50.0),
                network_region="VIC1",
                location={"lat": -33.001, "lng": 151.0},
            ),
            entry(
                3,
                "C",
                *[unit(code, "battery_discharging") for code in ("C1", "B1")],
                location=None
            ),
            entry(
                4,
                "W",
                unit("W1", "gas_ocgt", status_id="retired"),
                network_region="WEM",
            )
            | {"location": {"lat": -32.0, "lng": 116.0}},
        ],
        "facility_readings": [
            make_reading(1, "A", 0, 120.0, 9.0),
            make_reading(2, "A", 5, 240.0, 21.0),
            make_reading(3, "B", 0, 60.0, 0.0, **wind_fields),
            make_reading(
                4, "C", 60, -24.0, None, fueltech_id="battery_discharging", lat=None
            ),
            make_reading(5, "A", 0, 360.0, 30.0),
            make_reading(6, "B", 1440, 60.0, 0.0, **wind_fields),
            make_reading(
                7, "W", 0, 12.0, 1.0, network_region="WEM", fueltech_id="gas_ocgt"
            ),
        ],
        "market_series": [
            make_market_row(1, 0, 50.0, region="NSW1"),
            make_market_row(2, 30, 100.0, region="NSW1"),
            make_market_row(3, -350, 10.0),
            make_market_row(4, 0, 30.0),
        ],
        "live_messages": [
            make_delivery(1, "A", 0, 120.0, emissions_tco2e=9.0),
            make_delivery(2, "A", 15, 240.0),
            make_delivery(3, "B", 15, 60.0, emissions_tco2e=0.0, **wind_fields),
            make_delivery(4, "A", 0, 100.0),
        ],
        "unit_observations": [
            *[
                make_observation("A1", minutes, "power", 120)
                for minutes in [*range(0, 60, 5), 80]
            ],
            *[
                make_observation("A1", minutes, "emissions", 8)
                for minutes in range(0, 60, 5)
            ],
            *[make_observation("A2", 0, "power", value) for value in (20, 40)],
        ],
        "series_payloads": [
            {
                "file_name": CACHE_FILE,
                "body": response(power={"STRAY": [["t", 1], ["t", 2], ["t"]]}),
            }
        ],
        "power_stations": [
            {
                "station_id": 1,
                "station_name": "Alpha",
                "state": "NSW",
                "lat": -32.99,
                "lon": 151.0,
            },
            {
                "station_id": 2,
                "station_name": "Far",
                "state": "NT",
                "lat": -20.0,
                "lon": 135.0,
            },
        ],
        "annual_reports": [
            {"report_id": 1, "station_name": "Alpha", "fy_start": 2023}
            | {"electricity_prod_mwh": 1000.0, "total_emissions_tco2e": 800.0}
        ],
    }
    for name, rows in tables.items():
        source.add(name, rows)
    return source


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    fleet = write_fleet(SourceFolder(tmp_path_factory.mktemp("fleet")))

    def run_job(name):
        columns, _, condition = EXAMPLES[name][0].partition(" WHERE ")
        result_df = all_jobs()[name](spark, fleet, **OPTIONS.get(name, {}))
        return collect_sorted_tuples(
            result_df.filter(condition or "true"), *columns.split()
        )

    return run_in_parallel(EXAMPLES, run_job)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_values(results, name):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in results[name].result()
    ] == EXAMPLES[name][1]


def test_night_band_includes_repeated_hour_when_daylight_saving_ends(spark, source):
    # In Sydney these are 18:00, 02:30 twice, 06:25 and 06:30.
    timestamps = [
        timestamp_at(minutes, "2026-04-04") for minutes in (420, 930, 990, 1225, 1230)
    ]
    source.add(
        "facility_readings",
        [make_reading(i, interval_ts=ts) for i, ts in enumerate(timestamps)],
    )
    assert collect_sorted_tuples(night_bands(spark, source)) == [
        (
            "A",
            date(2026, 4, 4),
            datetime(2026, 4, 4, 19),
            datetime(2026, 4, 5, 6, 30),
            3,
            3.0,
        )
    ]

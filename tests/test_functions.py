"""Unit tests for column expressions."""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tests.support import records
from wattloom.domain import TimeWindow, utc
from wattloom.functions import fuels, geo, labels, numbers, times
from wattloom.session import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(function, data_type, cases):
        result_df = create_literal_df(
            spark, [(value,) for value in cases], f"x {data_type}"
        ).select(function("x").alias("y"))
        assert dict(zip(cases, (row["y"] for row in records(result_df)))) == cases

    return assert_cases


def test_parse_instant_accepts_only_strict_iso_timestamps(check):
    noon = utc("2026-05-12T12:00")
    valid = [
        "2026-05-12T12:00:00",
        "2026-05-12T12:00:00Z",
        "2026-05-12T21:30:00+09:30",
        "2026-05-12T09:00:00.0-03:00",
    ]
    invalid = [
        "2026-05-12",
        "2026-05-12 12:00:00",
        "2026-02-30T00:00:00Z",
        "2026-05-12T24:00:00Z",
        "now",
        "",
        None,
    ]
    invalid += ["2026-05-12T12:00:60Z", "2026-05-12T12:00:00Z\n"]
    invalid += ["2026-05-12T12:00:00+1000", "2026-05-12T12:00:00+10:60"]
    subsecond_cases = {
        "2026-05-12T22:00:00.25+10:00": noon + timedelta(seconds=0.25),
        "2026-05-12T12:00:00.0000001": noon,
    }
    check(
        times.parse_instant,
        "string",
        dict.fromkeys(valid, noon) | dict.fromkeys(invalid) | subsecond_cases,
    )


def test_parse_instant_matches_python_on_single_character_edits(check):
    valid = "2026-05-12T10:00:00+10:00"
    edits = product(range(26), "10 -+:.TZé", (0, 1))
    texts = {
        valid[:position] + char + valid[position + n_replaced :]
        for position, char, n_replaced in edits
    }
    texts |= {
        "02026-5-12T10:00:00Z",
        "2026-05-12T1:00:000Z",
        "2026-05-12T10:00:0Z",
        "2026-05-12T10:00:0 ",
        valid[:19],
    }

    def parse_strict_iso(text):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?", text
        ):
            with suppress(ValueError):
                return utc(text)

    check(
        times.parse_instant, "string", {text: parse_strict_iso(text) for text in texts}
    )


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = ["NaN", "Infinity", "-inf", "1e999", "12,5", "1d", "1f", "0x10", "0x1p3"]
    invalid += ["\t1", "1 2", "e", ".", "", None]
    valid = {" -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01}
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_local_time_handles_dst_transitions(check):
    ambiguous_time = datetime(2026, 4, 5, 2, 30)
    check(
        times.local_clock,
        "timestamp",
        {
            utc("2026-04-04T15:30"): ambiguous_time,
            utc("2026-04-04T16:30"): ambiguous_time,
        },
    )
    check(
        times.local_hour,
        "timestamp",
        {utc("2026-10-03T15:59"): 1, utc("2026-10-03T16:00"): 3},
    )


def test_dates_are_utc_even_before_the_epoch(check):
    dates = {
        utc("2026-04-01"): date(2026, 4, 1),
        utc("1969-12-31T23:59"): date(1969, 12, 31),
    }
    check(times.utc_date, "timestamp", dates)


def test_is_night_from_1900_until_0630(check):
    boundary_cases = {
        "18:59:59": False,
        "19:00:00": True,
        "06:29:59": True,
        "06:30:00": False,
    }
    check(
        times.is_night,
        "timestamp",
        {
            utc(f"2026-05-12T{time}+10:00"): is_night
            for time, is_night in boundary_cases.items()
        },
    )


def test_timestamps_format_as_utc_during_session_time_zone_dst_gap(check):
    texts = ["2026-03-08T02:30:00+00:00", "2026-04-01T00:00:00.000100+00:00"]
    check(
        times.iso_text, "timestamp", {utc(text): text for text in texts} | {None: None}
    )
    check(
        lambda x: labels.format_datetime(times.to_utc_ntz(x)),
        "timestamp",
        {utc(texts[0]): "Sun 08 Mar, 02:30"},
    )


def test_fuel_category_ignores_case_but_group_and_renewable_flag_do_not(check):
    fueltech_ids = [
        "coal_black",
        "GAS_OCGT",
        "Wind",
        "pumps",
        "battery",
        "hydro_x",
        None,
    ]
    categories = [
        "Fossil",
        "Fossil",
        "Renewable",
        "Renewable",
        "Storage",
        "Other",
        None,
    ]
    check(fuels.fuel_category, "string", dict(zip(fueltech_ids, categories)))
    groups = ["Coal", "Other", "Other", "Storage", "Storage", "Other", "Other"]
    check(fuels.fuel_group, "string", dict(zip(fueltech_ids, groups)))
    check(
        fuels.is_renewable,
        "string",
        {"wind": True, "Wind": False, "pumps": True, None: None},
    )


def test_formats_quantity_and_span_labels(check):
    quantity_cases = {
        12345.4: "12,345 MWh",
        -0.2: "0 MWh",
        -1234.0: "-1,234 MWh",
        None: "\N{EM DASH}",
    }
    check(lambda x: labels.format_quantity(x, "MWh"), "double", quantity_cases)
    check(labels.span_label, "int", {8: "One week", 9: "9 days", None: None})


def test_one_degree_of_latitude_is_111_km(spark):
    coordinates_df = create_literal_df(
        spark, [(-33.0, 151.0, -34.0, 151.0)], "a double, b double, c double, d double"
    )
    assert coordinates_df.select(geo.distance_km(*"abcd")).first()[0] == pytest.approx(
        111.19493
    )


def test_time_window_split_truncates_last_chunk():
    chunks = TimeWindow.of("2026-04-17", "2026-04-26").split(timedelta(days=7))
    assert chunks == [
        TimeWindow.of("2026-04-17", "2026-04-24"),
        TimeWindow.of("2026-04-24", "2026-04-26"),
    ]
    assert chunks[0].split(timedelta(days=7)) == chunks[:1]
    with pytest.raises(ValueError):
        TimeWindow.of("2026-04-17", "2026-04-17")

"""Generate a small input folder of edge-case rows. All data, including the malformed strings, is synthetic.

The data is skewed: one facility accounts for a third of the rows. Power values are multiples of three,
so energy values are exactly representable in floating point and ties are unaffected by rounding.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta, timezone
from random import Random

from tests.support import SourceFolder
from wattloom.domain import utc

FACILITY_CODES = ["HOT"] * 7 + [
    "A",
    "a",
    " A",
    "B",
    "C",
    "7",
    "true",
    "Ünï",
    "\U0001f50b",
    "￮",
    "STRAY",
    "",
    None,
    None,
]
UNIT_CODES = ["U1", "U2", "U3", "U4", "U5", "U6", "U_7", "u1", "", None]
FACILITY_NAMES = [
    "Big FARM",
    'Quote "x", farm',
    "Line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    " pad ",
    "back\\slash\\",
    "",
    None,
]
REGIONS = ["NSW1", "NSW1", "QLD1", "VIC1", "SA1", "TAS1", "WEM", "nsw1", "", None]
FUELS = [
    *(
        "coal_black",
        "gas_ocgt",
        "GAS_OCGT",
        "distillate",
        "distillate_x",
        "hydro",
        "hydro_x",
        "wind",
        "wind",
        "Wind",
    ),
    *(
        "solar",
        "solar_utility",
        "bioenergy_biogas",
        "battery_charging",
        "pumps",
        "tidal",
        "",
        None,
    ),
]
POWERS = [
    0.0,
    -0.0,
    3.0,
    3.0,
    12.0,
    12.0,
    48.0,
    900.0,
    6000.0,
    -6.0,
    -24.0,
    math.nan,
    None,
]
EMISSIONS = [0.0, 0.0, 0.5, 0.5, 2.0, 64.0, -1.0, math.nan, None]
LATITUDES = [
    -33.0,
    -33.0,
    -33.003,
    -33.0071,
    -33.0302,
    -44.0,
    -9.0,
    0.0,
    33.0,
    math.nan,
    None,
]
LONGITUDES = [151.0, 151.0, 151.0, 151.0043, 112.0, 154.5, 154.6, 0.0, math.nan, None]
NUMERIC_STRINGS = [
    "3",
    " 12.0 ",
    "+6.",
    ".75e1",
    "3E+1",
    "0",
    "1d",
    "0x1p3",
    "12,5",
    "NaN",
    "1e999",
    "\t3",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2026-02-30T10:00:00Z",
    "2026-05-12",
    "2026-05-12 10:00:00Z",
    "2026-05-12T24:00:00Z",
    "soon",
    "",
    None,
]

# The second anchor is the end of daylight saving time in Sydney; the others are reporting period boundaries.
READING_ANCHORS = [
    "2026-03-31",
    "2026-04-04T16:00",
    "2026-04-05T01:00",
    "2026-04-06",
    "2026-04-07",
]


def _random_timestamp(rng: Random, anchors: list[str]):
    jitter = rng.choice(
        [timedelta()] * 8 + [timedelta(seconds=61), timedelta(microseconds=1)]
    )
    return (
        utc(rng.choice(anchors)) + timedelta(minutes=5 * rng.randint(-14, 14)) + jitter
    )


def _random_timestamp_string(rng: Random, anchors: list[str]) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 600, 570, -180])))
    return (
        _random_timestamp(rng, anchors)
        .astimezone(tz)
        .isoformat()
        .replace("+00:00", rng.choice(["Z", "", "+00:00"]))
    )


def _random_catalogue(rng: Random) -> list[dict]:
    def make_unit(code):
        return {
            "code": code,
            "fueltech_id": rng.choice(FUELS),
            "status_id": rng.choice(
                ["operating", "Operating", " operating", "retired", "retired", "", None]
            ),
            "capacity_registered": rng.choice([0.0, 16.0, 250.0, math.nan, None]),
            "emissions_factor_co2": rng.choice([0.5, math.nan, None]),
        }

    def make_entry(index, code):
        units = [
            make_unit(rng.choice(UNIT_CODES + [f"X{index // 3}"] * 8))
            for _ in range(rng.randint(1, 3))
        ]
        coordinate_pools = {
            "lat": LATITUDES,
            "latitude": LATITUDES,
            "lng": LONGITUDES,
            "lon": LONGITUDES,
        }
        return {
            "entry_no": 7 * index,
            **rng.choice(
                [
                    {"code": code},
                    {"code": "", "facility_code": code},
                    {"facility_code": code},
                ]
            ),
            "name": rng.choice(FACILITY_NAMES),
            "network_id": rng.choice(["NEM", "WEM", "", None]),
            "network_region": rng.choice(REGIONS),
            "location": rng.choice(
                [
                    None,
                    *[
                        {
                            name: rng.choice(pool)
                            for name, pool in coordinate_pools.items()
                        }
                    ]
                    * 4,
                ]
            ),
            "units": rng.choice([units, units, units, [None, *units], [], None]),
        }

    codes = [code for code in FACILITY_CODES if code != "STRAY"] + [
        f"IDLE{i}" for i in range(40)
    ]
    return [make_entry(i, code) for i, code in enumerate(rng.sample(codes, len(codes)))]


def _random_facility(rng: Random) -> dict:
    return {
        "facility_code": rng.choice(FACILITY_CODES),
        "facility_name": rng.choice(FACILITY_NAMES),
        "network_region": rng.choice(REGIONS),
        "fueltech_id": rng.choice(FUELS),
        "capacity_registered_mw": rng.choice([0.1, 250.0, math.nan, None]),
        "lat": rng.choice(LATITUDES),
        "lon": rng.choice(LONGITUDES),
        "power_mw": rng.choice(POWERS),
        "emissions_tco2e": rng.choice(EMISSIONS),
    }


def _random_payload(rng: Random) -> str | None:
    fields = {
        name: None if value != value else value
        for name, value in _random_facility(rng).items()
    }
    fields |= {
        name: _random_timestamp_string(rng, READING_ANCHORS)
        for name in ("event_time", "published_at")
    }
    fields |= rng.choice(
        [{}] * 6
        + [
            {"power_mw": rng.choice(NUMERIC_STRINGS)},
            {"facility_code": 7},
            {"lat": [1]},
        ]
    )
    fields.pop(rng.choice([*fields, *["nothing"] * 30]), None)
    text = json.dumps({**fields, "extra": {"nested": [1, "]"]}})
    malformed_payloads = [
        None,
        "",
        "null",
        "42",
        f"[{text}]",
        text[:-1],
        text + "x",
        text + text,
        text + "]",
        "{'a': 1}",
        "{}",
    ]
    return (
        rng.choice(malformed_payloads)
        if rng.random() < 0.1
        else rng.choice([text, f" {text}\n"])
    )


def _random_response_body(
    rng: Random, anchors: list[str], metrics: list, columns: list[dict | None]
) -> str:
    def make_point():
        timestamp = _random_timestamp_string(rng, anchors)
        value = rng.choice([3, 4.5, 12, True, *NUMERIC_STRINGS])
        return rng.choice(
            [[timestamp, value]] * 12
            + [[timestamp, value, "extra"], [timestamp], [], None]
        )

    def make_result():
        malformed_points = rng.choice([[]] * 20 + [[5, {"time": 1}]])
        return {
            "name": rng.choice(
                [f"power_{rng.choice(UNIT_CODES)}", "power_", "power", None]
            ),
            "metric": rng.choice([None, None, "", *metrics]),
            "columns": rng.choice(columns),
            "data": rng.choice(
                [None, *[[make_point() for _ in range(12)] + malformed_points] * 9]
            ),
        }

    blocks = [
        {"metric": metric, "results": [make_result() for _ in range(4)]}
        for metric in metrics
    ]
    return json.dumps(
        {"success": True, "data": [*blocks, {"metric": "power", "results": None}, None]}
    )


def _responses(file_names: list[str], make_body) -> list[dict]:
    bodies = [
        make_body()[:-2],
        make_body() + "}",
        '{"success": false, "data": null}',
        "[]",
    ]
    bodies += [make_body() for _ in file_names[len(bodies) :]]
    return [{"file_name": name, "body": body} for name, body in zip(file_names, bodies)]


def write_edge_case_rows(folder: SourceFolder, seed: int = 1) -> SourceFolder:
    rng = Random(seed)
    choice = rng.choice
    metrics = [
        "power",
        "POWER_MW",
        "emissions",
        "Co2_Emissions",
        " power",
        "energy",
        None,
    ]
    file_suffixes = ["20260417_20260424.json", "20260508_20260512.json"]
    file_suffixes += ["20260420_20260427.json", "20260417_20260424.json.tmp"]
    unit_columns = [
        {name: code} for code in [*UNIT_CODES, "LOST"] for name in ("unit_code", "unit")
    ] + [None] * 4
    region_columns = [
        {"network_region": "NSW1"},
        {"network_region": "", "region": "SA1"},
        {},
        None,
    ]
    station_names = [
        "Alpha",
        " ALPHA ",
        "Béta",
        "Beta",
        'G, "am"\nma',
        "Solo",
        "  ",
        "",
        None,
    ]
    tables = {
        "facility_catalogue": _random_catalogue(rng),
        "facility_readings": [
            {
                "line_no": 3 * i,
                "interval_ts": choice(
                    [None]
                    + [_random_timestamp(rng, READING_ANCHORS[: 2 + i // 200])] * 20
                ),
            }
            | _random_facility(rng)
            for i in range(900)
        ],
        "unit_observations": [
            {
                "interval_ts": _random_timestamp_string(
                    rng, ["2026-05-12", "2026-05-19"]
                ),
                "facility_code": choice(FACILITY_CODES),
                "unit_code": choice(UNIT_CODES[:1] * 12 + UNIT_CODES),
                "metric": choice(metrics[:4] * 3 + metrics),
                "value": choice(NUMERIC_STRINGS[:6] * 4 + NUMERIC_STRINGS + ["-3"]),
            }
            for _ in range(1500)
        ],
        "series_payloads": _responses(
            [
                f"batch_{i:03d}__{suffix}"
                for suffix in file_suffixes
                for i in (0, 1, 2, 3, 4, 1000)
            ],
            lambda: _random_response_body(
                rng, ["2026-04-17", "2026-05-12"], metrics, unit_columns
            ),
        ),
        "market_payloads": _responses(
            [f"market_NEM_{i}.json" for i in range(7)],
            lambda: _random_response_body(
                rng, ["2026-05-19"], ["price", "demand", "Price", None], region_columns
            ),
        ),
        "market_series": [
            {
                "line_no": 2 * i,
                "interval_ts": _random_timestamp(
                    rng, [*READING_ANCHORS[1:4], "2026-05-11T23:00", "2026-05-12T01:00"]
                ),
                "network_region": choice(["NEM", "NEM", "NSW1", "QLD1", "SA1", ""]),
                "price": choice([-16.0, 0.0, 50.5, 80.0, 3000.0, math.nan, None]),
                "demand": choice([900.0, 1200.5, math.nan, None]),
            }
            for i in range(700)
        ],
        "live_messages": [
            {
                "arrival_no": 5 * i,
                "received_at": _random_timestamp(rng, READING_ANCHORS),
                "payload": _random_payload(rng),
            }
            for i in range(2500)
        ],
        "power_stations": [
            {
                "station_id": i,
                "station_name": choice(station_names),
                "state": choice(["NSW", "WA", "NT", None]),
            }
            | {"lat": choice(LATITUDES), "lon": choice(LONGITUDES)}
            for i in range(60)
        ],
        "annual_reports": [
            {
                "report_id": 4 * i,
                "station_name": choice(
                    [name for name in station_names if name != "Solo"] + ["Elsewhere"]
                ),
                "reporting_entity": choice(["Big Co", "Big Co", "Small Co", "", None]),
                "primary_fuel": choice(["Wind", "Black Coal", "Hydro", "", None]),
                "reporting_year": choice(["2023-24", "", None]),
                "fy_start": choice([2014, 2023, 2024, None]),
                "electricity_prod_mwh": choice(
                    [0.0, -5.0, 1296.0, 1296.0, math.nan, None]
                ),
                "total_emissions_tco2e": choice(EMISSIONS),
            }
            for i in range(40)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        folder.add(name, rows[::2]).add(name, rows[1::2])
    return folder

"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom import schemas
from wattloom.domain import utc
from wattloom.session import create_literal_df
from wattloom.sources.files import Journal
from wattloom.sql_twins import build_sql

INPUT_SCHEMAS = {
    "facility_catalogue": schemas.CATALOGUE,
    "series_payloads": schemas.RESPONSE_FILE,
    "unit_observations": schemas.OBSERVATION,
    "facility_readings": schemas.READING,
    "live_messages": schemas.DELIVERY,
    "market_series": schemas.MARKET,
    "market_payloads": schemas.RESPONSE_FILE,
    "power_stations": schemas.STATION,
    "annual_reports": schemas.ANNUAL_REPORT,
}

# Force small inputs through the large-data code paths: multiple partitions and no broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.wattloom.broadcastLimitBytes": "-1",
    "spark.wattloom.maxRowsPerWindow": "10",
}


class SourceFolder(str):
    """An input folder path with helpers for adding files to its tables."""

    def add(self, table_name: str, rows: Sequence[dict] | pa.Table) -> SourceFolder:
        table_dir = Path(self, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])
            )
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        temp_path = table_dir / "_draft"
        pq.write_table(rows, temp_path)
        temp_path.rename(path)
        return self

    def write(self, relative_path: str, text: str) -> SourceFolder:
        path = Path(self, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
        return self


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def timestamp_at(minutes: float, start: str = "2026-04-02"):
    """Return the UTC timestamp ``minutes`` after ``start``, which defaults to a day in the archive week."""
    return utc(start) + timedelta(minutes=minutes)


def unit(code, fuel="wind", capacity=10.0, **fields) -> dict:
    return {
        "code": code,
        "fueltech_id": fuel,
        "status_id": "operating",
        "capacity_registered": capacity,
        **fields,
    }


def entry(entry_no: int, code, *units, **fields) -> dict:
    defaults = {
        "name": f"{code} Farm",
        "network_region": "NSW1",
        "location": {"lat": -33.0, "lng": 151.0},
    }
    return {
        "entry_no": entry_no,
        "code": code,
        "units": list(units),
        **defaults,
        **fields,
    }


def make_reading(
    line_no: int, code="A", minutes: float = 0, power=12.0, emissions=1.0, **fields
) -> dict:
    return {
        "line_no": line_no,
        "interval_ts": timestamp_at(minutes),
        "facility_code": code,
        "facility_name": f"{code} Farm",
        "network_region": "NSW1",
        "fueltech_id": "coal_black",
        "capacity_registered_mw": 100.0,
        "lat": -33.0,
        "lon": 151.0,
        "power_mw": power,
        "emissions_tco2e": emissions,
        **fields,
    }


def make_delivery(
    arrival_no: int, code="A", minutes: float = 0, power=12.0, **fields
) -> dict:
    body = make_reading(0, code, minutes, power)
    event_time = body.pop("interval_ts").isoformat()
    payload = json.dumps(
        {**body, "event_time": event_time, "published_at": event_time, **fields}
    )
    return {
        "arrival_no": arrival_no,
        "received_at": timestamp_at(minutes + 1),
        "payload": payload,
    }


def make_market_row(
    line_no: int, minutes: float, price, demand=1000.0, region="NEM"
) -> dict:
    return {
        "line_no": line_no,
        "interval_ts": timestamp_at(minutes),
        "network_region": region,
        "price": price,
        "demand": demand,
    }


def response(**series_by_metric: dict[str, list]) -> str:
    """Build a JSON response body, e.g. ``response(power={"U1": [[time, value]]})``."""
    blocks = [
        {
            "metric": metric,
            "results": [
                {"columns": {"unit_code": code}, "data": data}
                for code, data in series.items()
            ],
        }
        for metric, series in series_by_metric.items()
    ]
    return json.dumps({"success": True, "data": blocks})


def records(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the session time zone."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as sorted tuples, nulls first."""
    tuples = [tuple(row.values()) for row in records(rows.selectExpr(*columns or "*"))]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder: str | Path, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against an input folder."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            else:
                connection.register(
                    table_name, to_arrow_schema(INPUT_SCHEMAS[table_name]).empty_table()
                )
        return connection.sql(build_sql(query_name)).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    """Return rows sorted by non-float columns first, so rounding errors cannot change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a float tolerance of 1e-9."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} is not {expected_field}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"\n{actual_row} is not\n{expected_row}"


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from literal rows."""
    return create_literal_df(spark, rows, schema).repartition(3)


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


@contextmanager
def stopping_before(folder_name: str, nth: int = 1) -> Iterator[None]:
    """Inject a failure just before the nth commit to the given table and assert that the enclosed job raises it."""
    original_add, call_counter = Journal.add, count(1)

    def add_or_fail(journal: Journal, record: dict) -> None:
        if folder_name in journal.folder.path.split("/") and next(call_counter) == nth:
            raise RuntimeError("stopped by the test")
        original_add(journal, record)

    with patch.object(Journal, "add", add_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def run_in_parallel(
    names: Iterable[str], compute: Callable[[str], object]
) -> dict[str, Future]:
    """Return a completed future for each name. Calls run concurrently because each mostly waits on Spark."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compute, name) for name in names}

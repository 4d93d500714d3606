"""Parsing of cached raw API responses and planning of the requests missing from the cache."""

from __future__ import annotations

import logging
from datetime import UTC, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    inline,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from wattloom import schemas
from wattloom.defaults import BACKFILL_WINDOW
from wattloom.domain import TimeWindow
from wattloom.functions import times
from wattloom.functions.columns import first_non_empty, alias_columns
from wattloom.functions.json_text import parse_object, parse_object_tolerantly
from wattloom.functions.numbers import parse_number
from wattloom.jobs import job
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.ordering import number_rows
from wattloom.operators.reshape import with_columns_evaluated_once
from wattloom.plans.catalogue import (
    get_facility_units,
    deduplicate_units,
    get_operating_facility_codes,
)
from wattloom.session import run_concurrently, pin
from wattloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

# Maximum time span and number of facilities per API request.
REQUEST_SPAN = timedelta(days=7)
FACILITIES_PER_REQUEST = 25
MAX_LOGGED_EXAMPLES = 5


def _window_file_suffix(window: TimeWindow) -> str:
    """How the names of a request window's files end: ``batch_007__20260417_20260424.json``."""
    return f"__{window.start.astimezone(UTC):%Y%m%d}_{window.end.astimezone(UTC):%Y%m%d}.json"


def filter_files_by_window(files: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the cached files whose names match one of the window's requests."""
    expected_suffixes = [
        _window_file_suffix(request_window)
        for request_window in window.split(REQUEST_SPAN)
    ]
    suffix = regexp_extract("file_name", r"(?s)^batch_.*(__\d{8}_\d{8}\.json)\z", 1)
    return files.filter(suffix.isin(expected_suffixes))


def parse_response_series(files: DataFrame) -> DataFrame:
    """Parse responses into one row per time series, with at least one row per file so none is silently dropped.

    ``readable`` is false if the body is not complete JSON. ``points`` remains an array.
    """
    parse_attempts = [
        parse("body", schemas.RESPONSE_BODY)
        for parse in (parse_object, parse_object_tolerantly)
    ]
    parsed = with_columns_evaluated_once(files, response=coalesce(*parse_attempts))
    blocks = parsed.selectExpr(
        "file_name",
        "response IS NOT NULL AS readable",
        "explode_outer(response.data) AS block",
    )
    series = blocks.selectExpr(
        "file_name",
        "readable",
        "block.metric",
        "block.unit AS value_unit",
        "explode_outer(block.results) AS series",
    )
    return series.selectExpr(
        "* EXCEPT (series)",
        "series.name",
        "series.metric AS own_metric",
        "series.columns",
        "series.data AS points",
    )


def explode_series_points(series: DataFrame) -> DataFrame:
    """Explode series into one row per non-null point, with ``interval_ts`` and ``value`` as strings."""
    points = series.selectExpr("* EXCEPT (points)", "explode(points) AS point")
    flattened = points.selectExpr(
        "* EXCEPT (point)", "get(point, 0) AS interval_ts", "get(point, 1) AS value"
    )
    return flattened.filter("value IS NOT NULL")


def build_unit_facility_lookup(catalogue: DataFrame) -> DataFrame:
    """Map each unit code to the first facility that lists it. The lookup is broadcast if small enough."""
    return broadcast_if_small(
        deduplicate_units(get_facility_units(catalogue), "facility_code")
    )


def parse_unit_series(files: DataFrame, facility_lookup: DataFrame) -> DataFrame:
    """Parse response series and add their unit and facility codes, each null if unknown.

    The facility lookup is joined once per series, before the points are exploded.
    """
    code_from_name = regexp_extract("name", r"(?s)_(.*)", 1)
    unit_code = first_non_empty(
        "columns.unit_code", "columns.unit", code_from_name
    ).alias("unit_code")
    series = parse_response_series(files).select(
        "file_name", "readable", "metric", unit_code, "points"
    )
    return series.join(facility_lookup, "unit_code", "left")


def get_mapped_observations(series: DataFrame) -> DataFrame:
    """Return the points of units mapped to a facility, as raw observations."""
    points = explode_series_points(series.filter("facility_code IS NOT NULL"))
    return points.select(
        "file_name", "interval_ts", "facility_code", "unit_code", "metric", "value"
    )


def get_unmapped_points(series: DataFrame) -> DataFrame:
    return explode_series_points(
        series.filter("unit_code IS NOT NULL AND facility_code IS NULL")
    )


def unreadable_files(series: DataFrame) -> DataFrame:
    return series.filter("NOT readable").select("file_name")


def warn_distinct_values(values: DataFrame, description: str) -> int:
    """Return the distinct count of a single-column DataFrame, logging a warning with examples if it is non-zero."""
    values = values.toDF("value").distinct()
    examples = (
        values.orderBy("value")
        .limit(MAX_LOGGED_EXAMPLES)
        .agg(sort_array(collect_list("value")))
    )
    [(count, example_values)] = (
        values.agg(F.count("*")).withColumn("examples", examples.scalar()).collect()
    )
    if count:
        log.warning("%d %s, such as %s", count, description, ", ".join(example_values))
    return count


def read_observations(inputs: Inputs, window: TimeWindow) -> DataFrame:
    """Parse the window's files once, log unreadable files and unmapped units, and return the observations."""
    series = pin(
        parse_unit_series(
            filter_files_by_window(inputs.series_responses(), window),
            build_unit_facility_lookup(inputs.catalogue()),
        )
    )
    run_concurrently(
        inputs.spark,
        lambda: warn_distinct_values(unreadable_files(series), "unreadable files"),
        lambda: warn_distinct_values(
            get_unmapped_points(series).select("unit_code"),
            "unit codes without a facility",
        ),
    )
    return get_mapped_observations(series)


def summarise_unmapped(series: DataFrame) -> DataFrame:
    """Return the point count, file count and first file name for each unmapped unit."""
    counts_per_file = (
        get_unmapped_points(series).groupBy("unit_code", "file_name").count()
    )
    unit_stats = pin(
        counts_per_file.groupBy("unit_code").agg(
            *alias_columns(
                n_points=F.sum("count"),
                n_files=F.count("*"),
                first_file=F.min("file_name"),
            )
        )
    )
    last_example_code = (
        unit_stats.orderBy("unit_code")
        .limit(MAX_LOGGED_EXAMPLES)
        .agg(F.max("unit_code"))
        .scalar()
    )
    return unit_stats.withColumn("is_example", col("unit_code") <= last_example_code)


def find_missing_requests(
    facility_codes: DataFrame,
    cached_files: DataFrame,
    window: TimeWindow,
    batch_size: int = FACILITIES_PER_REQUEST,
) -> DataFrame:
    """Return the requests (one per request window and facility batch) that have no file in ``cached_files``."""
    request_windows = window.split(REQUEST_SPAN)
    numbered_codes, n_codes = number_rows(facility_codes, ["facility_code"], "place")
    batches = numbered_codes.groupBy(
        expr(f"(place - 1) DIV {batch_size}").alias("batch_no")
    ).agg(sort_array(collect_list("facility_code")).alias("facility_codes"))
    window_structs = [
        struct(
            times.instant(span.start),
            times.instant(span.end),
            lit(_window_file_suffix(span)),
        )
        for span in request_windows
    ]
    planned = batches.select(
        "*",
        inline(array(*window_structs)).alias("window_start", "window_end", "ending"),
    ).select(
        format_string("batch_%03d%s", "batch_no", "ending").alias("file_name"),
        "window_start",
        "window_end",
        "batch_no",
        "facility_codes",
    )
    missing = pin(
        planned.join(cached_files.select("file_name"), "file_name", "left_anti")
    )
    n_planned = len(request_windows) * -(-n_codes // batch_size)
    n_missing = missing.count()
    log.info(
        "%d windows, %d batches planned: %d cached, %d missing",
        len(request_windows),
        n_planned,
        n_planned - n_missing,
        n_missing,
    )
    return missing


@job
def payload_observations(
    spark: SparkSession, source: str, window: TimeWindow = BACKFILL_WINDOW
) -> DataFrame:
    """Parse the window's cached responses into one row per unit, metric and point."""
    return read_observations(Inputs(spark, source), window).withColumn(
        "value", parse_number("value")
    )


@job
def unmapped_units(
    spark: SparkSession, source: str, window: TimeWindow = BACKFILL_WINDOW
) -> DataFrame:
    """List the units whose data is dropped because they match no facility in the catalogue."""
    inputs = Inputs(spark, source)
    return summarise_unmapped(
        parse_unit_series(
            filter_files_by_window(inputs.series_responses(), window),
            build_unit_facility_lookup(inputs.catalogue()),
        )
    )


@job
def fetch_gap_plan(
    spark: SparkSession,
    source: str,
    window: TimeWindow = BACKFILL_WINDOW,
    batch_size: int = FACILITIES_PER_REQUEST,
) -> DataFrame:
    """List the requests missing from the cache so that an interrupted backfill can resume."""
    inputs = Inputs(spark, source)
    return find_missing_requests(
        get_operating_facility_codes(inputs.catalogue()),
        inputs.series_response_names(),
        window,
        batch_size,
    )

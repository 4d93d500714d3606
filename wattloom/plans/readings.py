"""Filtering, deduplication, geocoding and export of the archived wide facility readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    every,
    get,
    isnotnull,
    lit,
    when,
)

from wattloom import schemas
from wattloom.domain import MARKET_REGIONS
from wattloom.functions import fuels, geo
from wattloom.functions.columns import first_non_empty
from wattloom.functions.numbers import energy_mwh
from wattloom.jobs import job
from wattloom.operators.dedupe import first_per_key
from wattloom.operators.task_size import apply_partitioned_by_key
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store


def drop_null_keys(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``interval_ts`` or ``facility_code``."""
    return readings.filter("interval_ts IS NOT NULL AND facility_code IS NOT NULL")


def first_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by facility and interval, keeping the first to arrive."""
    return apply_partitioned_by_key(
        drop_null_keys(readings),
        schemas.WIDE_KEY,
        lambda df: first_per_key(df, schemas.WIDE_KEY, "line_no"),
    )


def prepare_market_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, then filter to market regions. All dashboard metrics use these rows.

    Adds ``fuel_group`` and the signed ``energy_mwh``. Region and fuel group are encoded as integers
    for the shuffle, so reports that need no other string column are deduplicated with a hash
    aggregate instead of a sort aggregate.
    """
    regions = lit(list(MARKET_REGIONS))
    encoded = readings.withColumns(
        {
            "network_region": array_position(regions, col("network_region")).cast("int")
            - 1,
            "fuel_group": fuels.fuel_group_index("fueltech_id"),
        }
    )
    output_columns = {
        "network_region": get(regions, "network_region"),
        "fuel_group": fuels.fuel_group_name("fuel_group"),
        "energy_mwh": energy_mwh("power_mw"),
    }
    return (
        first_readings(encoded)
        .filter("network_region >= 0")
        .withColumns(output_columns)
    )


def backfill_coordinates(
    df: DataFrame, has_valid_coords: Column, original_source: str, fallback_source: str
) -> DataFrame:
    """Replace invalid coordinates with the region centroid and record the provenance in ``geocode_source``."""
    centroid_lat, centroid_lon = geo.region_centroid()
    return df.withColumns(
        {
            "lat": when(has_valid_coords, col("lat")).otherwise(centroid_lat),
            "lon": when(has_valid_coords, col("lon")).otherwise(centroid_lon),
            "geocode_source": when(has_valid_coords, original_source).otherwise(
                fallback_source
            ),
        }
    )


def geocode(df: DataFrame) -> DataFrame:
    """Add ``state`` and backfill coordinates that are missing or outside Australia."""
    return backfill_coordinates(
        df.withColumn("state", geo.region_state()),
        geo.in_australia(),
        "api",
        "region_centroid",
    )


def summarise_geocode_sources(geocoded: DataFrame) -> DataFrame:
    """Count rows and facilities by region and geocode source."""
    return geocoded.groupBy("network_region", "geocode_source").agg(
        count("*").alias("n_rows"),
        count_distinct("facility_code").alias("n_facilities"),
        every(isnotnull("lat")).alias("mappable"),
    )


@job
def geocode_readings(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each reading with its state, coordinates and geocode source."""
    return geocode(Inputs(spark, source).readings())


@job
def geocode_provenance(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and facilities with original versus backfilled coordinates in each region."""
    return summarise_geocode_sources(geocode(Inputs(spark, source).readings()))


@job
def readings_csv_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the wide table to CSV in time order, then read the export back and return it.

    Empty strings are exported as null, since most CSV readers cannot distinguish the two.
    """
    # Also sorting by line_no lets Spark split duplicates of one key across several files.
    wide = (
        Inputs(spark, source)
        .readings()
        .orderBy(*schemas.WIDE_KEY, "line_no")
        .select(schemas.WIDE.names)
    )
    empty_to_null = {
        field.name: first_non_empty(field.name)
        for field in schemas.WIDE
        if field.dataType == schemas.TEXT
    }
    return Store(spark, target)["consolidated_csv"].replace(
        wide.withColumns(empty_to_null), csv=True
    )

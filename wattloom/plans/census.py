"""National power station census and spatial matching of stations and facilities."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc_nulls_last, lower, sqrt, struct, trim

from wattloom import schemas
from wattloom.domain import LAT_RANGE
from wattloom.functions import geo
from wattloom.functions.columns import first_non_empty, matches_selection
from wattloom.functions.numbers import positive_part, ratio_if_positive
from wattloom.jobs import job
from wattloom.operators import proximity
from wattloom.operators.dedupe import last_per_key
from wattloom.operators.lookup import broadcast_if_small, with_group_totals
from wattloom.operators.ordering import number_rows
from wattloom.plans.catalogue import build_facility_attributes
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store, count_table_rows

log = logging.getLogger(__name__)

MATCH_RADIUS_KM = 2.0
SITE_RADIUS_KM = 0.5
# Station marker size = MARKER_BASE + sqrt(annual MWh) / MARKER_DIVISOR.
MARKER_BASE = 4.0
MARKER_DIVISOR = 18.0

_MAX_ABS_LAT = max(map(abs, LAT_RANGE))


def station_key() -> Column:
    """Return the join key for reports and stations: the trimmed, lowercased name, or null if blank."""
    return first_non_empty(lower(trim("station_name")))


def build_census(stations: DataFrame, reports: DataFrame) -> DataFrame:
    """Left-join each station that has coordinates to its latest annual report."""
    join_key = station_key()
    named_reports = (
        reports.withColumn("name", join_key)
        .drop("station_name")
        .filter("name IS NOT NULL")
    )
    latest_reports = last_per_key(
        named_reports, ["name"], struct("fy_start", "report_id")
    ).selectExpr(
        "name",
        "report_id",
        "primary_fuel",
        "grid",
        "reporting_year",
        "electricity_prod_mwh AS production_mwh",
        "total_emissions_tco2e AS emissions_tco2e",
    )
    return (
        stations.filter(geo.has_coordinates())
        .withColumn("name", join_key)
        .join(broadcast_if_small(latest_reports), "name", "left")
        .fillna({"primary_fuel": "Unknown"})
        .withColumn(
            "intensity_tco2e_mwh",
            ratio_if_positive("emissions_tco2e", "production_mwh"),
        )
        .select(schemas.CENSUS.names)
    )


def rank_stations(
    census: DataFrame, states: Sequence[str] = (), fuels: Sequence[str] = ()
) -> DataFrame:
    """Filter stations by state and fuel and rank them by annual production. An empty filter matches all rows."""
    filtered = census.filter(
        matches_selection("state", states) & matches_selection("primary_fuel", fuels)
    ).select(
        "station_id",
        "station_name",
        "state",
        "primary_fuel",
        "reporting_year",
        "production_mwh",
        (sqrt(positive_part("production_mwh")) / MARKER_DIVISOR + MARKER_BASE).alias(
            "marker_size"
        ),
    )
    order = [desc_nulls_last("production_mwh"), "station_id"]
    return number_rows(filtered, order, "position").rows.select(
        *filtered.columns, "position"
    )


def match_nearest_facilities(
    stations: DataFrame, facilities: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Return each Australian station with its nearest facility and candidate count within ``radius_km``."""
    valid_stations = stations.filter(geo.in_australia())
    valid_facilities = facilities.filter(geo.in_australia())
    matched = proximity.find_nearest_within_radius(
        valid_stations, valid_facilities, "facility_code", radius_km, _MAX_ABS_LAT
    )
    return matched.select(
        "station_id", "station_name", "n_candidates", "facility_code", "distance_km"
    )


def assign_sites(facilities: DataFrame, radius_km: float = SITE_RADIUS_KM) -> DataFrame:
    """Assign each Australian facility to a site by single-linkage clustering and add site-level aggregates."""
    valid_facilities = facilities.filter(geo.in_australia()).select(
        "facility_code", "lat", "lon", "capacity_registered_mw"
    )
    site_aggs = {
        "site_code": F.min("facility_code"),
        "site_size": count("*"),
        "site_lat": avg("lat"),
        "site_lon": avg("lon"),
        "site_capacity_mw": F.sum("capacity_registered_mw"),
    }
    clustered = proximity.cluster_by_distance(
        valid_facilities, "site", radius_km, _MAX_ABS_LAT
    )
    return with_group_totals(clustered, ["site"], **site_aggs).select(
        "facility_code", *site_aggs
    )


@job
def station_census(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the station census as CSV: every station that has coordinates, with its latest annual report."""
    inputs = Inputs(spark, source)
    stations = inputs.stations()
    census = Store(spark, target)["station_census"].replace(
        build_census(stations, inputs.annual_reports()), csv=True
    )
    missing = {
        "coordinates": stations.filter(~geo.has_coordinates()),
        "report": census.filter("report_id IS NULL"),
    }
    log.info(
        "%(coordinates)d stations have no coordinates and %(report)d others no report",
        count_table_rows(missing),
    )
    return census


@job
def census_explorer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    states: Sequence[str] = ("NSW", "QLD", "VIC", "WA"),
    fuels: Sequence[str] = (
        "Black Coal",
        "Natural Gas",
        "Diesel",
        "Wind",
        "Solar",
        "Unknown",
    ),
) -> DataFrame:
    """Filter the census CSV by state and fuel, rank by production and add map marker sizes.

    Reads the census from ``target``, exporting it first if it is missing and the source has station data.
    Otherwise falls back to the source's prebuilt ``station_census.csv``, or returns no rows if that is missing.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)
    if store["station_census"].exists():
        census = store["station_census"].read()
    elif inputs.has("power_stations"):
        census = station_census(spark, source, store.path)
    else:
        census = inputs.census()
    return rank_stations(census, states, fuels)


@job
def station_facility_match(
    spark: SparkSession, source: str, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Match each census station to the nearest facility, so annual reports and telemetry can be compared."""
    inputs = Inputs(spark, source)
    return match_nearest_facilities(
        inputs.stations(), build_facility_attributes(inputs.catalogue()), radius_km
    )


@job
def map_site_clusters(
    spark: SparkSession, source: str, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Cluster nearby facilities into sites to avoid overlapping map markers."""
    return assign_sites(
        build_facility_attributes(Inputs(spark, source).catalogue()), radius_km
    )

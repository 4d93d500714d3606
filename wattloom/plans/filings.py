"""Annual corporate filings for power stations and their reconciliation with telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, try_divide

from wattloom.functions.columns import first_non_empty
from wattloom.functions.numbers import energy_mwh, ratio_if_positive
from wattloom.jobs import job
from wattloom.operators.dedupe import first_per_key, last_per_key
from wattloom.operators.lookup import broadcast_if_small, with_group_totals
from wattloom.operators.ordering import number_rows
from wattloom.plans.catalogue import dimensions, build_facility_attributes
from wattloom.plans.census import (
    MATCH_RADIUS_KM,
    build_census,
    match_nearest_facilities,
    station_key,
)
from wattloom.plans.readings import first_readings
from wattloom.plans.warehouse import get_load_metadata, read_stored_warehouse
from wattloom.session import pin, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

REPORTED_MEASURES = (
    "electricity_prod_mwh",
    "scope1_emissions_tco2e",
    "scope2_emissions_tco2e",
    "total_emissions_tco2e",
)


def _with_intensity(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "intensity_tco2e_mwh",
        ratio_if_positive("total_emissions_tco2e", "electricity_prod_mwh"),
    )


def get_latest_filings(reports: DataFrame) -> DataFrame:
    """Return the latest filing per station and year, with a filing count and a flag for restated measures.

    Reports missing a station name or year are dropped because they cannot be deduplicated.
    """
    filings = reports.select(
        station_key().alias("station_key"),
        "fy_start",
        "report_id",
        first_non_empty(trim("reporting_entity")).alias("reporting_entity"),
        "primary_fuel",
        *REPORTED_MEASURES,
    )
    keys = ["station_key", "fy_start"]
    measures = struct(*REPORTED_MEASURES)
    is_restated = F.min(measures) != F.max(measures)
    return last_per_key(
        filings.dropna(subset=keys),
        keys,
        "report_id",
        n_filings=count("*"),
        is_restated=is_restated,
    )


def build_corporations(filings: DataFrame) -> DataFrame:
    """Build the corporation dimension from ``get_latest_filings`` output, with surrogate keys in name order."""
    names = filings.select("reporting_entity").dropna().distinct()
    return number_rows(names, ["reporting_entity"], "corporation_id").rows


def lookup_warehouse_keys(stations: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """Map each station name to the ``facility_id`` and ``fuel_id`` of its nearest facility match."""
    matches = match_nearest_facilities(
        stations, facility_dim.select("facility_code", "lat", "lon")
    )
    matches = matches.select(
        station_key().alias("station_key"), "distance_km", "facility_code"
    ).dropna()
    nearest = first_per_key(
        matches, ["station_key"], struct(F.round("distance_km", 6), "facility_code")
    )
    return nearest.join(facility_dim, "facility_code").select(
        "station_key", "facility_id", "fuel_id"
    )


def aggregate_by_corporation_year(filings: DataFrame) -> DataFrame:
    """Compute totals, emissions share and year-over-year change per corporation and year.

    ``filings`` is the output of ``get_latest_filings``. Each corporation's window partition holds
    one row per year, regardless of how many stations it owns.
    """
    annual_totals = (
        filings.filter("reporting_entity IS NOT NULL")
        .groupBy("reporting_entity", "fy_start")
        .agg(
            count("*").alias("n_stations"),
            *[F.sum(name).alias(name) for name in REPORTED_MEASURES],
        )
    )
    emissions = col("total_emissions_tco2e")
    prior_year_window = (
        Window.partitionBy("reporting_entity")
        .orderBy(col("fy_start").cast("long"))
        .rangeBetween(-1, -1)
    )
    return (
        with_group_totals(
            _with_intensity(annual_totals), ["fy_start"], all_tco2e=F.sum(emissions)
        )
        .withColumn("emissions_share", try_divide(emissions, "all_tco2e"))
        .withColumn(
            "change_tco2e", emissions - F.sum(emissions).over(prior_year_window)
        )
        .drop("all_tco2e")
    )


def compute_metered_intensities(readings: DataFrame) -> DataFrame:
    """Compute each facility's carbon intensity over intervals with positive power and non-negative emissions."""
    return (
        first_readings(readings)
        .filter("power_mw > 0 AND emissions_tco2e >= 0")
        .groupBy("facility_code")
        .agg(
            count("*").alias("n_readings"),
            try_divide(F.sum("emissions_tco2e"), F.sum(energy_mwh("power_mw"))).alias(
                "metered_intensity"
            ),
        )
    )


def compare_intensities(
    census: DataFrame, matches: DataFrame, metered: DataFrame
) -> DataFrame:
    """Compare each station's reported intensity with its matched facility's metered intensity, where both exist."""
    reported = census.selectExpr(
        "station_id", "reporting_year", "intensity_tco2e_mwh AS reported_intensity"
    )
    return (
        matches.join(reported.filter("reported_intensity IS NOT NULL"), "station_id")
        .join(broadcast_if_small(metered), "facility_code")
        .selectExpr(
            "station_id",
            "station_name",
            "facility_code",
            "reporting_year",
            "n_readings",
            "reported_intensity",
            "metered_intensity",
            "metered_intensity - reported_intensity AS intensity_gap",
        )
    )


@job
def annual_report_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the corporation dimension and one fact row per station and reporting year, using the latest filing.

    Stations matched to a nearby facility get its dimension keys, so the facts can be joined to the
    warehouse in ``target``. These keys are null if the source has no station data.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)
    filings = pin(get_latest_filings(inputs.annual_reports()))
    corporation_dim = broadcast_if_small(
        store["corporation"].replace(build_corporations(filings))
    )
    facts = (
        _with_intensity(filings)
        .join(corporation_dim, "reporting_entity", "left")
        .drop("reporting_entity")
    )
    if inputs.has("power_stations"):
        tables = (
            read_stored_warehouse(store)
            or dimensions(build_facility_attributes(inputs.catalogue()))._asdict()
        )
        warehouse_keys = lookup_warehouse_keys(inputs.stations(), tables["facility"])
    else:
        warehouse_keys = create_literal_df(
            spark, [], "station_key string, facility_id long, fuel_id int"
        )
    return store["annual_report"].replace(
        facts.join(warehouse_keys, "station_key", "left"), **get_load_metadata(store)
    )


@job
def corporate_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate reported production and emissions by corporation and year to show top emitters and trends."""
    return aggregate_by_corporation_year(
        get_latest_filings(Inputs(spark, source).annual_reports())
    )


@job
def reported_against_metered(
    spark: SparkSession, source: str, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Compare each station's latest reported carbon intensity with its nearest facility's metered intensity.

    A large gap suggests a filing error, a metering error, or a false match between two nearby plants.
    """
    inputs = Inputs(spark, source)
    stations = inputs.stations()
    matches = match_nearest_facilities(
        stations, build_facility_attributes(inputs.catalogue()), radius_km
    )
    census = build_census(stations, inputs.annual_reports())
    return compare_intensities(
        census, matches, compute_metered_intensities(inputs.readings())
    )

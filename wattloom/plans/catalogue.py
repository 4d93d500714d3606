"""Facility catalogue transformations: units, facilities and their dimension tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    mode,
    posexplode_outer,
    row_number,
    struct,
)

from wattloom.domain import NETWORK
from wattloom.functions import fuels, geo
from wattloom.functions.columns import first_non_empty, alias_columns
from wattloom.functions.numbers import nan_to_null, total
from wattloom.jobs import job
from wattloom.operators.components import connected_components, with_component
from wattloom.operators.dedupe import first_per_key
from wattloom.operators.lookup import broadcast_if_small, with_group_totals
from wattloom.operators.ordering import number_rows
from wattloom.session import run_concurrently, pin
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import StaleTableError, Store

log = logging.getLogger(__name__)


class Dimensions(NamedTuple):
    facility: DataFrame
    fuel_type: DataFrame


def _coalesce_coordinate(*field_names: str) -> Column:
    """Return the first valid coordinate among ``field_names``. The source uses 0 for unknown coordinates."""
    return expr(
        f"coalesce({', '.join(f'nullif(nanvl(location.{name}, 0D), 0D)' for name in field_names)})"
    )


def explode_units(catalogue: DataFrame) -> DataFrame:
    """One row per listed unit, or per entry without units; entries without a code included."""
    entries = catalogue.select("*", posexplode_outer("units").alias("place", "unit"))
    return entries.select(
        "entry_no",
        expr("ifnull(place + 1, 0)").alias("unit_no"),
        first_non_empty("code", "facility_code").alias("facility_code"),
        col("name").alias("facility_name"),
        first_non_empty("network_id", lit(NETWORK)).alias("network_id"),
        "network_region",
        _coalesce_coordinate("lat", "latitude").alias("lat"),
        _coalesce_coordinate("lng", "longitude", "lon").alias("lon"),
        col("unit.code").alias("unit_code"),
        "unit.fueltech_id",
        "unit.status_id",
        nan_to_null("unit.capacity_registered").alias("capacity_registered_mw"),
        "unit.dispatch_type",
        nan_to_null("unit.emissions_factor_co2").alias("emissions_factor_co2"),
    )


def get_facility_units(catalogue: DataFrame) -> DataFrame:
    """Return the unit rows of all entries that have a facility code."""
    return explode_units(catalogue).filter("facility_code IS NOT NULL")


def deduplicate_units(units: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by unit code, keeping ``columns`` from the first occurrence in the catalogue."""
    units_with_code = units.filter("unit_code IS NOT NULL").select(
        "unit_code", "entry_no", "unit_no", *columns
    )
    return first_per_key(
        units_with_code, ["unit_code"], struct("entry_no", "unit_no")
    ).select("unit_code", *columns)


def build_facility_attributes(catalogue: DataFrame) -> DataFrame:
    """Return each facility's first non-null name, region and coordinates, most common fuel and total capacity."""

    def first_non_null(name: str) -> Column:
        return expr(
            f"min_by({name}, entry_no) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    return (
        get_facility_units(catalogue)
        .groupBy("facility_code")
        .agg(
            first_non_null("facility_name"),
            first_non_null("network_region"),
            mode("fueltech_id", deterministic=True).alias("fueltech_id"),
            total("capacity_registered_mw").alias("capacity_registered_mw"),
            first_non_null("lat"),
            first_non_null("lon"),
        )
    )


def get_operating_facility_codes(catalogue: DataFrame) -> DataFrame:
    """Return the facility codes to request data for: those with a unit that is operating or has no status."""
    is_operating = expr("lower(ifnull(status_id, '')) IN ('operating', '')")
    return (
        get_facility_units(catalogue)
        .filter(is_operating)
        .select("facility_code")
        .distinct()
    )


def build_fuel_types(facilities: DataFrame) -> DataFrame:
    """Assign IDs to the facilities' fuels and classify them. The unpartitioned window covers only distinct fuel names."""
    fuel_names = facilities.selectExpr("fueltech_id AS fuel_name").dropna().distinct()
    return fuel_names.select(
        row_number().over(Window.orderBy("fuel_name")).alias("fuel_id"),
        "fuel_name",
        fuels.is_renewable("fuel_name").alias("is_renewable"),
        fuels.fuel_category("fuel_name").alias("category"),
    )


def dimensions(attributes: DataFrame) -> Dimensions:
    """Build the facility and fuel type dimensions from the output of ``build_facility_attributes``."""
    facilities, fuel_type = run_concurrently(
        attributes.sparkSession,
        lambda: number_rows(attributes, ["facility_code"], "facility_id").rows,
        lambda: broadcast_if_small(build_fuel_types(attributes)),
    )
    fuel_ids = fuel_type.selectExpr("fuel_name AS fueltech_id", "fuel_id")
    facility = facilities.join(fuel_ids, "fueltech_id", "left").select(
        "facility_id",
        "facility_code",
        "facility_name",
        geo.region_state().alias("state"),
        "network_region",
        lit(True).alias("grid_connected"),
        "lat",
        "lon",
        geo.point().alias("geom"),
        "fuel_id",
        "fueltech_id",
        "capacity_registered_mw",
    )
    return Dimensions(facility, fuel_type)


def find_alias_groups(catalogue: DataFrame) -> DataFrame:
    """Group facilities into connected components based on shared unit codes."""
    facility_units = get_facility_units(catalogue).select(
        "facility_code", first_non_empty("unit_code").alias("unit_code")
    )
    facility_units = pin(facility_units.distinct())
    # Link facilities that share a unit to its smallest facility code, which connects them with one edge each.
    shared_units = (
        facility_units.filter("unit_code IS NOT NULL")
        .groupBy("unit_code")
        .agg(*alias_columns(hub=F.min("facility_code"), n_listers=count("*")))
        .filter("n_listers > 1")
    )
    edges = facility_units.join(broadcast_if_small(shared_units), "unit_code", "left")
    facilities = edges.groupBy("facility_code").agg(
        count("hub").alias("n_shared_units")
    )
    components = connected_components(edges, "facility_code", "hub")
    grouped = with_component(facilities, "facility_code", components, "group_code")
    with_group_size = with_group_totals(grouped, ["group_code"], group_size=count("*"))
    return with_group_size.select(
        "facility_code", "group_code", "group_size", "n_shared_units"
    )


def _store_dimension(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a dimension table, unless it belongs to a loaded warehouse whose fact tables reference its keys."""
    if "load_id" not in store[name].progress():
        return store[name].replace(df)
    stored_df = store[name].read()
    # Round before comparing, since floating-point sums can differ slightly between runs.
    old_df, new_df = (
        frame.select(
            *(
                F.round(column, 6) if dtype == "double" else column
                for column, dtype in df.dtypes
            )
        )
        for frame in (stored_df, df)
    )
    if not old_df.exceptAll(new_df).union(new_df.exceptAll(old_df)).isEmpty():
        raise StaleTableError(
            f"the facts in {store.path} are keyed to another {name} table; load the warehouse again"
        )
    return stored_df


@job
def catalogue_units(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flatten the nested catalogue into a stored table with one row per generating unit."""
    units = Store(spark, target)["catalogue_units"].replace(
        get_facility_units(Inputs(spark, source).catalogue())
    )
    [counts] = units.agg(count_distinct("facility_code"), count("*")).collect()
    log.info("the catalogue lists %d facilities in %d unit rows", *counts)
    return units


@job
def operating_facilities(spark: SparkSession, source: str) -> DataFrame:
    """List the facilities for which telemetry should be requested."""
    return get_operating_facility_codes(Inputs(spark, source).catalogue())


@job
def facility_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the facility dimension: surrogate key, most common fuel, total capacity and point geometry."""
    attributes = build_facility_attributes(Inputs(spark, source).catalogue())
    return _store_dimension(
        Store(spark, target), "facility", dimensions(attributes).facility
    )


@job
def fuel_type_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the fuel dimension: every facility's most common fuel with its key, category and renewable flag."""
    attributes = build_facility_attributes(Inputs(spark, source).catalogue())
    return _store_dimension(
        Store(spark, target), "fuel_type", build_fuel_types(attributes)
    )


@job
def facility_alias_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find facilities that share unit codes.

    A shared unit's output is attributed to the first facility that lists it, but its capacity counts
    towards all of them, so their metrics are misleading unless analysed as a group.
    """
    return find_alias_groups(Inputs(spark, source).catalogue())

"""Staging and mart models, defined as pure DataFrame transformations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from wattloom.domain import MEASURES
from wattloom.functions import fuels, geo, times
from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import energy_mwh, ratio_if_positive, sum_if
from wattloom.operators.lookup import join_with_partitioning
from wattloom.operators.task_size import Step

FACILITY_COLUMNS = [
    "facility_code",
    "facility_name",
    "network_region",
    "state",
    "fueltech_id",
    "fuel_category",
    "is_renewable",
    "capacity_registered_mw",
    "lat",
    "lon",
]
_AMOUNTS = ("energy_mwh", "emissions_tco2e")


def stage_facilities(facility: DataFrame, fuel_type: DataFrame) -> DataFrame:
    """Filter facilities to the market regions and add the fuel category and renewable flag."""
    fuel_lookup = fuel_type.selectExpr(
        "fuel_id", "category AS fuel_category", "is_renewable"
    )
    staged = facility.filter(geo.is_market_region()).join(
        fuel_lookup, "fuel_id", "left"
    )
    return staged.select("facility_id", *FACILITY_COLUMNS, "fuel_id", "grid_connected")


def dim_facility(staged_facilities: DataFrame) -> DataFrame:
    """Build the facility dimension for the marts."""
    leading_cols = ["facility_id", "facility_code", "facility_name", "state"]
    return staged_facilities.select(
        *leading_cols, *[name for name in FACILITY_COLUMNS if name not in leading_cols]
    )


def get_market_facilities(attributes: DataFrame) -> DataFrame:
    """Return the facility dimension without its surrogate key, so reports avoid the cost of generating it."""
    derived_cols = {
        "state": geo.region_state(),
        "fuel_category": fuels.fuel_category("fueltech_id"),
        "is_renewable": fuels.is_renewable("fueltech_id"),
    }
    return (
        attributes.filter(geo.is_market_region())
        .withColumns(derived_cols)
        .select(FACILITY_COLUMNS)
    )


def stage_facts(facts: DataFrame) -> DataFrame:
    """Add local time, UTC date and signed energy columns to the facts."""
    return facts.withColumns(
        {
            "interval_local": times.local_clock("interval_ts"),
            "interval_date": times.utc_date("interval_ts"),
            "local_hour": times.local_hour("interval_ts"),
            "energy_mwh": energy_mwh("power_mw"),
        }
    )


def facility_intervals(staged_facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact mart by inner joining the staged facts to the market facility dimension."""
    return staged_facts.join(dimension, "facility_id").select(
        "obs_id",
        "interval_ts",
        "interval_local",
        "interval_date",
        "local_hour",
        "facility_id",
        *FACILITY_COLUMNS,
        "power_mw",
        "energy_mwh",
        "emissions_tco2e",
        _intensity(),
    )


def build_natural_key_facts(
    deduplicated_readings: DataFrame,
    facilities: DataFrame,
    repartition: Step = lambda df: df,
) -> DataFrame:
    """Build fact mart rows with natural keys from deduplicated readings and ``get_market_facilities`` output.

    ``repartition`` can shuffle the rows for storage. It runs while they are narrowest to minimise shuffle size.
    """
    readings = deduplicated_readings.select(
        "facility_code", "interval_ts", "line_no", *MEASURES
    )
    facts = stage_facts(
        join_with_partitioning(readings, facilities, "facility_code", repartition)
    )
    attribute_cols = facilities.drop("facility_code").columns
    return facts.select(
        *facts.drop(*attribute_cols).columns, *attribute_cols, _intensity()
    )


def _intensity() -> Column:
    return ratio_if_positive("emissions_tco2e", "energy_mwh").alias(
        "intensity_tco2e_mwh"
    )


def _aggregate_by_facility(
    facts: DataFrame, facilities: DataFrame, *period_cols: str, **counts: Column
) -> DataFrame:
    """Aggregate facts by facility and period, then join the facility attributes.

    Aggregating first limits the join input to a few rows per facility, regardless of fact volume.
    """
    counts = alias_columns(
        n_observations=count("*"), n_powers=count("power_mw"), **counts
    )
    totals = facts.groupBy("facility_code", *period_cols).agg(
        *counts, *_sum_columns("power_mw", *_AMOUNTS)
    )
    return totals.join(facilities, "facility_code")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def fuel_mix_daily(
    facts: DataFrame, facilities: DataFrame, **counts: Column
) -> DataFrame:
    """Compute energy, emissions, intensity and any additional ``counts`` per UTC date and technology."""
    daily_totals = (
        _aggregate_by_facility(facts, facilities, "interval_date", **counts)
        .groupBy("interval_date", "fuel_category", "fueltech_id", "is_renewable")
        .agg(
            *_sum_columns("n_observations"),
            count("*").alias("n_facilities"),
            *_sum_columns(*_AMOUNTS, *counts),
        )
    )
    return daily_totals.select(
        *[name for name in daily_totals.columns if name not in counts],
        _intensity(),
        *counts,
    )


def region_intensity(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute energy, emissions, intensity and renewable share per region."""
    renewable_energy = sum_if(col("is_renewable"), "energy_mwh")
    region_totals = (
        _aggregate_by_facility(facts, facilities)
        .groupBy("network_region", "state")
        .agg(
            *alias_columns(n_facilities=count("*"), renewable_mwh=renewable_energy),
            *_sum_columns(*_AMOUNTS),
        )
    )
    return region_totals.select(
        "network_region",
        "state",
        "n_facilities",
        "energy_mwh",
        (col("energy_mwh") / 1e6).alias("energy_twh"),
        "emissions_tco2e",
        _intensity(),
        try_divide("renewable_mwh", "energy_mwh").alias("renewable_share"),
    )


def diurnal_profile(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute mean power and total energy and emissions per local hour and fuel category."""
    mean_power = try_divide(F.sum("power_mw"), F.sum("n_powers"))
    return (
        _aggregate_by_facility(facts, facilities, "local_hour")
        .groupBy("local_hour", "fuel_category")
        .agg(
            *_sum_columns("n_observations"),
            mean_power.alias("avg_power_mw"),
            *_sum_columns(*_AMOUNTS),
        )
    )


# Aggregate mart builders. Each takes staged facts with a facility_code column and the facilities to include.
AGGREGATES = {
    "agg_fuel_mix_daily": fuel_mix_daily,
    "agg_region_intensity": region_intensity,
    "agg_diurnal_profile": diurnal_profile,
}

"""Metrics for individual generating units, computed from raw telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lower,
    percentile_approx,
    try_divide,
    when,
)

from wattloom.defaults import OBSERVATION_WINDOW
from wattloom.domain import MEASURE_METRICS, MEASURES, TimeWindow
from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import (
    energy_mwh,
    parse_number,
    positive_part,
    ratio_if_positive,
)
from wattloom.jobs import job
from wattloom.operators.lookup import broadcast_if_small, with_group_totals
from wattloom.operators.reshape import with_columns_evaluated_once
from wattloom.plans.catalogue import deduplicate_units, explode_units
from wattloom.plans.observations import get_valid_observations
from wattloom.session import pin
from wattloom.sources.inputs import Inputs

POWER_QUANTILES = {"p25_mw": 0.25, "p50_mw": 0.5, "p75_mw": 0.75, "p95_mw": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A fit requires at least an hour's worth of intervals with non-negligible generation.
MIN_FIT_PAIRS = 12
MIN_FIT_ENERGY_MWH = 1e-6


def compute_output_shares(
    observations: DataFrame, catalogue: DataFrame, window: TimeWindow
) -> DataFrame:
    """Compute each unit's generated energy, share of facility output and ratio of peak power to capacity."""
    unit_keys = ["facility_code", "unit_code"]
    power = get_valid_observations(
        observations.dropna(subset=unit_keys), window, only="power_mw"
    )
    unit_stats = (
        power.groupBy(*unit_keys, "instant")
        .agg(avg("amount").alias("mw"))
        .groupBy(*unit_keys)
        .agg(
            count("*").alias("n_intervals"),
            F.max("mw").alias("peak_mw"),
            energy_mwh(F.sum(positive_part("mw"))).alias("generated_mwh"),
        )
    )
    capacities = deduplicate_units(explode_units(catalogue), "capacity_registered_mw")
    return (
        with_group_totals(
            unit_stats, ["facility_code"], facility_mwh=F.sum("generated_mwh")
        )
        .join(broadcast_if_small(capacities), "unit_code", "left")
        .select(
            *unit_stats.columns,
            try_divide("generated_mwh", "facility_mwh").alias("facility_share"),
            col("capacity_registered_mw").alias("capacity_mw"),
            ratio_if_positive("peak_mw", "capacity_registered_mw").alias("peak_load"),
        )
    )


def fit_emission_factors(observations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fit each unit's emission factor by least-squares regression of emissions on energy, with no intercept.

    Residuals are computed in a second pass: the fits are nearly perfect, so deriving the error from
    the sums of squares would cause catastrophic cancellation.
    """
    power, emissions = (
        avg(when(col("measure") == measure, col("amount"))) for measure in MEASURES
    )
    pairs = pin(
        get_valid_observations(observations.filter("unit_code IS NOT NULL"))
        .groupBy("unit_code", "instant")
        .agg(*alias_columns(mwh=energy_mwh(power), tco2e=emissions))
        .filter((col("mwh") > MIN_FIT_ENERGY_MWH) & isnotnull("tco2e"))
        .drop("instant")
    )
    fitted_factors = (
        pairs.groupBy("unit_code")
        .agg(
            count("*").alias("n_pairs"),
            expr("sum(mwh * tco2e) / sum(mwh * mwh)").alias("fitted_factor"),
        )
        .filter(col("n_pairs") >= MIN_FIT_PAIRS)
    )
    nominal_factors = deduplicate_units(
        explode_units(catalogue), "emissions_factor_co2"
    ).toDF("unit_code", "catalogue_factor")
    return (
        pairs.join(broadcast_if_small(fitted_factors), "unit_code")
        .groupBy(*fitted_factors.columns)
        .agg(expr("sqrt(avg(pow(tco2e - fitted_factor * mwh, 2)))").alias("rmse_tco2e"))
        .join(nominal_factors, "unit_code", "left")
    )


def compute_power_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quantiles of unit power per facility."""
    power = observations.filter(
        isnotnull("facility_code") & lower("metric").isin(*MEASURE_METRICS["power_mw"])
    )
    quantile_array = percentile_approx(
        "mw", list(POWER_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = {
        name: quantile_array[index] for index, name in enumerate(POWER_QUANTILES)
    }
    return (
        with_columns_evaluated_once(power, mw=parse_number("value"))
        .filter("mw IS NOT NULL")
        .groupBy("facility_code")
        .agg(
            *alias_columns(
                n_values=count("*"), min_mw=F.min("mw"), **quantiles, max_mw=F.max("mw")
            )
        )
    )


@job
def unit_output_shares(
    spark: SparkSession, source: str, window: TimeWindow = OBSERVATION_WINDOW
) -> DataFrame:
    """Report each unit's share of facility output and its peak capacity utilisation."""
    inputs = Inputs(spark, source)
    return compute_output_shares(inputs.observations(), inputs.catalogue(), window)


@job
def emission_factor_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each unit's emissions per MWh from telemetry, alongside the catalogue's nominal factor."""
    inputs = Inputs(spark, source)
    return fit_emission_factors(inputs.observations(), inputs.catalogue())


@job
def approx_power_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of unit power for each facility from raw observations."""
    return compute_power_quantiles(Inputs(spark, source).observations())

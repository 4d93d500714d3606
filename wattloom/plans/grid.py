"""Grid-level dashboard metrics. The transformations take the output of ``prepare_market_readings``."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wattloom.domain import DAY, HOUR, TimeWindow
from wattloom.functions import fuels, labels, times
from wattloom.functions.columns import first_match, alias_columns
from wattloom.functions.numbers import ratio_if_positive, ratio_or_zero, total, sum_if
from wattloom.jobs import job
from wattloom.operators.reshape import fill_missing_combinations
from wattloom.plans.stored_marts import open_report_data
from wattloom.session import create_literal_df

SUBTOTALS = {"Renewables": fuels.RENEWABLE_GROUPS, "Fossils": fuels.FOSSIL_GROUPS}
MIN_TECHNOLOGY_MWH = 1000.0


def _global_window():
    """Return an unpartitioned window. Use only on small aggregates with one row per fuel, region or hour."""
    return Window.partitionBy()


def _wall_clock_hour():
    """Truncate to the local hour. Both occurrences of the repeated hour at the end of DST get the same value."""
    return times.period_start(times.to_local("interval_ts"), HOUR).alias("hour")


def compute_headline_totals(readings: DataFrame) -> DataFrame:
    """Return a single row with grid totals, renewable and fossil shares, and the period covered."""
    # Pre-aggregate by facility and region so the two distinct counts run on far fewer rows.
    facility_totals = readings.groupBy(
        "facility_code", "network_region", "fuel_group"
    ).agg(
        *alias_columns(
            n=count("*"),
            mwh=F.sum("energy_mwh"),
            tco2e=F.sum("emissions_tco2e"),
            first_ts=F.min("interval_ts"),
            last_ts=F.max("interval_ts"),
        )
    )
    shares = {
        name: ratio_or_zero(
            sum_if(col("fuel_group").isin(*groups), "mwh"), total("mwh")
        )
        for name, groups in (
            ("renewable_share", fuels.RENEWABLE_GROUPS),
            ("fossil_share", fuels.FOSSIL_GROUPS),
        )
    }
    kpis = facility_totals.agg(
        *alias_columns(
            n_rows=total("n"),
            n_generating=count_distinct("facility_code"),
            n_regions=count_distinct("network_region"),
            energy_twh=total("mwh") / 1e6,
            emissions_mt=total("tco2e") / 1e6,
            intensity=ratio_or_zero(total("tco2e"), total("mwh")),
            **shares,
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
        )
    )
    days = bround(times.elapsed("first_ts", "last_ts", DAY)).cast("int")
    return kpis.withColumn("window_days", when(days < 1, 1).otherwise(days)).withColumn(
        "span_label", labels.span_label("window_days")
    )


def compute_fuel_mix(readings: DataFrame) -> DataFrame:
    """Aggregate energy and emissions by fuel group, with percentages and renewable and fossil subtotals."""
    measures = {"energy_gwh": "energy_mwh", "emissions_kt": "emissions_tco2e"}
    fuel_totals = readings.groupBy("fuel_group").agg(
        *[F.sum(measure).alias(measure) for measure in measures.values()]
    )
    subtotal_label = first_match(
        {name: col("fuel_group").isin(*groups) for name, groups in SUBTOTALS.items()}
    )
    subtotal_placeholders = create_literal_df(
        readings.sparkSession, [(name,) for name in SUBTOTALS], "source string"
    )
    fuel_mix = (
        fuel_totals.withColumn(
            "source", explode(array_compact(array("fuel_group", subtotal_label)))
        )
        .unionByName(subtotal_placeholders, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *[(total(measure) / 1000).alias(name) for name, measure in measures.items()]
        )
        .withColumn("is_subtotal", col("source").isin(*SUBTOTALS))
    )

    def percent_of_total(name: str):
        return 100 * ratio_or_zero(
            name, F.sum(when(~col("is_subtotal"), col(name))).over(_global_window())
        )

    return fuel_mix.select(
        "source",
        array_position(lit([*fuels.FUEL_GROUPS, *SUBTOTALS]), col("source"))
        .cast("int")
        .alias("position"),
        "is_subtotal",
        "energy_gwh",
        percent_of_total("energy_gwh").alias("energy_pct"),
        "emissions_kt",
        percent_of_total("emissions_kt").alias("emissions_pct"),
    )


def pivot_hourly_energy(readings: DataFrame) -> DataFrame:
    """Pivot energy to one row per local hour and one column per fuel group, clamping negative net energy to 0."""
    fuel_columns = {
        f"{group.lower()}_gwh": greatest(
            sum_if(col("fuel_group") == group, "mwh") / 1000, lit(0.0)
        )
        for group in fuels.FUEL_GROUPS
    }
    hourly_energy = readings.groupBy(_wall_clock_hour(), "fuel_group").agg(
        F.sum("energy_mwh").alias("mwh")
    )
    return (
        hourly_energy.groupBy(times.to_utc_ntz("hour").alias("hour_local"))
        .agg(*alias_columns(**fuel_columns))
        .withColumn("total_gwh", reduce(operator.add, map(col, fuel_columns)))
        .withColumn("avg_total_gw", avg("total_gwh").over(_global_window()))
    )


def compute_hourly_extremes(readings: DataFrame) -> DataFrame:
    """Compute the min, mean and max hourly energy and the earliest peak hour for each fuel group."""
    hourly_energy = readings.groupBy(_wall_clock_hour(), "fuel_group").agg(
        (total("energy_mwh") / 1000).alias("gwh")
    )
    densified = fill_missing_combinations(
        hourly_energy, "hour", "fuel_group", fuels.FUEL_GROUPS, "gwh"
    )
    is_peak = col("gwh") >= F.max("gwh").over(Window.partitionBy("fuel_group")) - 1e-9
    return (
        densified.withColumn("peak_hour", when(is_peak, col("hour")))
        .groupBy("fuel_group")
        .agg(
            *alias_columns(
                min_gwh=F.min("gwh"),
                avg_gwh=avg("gwh"),
                max_gwh=F.max("gwh"),
                peak_hour_local=times.to_utc_ntz(F.min("peak_hour")),
            )
        )
    )


def compute_average_day(readings: DataFrame, local_dates: bool = False) -> DataFrame:
    """Average the energy for each local hour of day and fuel group over the dates that have data for it.

    Dates are in UTC, consistent with the marts, unless ``local_dates`` is set.
    """
    date_col = (times.local_date if local_dates else times.utc_date)("interval_ts")
    hourly_averages = (
        readings.groupBy(
            times.local_hour("interval_ts").alias("local_hour"), "fuel_group", date_col
        )
        .agg(total("energy_mwh").alias("mwh"))
        .groupBy("local_hour", "fuel_group")
        .agg(avg("mwh").alias("mwh_per_hour"))
    )
    fuel_window = Window.partitionBy("fuel_group")
    is_peak = col("mwh_per_hour") >= F.max("mwh_per_hour").over(fuel_window) - 1e-6
    return (
        fill_missing_combinations(
            hourly_averages,
            "local_hour",
            "fuel_group",
            fuels.FUEL_GROUPS,
            "mwh_per_hour",
        )
        .withColumn("is_peak", is_peak)
        .withColumn(
            "is_peak",
            col("local_hour")
            == F.min(when(col("is_peak"), col("local_hour"))).over(fuel_window),
        )
    )


def _sum_energy_and_emissions(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        *alias_columns(
            energy_mwh=F.sum("energy_mwh"), emissions_tco2e=F.sum("emissions_tco2e")
        )
    )


def compute_technology_intensities(
    readings: DataFrame, min_mwh: float = MIN_TECHNOLOGY_MWH
) -> DataFrame:
    """Compare the carbon intensity of each technology above ``min_mwh`` with that of all technologies combined."""
    grid_intensity = ratio_or_zero(
        F.sum("emissions_tco2e").over(_global_window()),
        F.sum("energy_mwh").over(_global_window()),
    )
    return (
        _sum_energy_and_emissions(readings, "fueltech_id")
        .select(
            "fueltech_id",
            fuels.fuel_group("fueltech_id").alias("fuel_group"),
            "energy_mwh",
            try_divide("emissions_tco2e", "energy_mwh").alias("intensity"),
            grid_intensity.alias("grid_intensity"),
        )
        .filter(col("energy_mwh") > min_mwh)
        .withColumn(
            "ratio_to_grid",
            expr("IF(grid_intensity = 0, 0, try_divide(intensity, grid_intensity))"),
        )
    )


def compute_intensity_ratios(readings: DataFrame) -> DataFrame:
    """Compute the carbon intensity ratio for each ordered pair of regions (at most 20 rows for five regions)."""
    regions = _sum_energy_and_emissions(readings, "network_region").select(
        "network_region",
        ratio_if_positive("emissions_tco2e", "energy_mwh").alias("intensity"),
    )
    all_intensities = collect_list(
        struct(
            *alias_columns(other_region="network_region", other_intensity="intensity")
        )
    )
    return (
        regions.withColumn("others", all_intensities.over(_global_window()))
        .select("network_region", "intensity", inline("others"))
        .filter("network_region <> other_region")
        .selectExpr(
            "network_region",
            "other_region",
            "intensity",
            "other_intensity",
            "IF(other_intensity = 0 AND intensity IS NOT NULL, 0, try_divide(intensity, other_intensity)) AS ratio",
        )
    )


def rank_hours_by_intensity(readings: DataFrame) -> DataFrame:
    """Rank each region's local hours by the carbon intensity of generation, lowest first."""
    generation = readings.filter("power_mw > 0 AND emissions_tco2e IS NOT NULL")
    hourly_totals = _sum_energy_and_emissions(
        generation,
        "network_region",
        times.local_hour("interval_ts").alias("local_hour"),
    )
    region_window = Window.partitionBy("network_region")
    return hourly_totals.withColumn(
        "intensity", try_divide("emissions_tco2e", "energy_mwh")
    ).withColumns(
        {
            "clean_rank": row_number().over(
                region_window.orderBy(F.round("intensity", 9), "local_hour")
            ),
            "region_intensity": try_divide(
                F.sum("emissions_tco2e").over(region_window),
                F.sum("energy_mwh").over(region_window),
            ),
        }
    )


def build_period_caption(readings: DataFrame) -> DataFrame:
    """Return a single row of labels describing the covered period in local time."""
    totals = compute_headline_totals(readings).withColumns(
        {bound: times.local_clock(f"{bound}_ts") for bound in ("first", "last")}
    )
    return totals.select(
        "span_label",
        labels.format_date_range(
            col("first").cast("date"), col("last").cast("date")
        ).alias("dates_label"),
        labels.format_datetime("first", "EEEE 'at' ").alias("first_label"),
        labels.format_datetime("last", "EEEE 'at' ").alias("last_label"),
        labels.format_quantity("n_rows", "readings").alias("size_label"),
    )


@job
def grid_headline_kpis(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report total energy, emissions, intensity, renewable and fossil shares, facility count and period."""
    return compute_headline_totals(open_report_data(spark, source, period).rows)


@job
def period_caption(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Build the dashboard caption with the duration, start and end of the covered period."""
    return build_period_caption(open_report_data(spark, source, period).rows)


@job
def fuel_mix_table(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report energy and emissions by fuel group, with shares and renewable and fossil subtotals."""
    return compute_fuel_mix(open_report_data(spark, source, period).rows)


@job
def hourly_generation_by_fuel(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report hourly generation in local time, with one column per fuel group, for the stacked chart."""
    return pivot_hourly_energy(open_report_data(spark, source, period).rows)


@job
def generation_extremes(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report each fuel group's min and max hourly generation, such as minimum coal and peak solar output."""
    return compute_hourly_extremes(open_report_data(spark, source, period).rows)


@job
def average_day_by_fuel(
    spark: SparkSession,
    source: str,
    local_dates: bool = False,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Report average energy by local hour of day and fuel group over the period."""
    return compute_average_day(
        open_report_data(spark, source, period).rows, local_dates
    )


@job
def technology_intensity(
    spark: SparkSession,
    source: str,
    min_mwh: float = MIN_TECHNOLOGY_MWH,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Compare the carbon intensity of each technology above ``min_mwh`` with the grid average."""
    return compute_technology_intensities(
        open_report_data(spark, source, period).rows, min_mwh
    )


@job
def region_intensity_ratios(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report pairwise carbon intensity ratios between regions."""
    return compute_intensity_ratios(open_report_data(spark, source, period).rows)


@job
def cleanest_hours(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Rank each region's hours of the day by carbon intensity, to show when to shift load."""
    return rank_hours_by_intensity(open_report_data(spark, source, period).rows)

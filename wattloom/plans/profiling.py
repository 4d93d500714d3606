"""Data profiling of the uncleaned wide table, including duplicates and null keys.

The jobs read either an input directory containing an archive or the target directory of a load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
)

from wattloom import schemas
from wattloom.defaults import BACKFILL_WINDOW
from wattloom.domain import MEASURES, TimeWindow
from wattloom.functions import fuels, times
from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import energy_mwh, positive_part, ratio_or_zero, total
from wattloom.jobs import job
from wattloom.operators import statistics
from wattloom.operators.ordering import get_top_rows
from wattloom.operators.reshape import (
    fill_missing_combinations,
    unpivot_non_null,
    union_all,
)
from wattloom.plans.readings import drop_null_keys
from wattloom.plans.refresh import load_cache
from wattloom.session import run_concurrently, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

HISTOGRAM_BINS = 60


def shape(wide: DataFrame) -> DataFrame:
    """Compute the row count, time range and exact distinct counts.

    Each distinct count is a subquery that scans only its own column. In a single aggregation, Spark
    would expand every row once per distinct count.
    """
    columns = {
        "n_intervals": "interval_ts",
        "n_facilities": "facility_code",
        "n_regions": "network_region",
        "n_fueltechs": "fueltech_id",
    }
    distinct_counts = {
        name: wide.select(column).distinct().agg(count(column)).scalar()
        for name, column in columns.items()
    }
    agg_exprs = alias_columns(
        n_rows=count("*"), first_ts=F.min("interval_ts"), last_ts=F.max("interval_ts")
    )
    return wide.agg(*agg_exprs).withColumns(distinct_counts)


def compute_null_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count and percentage for each column."""
    counts = df.selectExpr(
        "count(*) AS n_rows",
        *[f"count(*) - count({name}) AS {name}" for name in columns],
    )
    return counts.unpivot(
        "n_rows", list(columns), "column_name", "n_missing"
    ).selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "try_divide(100D * n_missing, n_rows) AS missing_pct",
    )


def member_counts(
    wide: DataFrame, dimensions: Sequence[str] = ("network_region", "fueltech_id")
) -> DataFrame:
    """Count facilities and rows per dimension member, ranked by facility count."""
    rank_window = Window.partitionBy("dimension").orderBy(
        desc("n_facilities"), "member"
    )
    per_facility = wide.groupBy("facility_code", *dimensions).count()
    return (
        unpivot_non_null(
            per_facility, ["facility_code", "count"], dimensions, "dimension", "member"
        )
        .groupBy("dimension", "member")
        .agg(
            *alias_columns(
                n_facilities=count_distinct("facility_code"), n_rows=F.sum("count")
            )
        )
        .withColumn("position", row_number().over(rank_window))
    )


def _generation_aggregates() -> list[Column]:
    """Return aggregate expressions for generated energy (excluding charging), emissions and intensity."""
    energy = total(energy_mwh(positive_part("power_mw")))
    emissions = total("emissions_tco2e")
    return alias_columns(
        energy_mwh=energy,
        emissions_tco2e=emissions,
        intensity=ratio_or_zero(emissions, energy),
    )


def shares_by_technology(wide: DataFrame) -> DataFrame:
    """Compute each technology's share of generation and emissions.

    The unpartitioned windows are safe because their input has only one row per technology.
    """

    def percent_of_total(column: str) -> Column:
        return 100 * try_divide(column, F.sum(column).over(Window.partitionBy()))

    def rank_by(column: str) -> Column:
        return row_number().over(Window.orderBy(desc(column), "fueltech_id"))

    technology_totals = (
        wide.filter("fueltech_id IS NOT NULL")
        .groupBy("fueltech_id")
        .agg(*_generation_aggregates())
    )
    return technology_totals.select(
        "fueltech_id",
        "energy_mwh",
        "emissions_tco2e",
        *alias_columns(
            energy_pct=percent_of_total("energy_mwh"),
            emissions_pct=percent_of_total("emissions_tco2e"),
        ),
        "intensity",
        *alias_columns(
            energy_rank=rank_by("energy_mwh"), intensity_rank=rank_by("intensity")
        ),
    )


def totals_by_region(wide: DataFrame) -> DataFrame:
    by_region = wide.filter("network_region IS NOT NULL").groupBy("network_region")
    return by_region.agg(
        count_distinct("facility_code").alias("n_facilities"), *_generation_aggregates()
    )


def typical_power(wide: DataFrame) -> DataFrame:
    """Sum per-technology mean power by local hour and fuel group. Distillate is classified as Other."""
    fuel_group = fuels.fuel_group(nullif("fueltech_id", lit("distillate")))
    hourly_power = (
        wide.filter(
            "interval_ts IS NOT NULL AND fueltech_id IS NOT NULL AND power_mw IS NOT NULL"
        )
        .groupBy(times.local_hour("interval_ts").alias("local_hour"), "fueltech_id")
        .agg(avg("power_mw").alias("mean_mw"))
        .groupBy("local_hour", fuel_group.alias("fuel_group"))
        .agg(F.sum("mean_mw").alias("power_mw"))
    )
    return fill_missing_combinations(
        hourly_power, "local_hour", "fuel_group", fuels.FUEL_GROUPS, "power_mw"
    )


def power_emissions_correlation(wide: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of power and emissions per thermal technology and overall (scope ``all``)."""
    has_both_measures = isnotnull("power_mw") & isnotnull("emissions_tco2e")
    scoped = wide.filter(fuels.is_thermal("fueltech_id")).select(
        explode(array("fueltech_id", lit("all"))).alias("scope"),
        *alias_columns(
            is_row=lit(1),
            x=when(has_both_measures, col("power_mw")),
            y=when(has_both_measures, col("emissions_tco2e")),
        ),
    )
    all_scope_placeholder = create_literal_df(
        wide.sparkSession, [("all",)], "scope string"
    )
    # corr() would raise a divide-by-zero error for a constant measure.
    pearson_sql = "IF(min(x) < max(x) AND min(y) < max(y), try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    return (
        scoped.unionByName(all_scope_placeholder, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *alias_columns(
                n_rows=count("is_row"), n_pairs=count("x"), pearson_r=expr(pearson_sql)
            )
        )
    )


def choices(*sources: tuple[DataFrame, str]) -> DataFrame:
    """Return the distinct non-null values of each (DataFrame, column) pair, with their sort position."""
    values = union_all(
        df.selectExpr(f"'{column}' AS filter_name", f"{column} AS choice").dropna()
        for df, column in sources
    )
    position = row_number().over(Window.partitionBy("filter_name").orderBy("choice"))
    return values.distinct().withColumn("position", position)


def clipped_histograms(wide: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    clipped_measures = {
        name: when(col(name) <= 0, 0.0).otherwise(col(name)) for name in MEASURES
    }
    return statistics.compute_histograms(
        wide.withColumns(clipped_measures), MEASURES, bins
    )


def column_profile(wide: DataFrame) -> DataFrame:
    """Profile each column's null rate and, depending on its type, distinct count, time range or summary statistics."""

    def summarise_distinct_values(column: str) -> DataFrame:
        timestamp = (
            col(column) if column == "interval_ts" else lit(None).cast("timestamp")
        )
        agg_exprs = alias_columns(
            n_distinct=count(column),
            first_ts=F.min(timestamp),
            last_ts=F.max(timestamp),
        )
        return (
            wide.select(column)
            .distinct()
            .agg(lit(column).alias("column_name"), *agg_exprs)
        )

    distinct_stats = union_all(
        summarise_distinct_values(field.name)
        for field in schemas.WIDE
        if field.dataType != schemas.DOUBLE
    )
    measure_stats = (
        statistics.describe(wide, MEASURES)
        .withColumnRenamed("measure", "column_name")
        .drop("n_values")
    )
    null_rates = compute_null_rates(wide, schemas.WIDE.names)
    return null_rates.join(distinct_stats, "column_name", "left").join(
        measure_stats, "column_name", "left"
    )


# Output tables of a full profile, mapped to the functions that build them.
PROFILES = {
    "profile_columns": column_profile,
    "profile_facility_counts": member_counts,
    "profile_histograms": clipped_histograms,
    "profile_technology_shares": shares_by_technology,
    "profile_region_totals": totals_by_region,
    "profile_diurnal_power": typical_power,
    "profile_thermal_correlation": power_emissions_correlation,
}


@job
def wide_table_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all profiles of the wide table in one run and return the column profile."""
    wide = Inputs(spark, source).readings()
    store = Store(spark, target)

    def write_profile(name: str) -> DataFrame:
        return store[name].replace(PROFILES[name](wide))

    return run_concurrently(
        spark, *[partial(write_profile, name) for name in PROFILES]
    )[0]


@job
def consolidated_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Load cached responses and profile the stored wide table. If the quality gate fails, the result is empty."""
    store = Store(spark, target)
    if load_cache(Inputs(spark, source), store, window, strict).gate.failed:
        return column_profile(create_literal_df(spark, [], schemas.WIDE)).limit(0)
    return wide_table_profile(spark, store.path, store.path)


@job
def dataset_shape(spark: SparkSession, source: str) -> DataFrame:
    """Report the row count, time range and exact distinct counts of the wide table."""
    return shape(Inputs(spark, source).readings())


@job
def readings_preview(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` readings in publish order."""
    return get_top_rows(
        drop_null_keys(Inputs(spark, source).readings()),
        [*schemas.WIDE_KEY, "line_no"],
        size,
    )


@job
def missing_value_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report the null rate of each column in the wide table."""
    return compute_null_rates(Inputs(spark, source).readings(), schemas.WIDE.names)


@job
def measure_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for power and emissions: count, mean, spread and exact quartiles."""
    return statistics.describe(Inputs(spark, source).readings(), MEASURES)


@job
def measure_histograms(
    spark: SparkSession, source: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of power and emissions, clipping negative values to 0."""
    return clipped_histograms(Inputs(spark, source).readings(), bins)


@job
def facility_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank regions and technologies by number of reporting facilities."""
    return member_counts(Inputs(spark, source).readings())


@job
def technology_shares(spark: SparkSession, source: str) -> DataFrame:
    """Rank technologies by their share of generated energy and by their carbon intensity."""
    return shares_by_technology(Inputs(spark, source).readings())


@job
def region_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate generated energy (excluding charging), emissions and intensity by region."""
    return totals_by_region(Inputs(spark, source).readings())


@job
def diurnal_mean_power(spark: SparkSession, source: str) -> DataFrame:
    """Report typical power by local hour and fuel group, as the sum of per-technology means."""
    return typical_power(Inputs(spark, source).readings())


@job
def thermal_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Report the correlation between power and emissions for the thermal fleet and each of its technologies."""
    return power_emissions_correlation(Inputs(spark, source).readings())


@job
def filter_choices(spark: SparkSession, source: str) -> DataFrame:
    """List the dashboard filter options for region, technology, state and fuel."""
    inputs = Inputs(spark, source)
    readings = inputs.readings()
    return choices(
        (readings, "network_region"),
        (readings, "fueltech_id"),
        (inputs.stations(), "state"),
        (inputs.annual_reports(), "primary_fuel"),
    )

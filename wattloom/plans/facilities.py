"""Facility-level dashboard metrics: KPIs, search, rankings and drill-down."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lead,
    least,
    lit,
    lower,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    when,
)

from wattloom.domain import DAY, HOUR, INTERVAL, NIGHT_LENGTH, NIGHT_START, TimeWindow
from wattloom.functions import fuels, geo, labels, times
from wattloom.functions.columns import matches_selection, alias_columns
from wattloom.functions.numbers import (
    energy_mwh,
    null_to_zero,
    ratio_if_positive,
    total,
    sum_if,
)
from wattloom.jobs import job
from wattloom.operators.lookup import with_grand_totals
from wattloom.operators.ordering import with_running_sums, get_top_rows
from wattloom.operators.reshape import union_all
from wattloom.plans.readings import backfill_coordinates
from wattloom.plans.stored_marts import open_report_data
from wattloom.session import pin, create_literal_df

SIZE_MEASURES = (
    "capacity_registered_mw",
    "avg_power_mw",
    "energy_mwh",
    "emissions_tco2e",
)
# Marker size is at least this fraction of the largest marker, plus fixed padding, so small sites stay visible.
MARKER_FLOOR_SHARE = 0.3
MARKER_RIM = 2.0

LEADERBOARD_SIZE = 15


def compute_kpis(
    facts: DataFrame, facilities: DataFrame, count_last_interval: bool = False
) -> DataFrame:
    """Compute output, emissions, intensity and capacity factor per market facility, including idle ones.

    ``facilities`` is the output of ``get_market_facilities``. The period runs from the start of the
    first interval to the start of the last, or to its end if ``count_last_interval`` is set.
    """
    facility_metrics = facts.groupBy("facility_code").agg(
        *alias_columns(
            n_obs=count("*"),
            avg_power_mw=avg("power_mw"),
            peak_power_mw=F.max("power_mw"),
            energy_mwh=F.sum(energy_mwh("power_mw")),
            emissions_tco2e=F.sum("emissions_tco2e"),
            first_ts=F.min("interval_ts"),
            last_ts=F.max("interval_ts"),
        )
    )
    period_end = (
        times.shift_timestamp(F.max("last_ts"), INTERVAL)
        if count_last_interval
        else F.max("last_ts")
    )
    hours = greatest(times.elapsed(F.min("first_ts"), period_end, HOUR), lit(1.0))
    joined = with_grand_totals(
        facilities.join(facility_metrics, "facility_code", "left"), hours=hours
    )
    return backfill_coordinates(
        joined, geo.has_coordinates(), "API catalogue", "region centroid"
    ).select(
        "facility_code",
        "facility_name",
        "network_region",
        "state",
        "fueltech_id",
        fuels.fuel_group("fueltech_id").alias("fuel_group"),
        "fuel_category",
        "capacity_registered_mw",
        "lat",
        "lon",
        "geocode_source",
        null_to_zero("n_obs").alias("n_obs"),
        "avg_power_mw",
        "peak_power_mw",
        "energy_mwh",
        "emissions_tco2e",
        ratio_if_positive("emissions_tco2e", "energy_mwh").alias("intensity"),
        ratio_if_positive(
            "energy_mwh", col("capacity_registered_mw") * col("hours")
        ).alias("capacity_factor"),
    )


def build_explorer_view(
    facilities: DataFrame,
    search: str = "",
    regions: Sequence[str] = (),
    fuel_groups: Sequence[str] = (),
    include_idle: bool = True,
    size_by: str = "capacity_registered_mw",
    regex: bool = False,
) -> DataFrame:
    """Filter ``compute_kpis`` output and add marker sizes, labels and footer totals. Empty filters match all rows."""
    if size_by not in SIZE_MEASURES:
        raise ValueError(f"size_by must be one of {SIZE_MEASURES}")
    filtered = facilities.filter(
        matches_selection("network_region", regions)
        & matches_selection("fuel_group", fuel_groups)
    )
    if search:
        name = col("facility_name")
        filtered = filtered.filter(
            name.rlike(f"(?iu){search}")
            if regex
            else lower(name).contains(search.lower())
        )
    if not include_idle:
        filtered = filtered.filter("n_obs > 0")

    raw_size = sqrt(F.abs(null_to_zero(size_by)))
    footer_aggs = {
        "n_facilities": count("*"),
        "n_generating": count_if(col("n_obs") > 0),
        "total_capacity_mw": total("capacity_registered_mw"),
    }
    min_size = when(
        F.max(raw_size) > 0, F.max(raw_size) * MARKER_FLOOR_SHARE
    ).otherwise(1.0)
    return with_grand_totals(filtered, marker_floor=min_size, **footer_aggs).select(
        "facility_code",
        "facility_name",
        "network_region",
        "fuel_group",
        "capacity_registered_mw",
        "n_obs",
        "energy_mwh",
        (greatest(raw_size, "marker_floor") + MARKER_RIM).alias("marker_size"),
        labels.format_quantity("energy_mwh", "MWh").alias("energy_label"),
        *footer_aggs,
    )


def build_leaderboard(
    market_readings: DataFrame, readings: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top facilities by energy and by emissions, with the top five's share of each total.

    Names and technologies are looked up in ``readings`` after ranking to keep them out of the shuffle.
    """
    metrics = {name: F.sum(name) for name in ("energy_mwh", "emissions_tco2e")}
    agg_exprs = alias_columns(line_no=F.min("line_no"), **metrics)
    facility_totals = pin(market_readings.groupBy("facility_code").agg(*agg_exprs))

    def rank_by_metric(metric: str) -> DataFrame:
        top = get_top_rows(
            facility_totals.filter(col(metric) > 0),
            [desc(metric), "facility_code"],
            size,
        )
        top_five_total = F.sum(when(col("position") <= 5, col(metric))).over(
            Window.partitionBy()
        )
        top_five_pct = 100 * try_divide(
            "first_five", facility_totals.agg(F.sum(metric)).scalar()
        )
        return top.withColumn("first_five", top_five_total).select(
            "line_no",
            "position",
            *alias_columns(metric=lit(metric), value=metric, top_five_pct=top_five_pct),
        )

    rankings = union_all(map(rank_by_metric, metrics))
    top_rows = rankings.collect()
    first_rows = readings.filter(col("line_no").isin([row.line_no for row in top_rows]))
    return first_rows.join(
        broadcast(create_literal_df(readings.sparkSession, top_rows, rankings.schema)),
        "line_no",
    ).select(
        "metric",
        "position",
        "facility_code",
        "facility_name",
        "fueltech_id",
        "value",
        "top_five_pct",
    )


def compute_emissions_concentration(market_readings: DataFrame) -> DataFrame:
    """Rank all emitters by descending emissions, with cumulative shares of emissions and energy."""
    emitters = (
        market_readings.groupBy("facility_code")
        .agg(
            *alias_columns(
                emissions_tco2e=F.round(F.sum("emissions_tco2e"), 6),
                energy_mwh=total("energy_mwh"),
            )
        )
        .filter("emissions_tco2e > 0")
    )
    order = [desc("emissions_tco2e"), "facility_code"]
    ranked = with_running_sums(
        emitters,
        order,
        position=lit(1),
        emitted="emissions_tco2e",
        generated="energy_mwh",
    )
    return ranked.selectExpr(
        "facility_code",
        "position",
        "emissions_tco2e",
        "energy_mwh",
        "try_divide(emitted, emitted_total) AS cum_emissions_share",
        "try_divide(generated, generated_total) AS cum_energy_share",
    )


def build_drilldown(
    market_readings: DataFrame, facility_code: str | None = None
) -> DataFrame:
    """Return a facility's time series and summary, using the largest producer if the code is missing or unknown."""

    def filter_by_facility(code: str | None) -> DataFrame:
        return market_readings.filter(col("facility_code") == lit(code))

    def get_top_producer_summary(series: DataFrame):
        summaries = series.groupBy("facility_code").agg(
            *alias_columns(
                energy_mwh=F.sum("energy_mwh"),
                avg_power_mw=avg("power_mw"),
                total_emissions_tco2e=F.sum("emissions_tco2e"),
                has_emissions=count_if(col("emissions_tco2e") != 0) > 0,
            )
        )
        return summaries.orderBy(desc_nulls_last("energy_mwh"), "facility_code").first()

    summary = (
        None
        if facility_code is None
        else get_top_producer_summary(filter_by_facility(facility_code))
    )
    code, _, avg_power, emissions, has_emissions = (
        summary or get_top_producer_summary(market_readings) or [None] * 5
    )
    return filter_by_facility(code).select(
        "facility_code",
        "interval_ts",
        times.local_clock("interval_ts").alias("interval_local"),
        times.is_night("interval_ts").alias("is_night"),
        "power_mw",
        "emissions_tco2e",
        lit(avg_power).cast("double").alias("avg_power_mw"),
        lit(emissions).cast("double").alias("total_emissions_tco2e"),
        lit(has_emissions).cast("boolean").alias("has_emissions"),
    )


def get_night_periods(market_readings: DataFrame) -> DataFrame:
    """Return one row per facility and night, clipped to the facility's first and last reading times."""
    local_ts = times.to_local("interval_ts")
    is_night = times.is_night("interval_ts")
    # Pre-aggregate by facility and day (nightfall to nightfall) to keep the window partitions small.
    daily = market_readings.groupBy(
        "facility_code", times.night_index("interval_ts").alias("seen")
    ).agg(
        *alias_columns(
            first=F.min(local_ts),
            last=F.max(local_ts),
            n=count_if(is_night),
            mwh=sum_if(is_night, "energy_mwh"),
        )
    )
    facility_window = Window.partitionBy("facility_code")
    gap_fill_end = coalesce(
        lead("seen").over(facility_window.orderBy("seen")) - 1, "seen"
    )
    spans = daily.withColumns(
        {
            "first": F.min("first").over(facility_window),
            "last": F.max("last").over(facility_window),
            "until": gap_fill_end,
        }
    )
    night_start = timestamp_micros(
        col("night") * times.to_microseconds(DAY) + times.to_microseconds(NIGHT_START)
    )
    has_readings = col("night") == col("seen")
    return (
        spans.withColumn("night", explode(sequence("seen", "until")))
        .select(
            "facility_code",
            *alias_columns(
                night_date=date_from_unix_date("night"),
                band_start=times.to_utc_ntz(greatest(night_start, "first")),
                band_end=times.to_utc_ntz(
                    least(times.shift_timestamp(night_start, NIGHT_LENGTH), "last")
                ),
                n_readings=when(has_readings, col("n")).otherwise(0),
                energy_mwh=when(has_readings, col("mwh")).otherwise(0.0),
            ),
        )
        .filter("band_end > band_start")
    )


@job
def facility_kpis(
    spark: SparkSession,
    source: str,
    count_last_interval: bool = False,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Report output, emissions, intensity and capacity factor for every market facility, with map coordinates."""
    data = open_report_data(spark, source, period)
    return compute_kpis(data.facts, data.facilities(), count_last_interval)


@job
def facility_explorer(
    spark: SparkSession,
    source: str,
    search: str = "farm",
    regions: Sequence[str] = ("NSW1", "QLD1", "VIC1"),
    fuel_groups: Sequence[str] = ("Wind", "Solar"),
    include_idle: bool = True,
    size_by: str = "capacity_registered_mw",
    regex: bool = False,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Search facilities by name, region and fuel group. Defaults to wind and solar farms in the eastern regions."""
    kpis = facility_kpis(spark, source, period=period)
    return build_explorer_view(
        kpis, search, regions, fuel_groups, include_idle, size_by, regex
    )


@job
def facility_leaderboard(
    spark: SparkSession,
    source: str,
    size: int = LEADERBOARD_SIZE,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Rank the top facilities by energy and by emissions, with the top five's share of each total."""
    data = open_report_data(spark, source, period)
    return build_leaderboard(data.rows, data.readings, size)


@job
def emissions_concentration(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Rank all emitters with cumulative shares to show how concentrated emissions are."""
    return compute_emissions_concentration(open_report_data(spark, source, period).rows)


@job
def facility_drilldown(
    spark: SparkSession,
    source: str,
    facility_code: str | None = None,
    period: TimeWindow | None = None,
) -> DataFrame:
    """Return a facility's readings in local time with summary metrics. Defaults to the largest producer."""
    return build_drilldown(open_report_data(spark, source, period).rows, facility_code)


@job
def night_bands(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """List each facility's night periods for chart shading, with the energy generated in each period."""
    return get_night_periods(open_report_data(spark, source, period).rows)

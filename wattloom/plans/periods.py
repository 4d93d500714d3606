"""Dashboard metrics for consecutive reporting periods."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    lpad,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from wattloom.defaults import BACKFILL_WINDOW
from wattloom.domain import DAY, NETWORK, TimeWindow
from wattloom.functions import times
from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import ratio_if_positive
from wattloom.jobs import job
from wattloom.operators.ordering import number_rows_by_key
from wattloom.plans.refresh import full_refresh
from wattloom.plans.stored_marts import open_report_data
from wattloom.session import create_literal_df
from wattloom.sources.store import Store

PERIOD_DAYS = 7
_PERIOD_METRICS_SCHEMA = (
    "period_start date, panel string, item string, position long, n_obs long, n_facilities long,"
    " energy_mwh double, emissions_tco2e double, intensity double, energy_share double"
)


def compute_period_metrics(
    readings: DataFrame, origin_micros: Column, period_length: timedelta
) -> DataFrame:
    """Compute ranked totals per period for the grid and each region, fuel group, facility and hour.

    Expects the output of ``prepare_market_readings``. Readings are pre-aggregated by facility and
    hour before being exploded into the five panels.
    """
    start_micros = unix_micros("interval_ts") - pmod(
        unix_micros("interval_ts") - origin_micros, times.to_microseconds(period_length)
    )
    period_start = times.utc_date(timestamp_micros(start_micros)).alias("period_start")
    sum_exprs = [F.sum(name).alias(name) for name in ("energy_mwh", "emissions_tco2e")]
    hour = times.local_hour("interval_ts").alias("hour")
    by_facility_hour = readings.groupBy(
        period_start, "facility_code", "network_region", "fuel_group", hour
    )
    panel_items = {
        "grid": lit(NETWORK),
        "region": "network_region",
        "fuel_group": "fuel_group",
        "facility": "facility_code",
        "hour": lpad(col("hour").cast("string"), 2, "0"),
    }
    panels = array(
        *[
            struct(*alias_columns(panel=lit(panel), item=item))
            for panel, item in panel_items.items()
        ]
    )
    totals = (
        by_facility_hour.agg(count("*").alias("n_obs"), *sum_exprs)
        .select("*", inline(panels))
        .groupBy("period_start", "panel", "item")
        .agg(
            *alias_columns(
                n_obs=F.sum("n_obs"), n_facilities=count_distinct("facility_code")
            ),
            *sum_exprs,
        )
        .withColumn("energy_mwh", F.round("energy_mwh", 6))
    )
    ranked = number_rows_by_key(
        totals, ["period_start", "panel"], [desc("energy_mwh"), "item"], "position"
    )
    # One row per period, so small enough to broadcast.
    grid_totals = ranked.filter("panel = 'grid'").selectExpr(
        "period_start", "energy_mwh AS grid_mwh"
    )
    return ranked.join(broadcast(grid_totals), "period_start").select(
        *totals.columns[:3],
        "position",
        *totals.columns[3:],
        ratio_if_positive("emissions_tco2e", "energy_mwh").alias("intensity"),
        try_divide("energy_mwh", "grid_mwh").alias("energy_share"),
    )


@job
def dashboard_periods(
    spark: SparkSession,
    source: str,
    period: TimeWindow | None = None,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Rank regions, fuel groups, facilities and hours in tumbling windows of ``days``, from stored marts or an archive.

    If ``period`` is omitted, report the full history with windows aligned to its first UTC date.
    """
    report_data = open_report_data(spark, source, period)
    if period:
        origin_micros = unix_micros(times.instant(period.start))
    else:
        [(first_day_micros,)] = report_data.readings.agg(
            unix_micros(times.period_start(F.min("interval_ts"), DAY))
        ).collect()
        origin_micros = lit(first_day_micros or 0)
    return compute_period_metrics(report_data.rows, origin_micros, days * DAY)


@job
def period_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Run a full refresh from cached responses, then compute weekly metrics from the stored marts.

    If the quality gate fails, the result is empty even if marts from an earlier run exist.
    """
    store = Store(spark, target)
    if (
        not full_refresh(spark, source, store.path, window, strict)
        .filter("status = 'skipped'")
        .isEmpty()
    ):
        return create_literal_df(spark, [], _PERIOD_METRICS_SCHEMA)
    return dashboard_periods(spark, store.path, window)

"""Market valuation of generation. The transformations take the output of ``prepare_market_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, when

from wattloom.domain import HOUR, TimeWindow
from wattloom.functions import times
from wattloom.functions.columns import alias_columns
from wattloom.functions.fuels import RENEWABLE_GROUPS
from wattloom.functions.numbers import positive_part, ratio_if_positive, total, sum_if
from wattloom.jobs import job
from wattloom.operators.timeline import with_time_lag
from wattloom.plans.market import build_market_timeline
from wattloom.plans.stored_marts import open_report_data

# Below this energy threshold, the capture price per MWh would be dominated by rounding error.
MIN_CAPTURE_MWH = 1e-6


def with_market(df: DataFrame, market: DataFrame) -> DataFrame:
    """Add the regional ``price`` and ``demand`` as of each row's interval."""
    joined = build_market_timeline(market).attach(
        df, "network_region", "interval_ts", "market"
    )
    return joined.select(*df.columns, "market.price", "market.demand")


def compute_market_values(readings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each facility's revenue, capture price and unweighted mean price over its priced readings."""
    revenue = col("energy_mwh") * col("price")
    is_priced = revenue.isNotNull()
    return (
        with_market(readings, market)
        .groupBy("facility_code")
        .agg(
            *alias_columns(
                n_readings=count("*"),
                n_priced=count(revenue),
                energy_mwh=F.sum(when(is_priced, col("energy_mwh"))),
                revenue_aud=F.sum(revenue),
                avg_price=avg(when(is_priced, col("price"))),
            )
        )
        .withColumn(
            "capture_price",
            ratio_if_positive("revenue_aud", "energy_mwh", above=MIN_CAPTURE_MWH),
        )
    )


def compute_daily_storage_margins(readings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute charged and discharged energy, cost, revenue and margin per storage facility and local date."""
    charged = positive_part(-col("energy_mwh"))
    discharged = positive_part("energy_mwh")
    return (
        with_market(
            readings.filter("fuel_group = 'Storage' AND power_mw IS NOT NULL"), market
        )
        .groupBy("facility_code", times.local_date("interval_ts").alias("local_date"))
        .agg(
            *alias_columns(
                charged_mwh=total(charged),
                discharged_mwh=total(discharged),
                charge_cost_aud=total(charged * col("price")),
                discharge_revenue_aud=total(discharged * col("price")),
                margin_aud=total(discharged * col("price"))
                - total(charged * col("price")),
                n_unpriced=count_if(isnull("price")),
            )
        )
    )


def compute_regional_mix(readings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute generation, charging and renewable share per region and interval.

    Also adds price, demand and generation lagged by one hour, which shows the hourly ramp.
    """
    generation = positive_part("power_mw")
    renewable = sum_if(col("fuel_group").isin(*RENEWABLE_GROUPS), generation)
    mix = readings.groupBy("network_region", "interval_ts").agg(
        *alias_columns(
            generation_mw=total(generation),
            charging_mw=total(positive_part(-col("power_mw"))),
            renewable_share=ratio_if_positive(renewable, total(generation)),
        )
    )
    mix_with_lag = with_time_lag(
        mix, ["network_region"], "interval_ts", HOUR, ["generation_mw"]
    )
    return with_market(mix_with_lag, market).selectExpr(
        *mix.columns,
        "price",
        "demand",
        "earlier.generation_mw AS generation_hour_ago_mw",
    )


def _load_inputs(
    spark: SparkSession, source: str, period: TimeWindow | None
) -> tuple[DataFrame, DataFrame]:
    data = open_report_data(spark, source, period)
    return data.rows, data.market()


@job
def facility_market_value(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Value each facility's output at the regional spot price, and compare its capture price with the mean."""
    return compute_market_values(*_load_inputs(spark, source, period))


@job
def storage_value_daily(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Report the daily charging, discharging and trading margin of batteries and pumps."""
    return compute_daily_storage_margins(*_load_inputs(spark, source, period))


@job
def mix_against_market(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> DataFrame:
    """Join each region's generation mix with its demand and price to show the evening ramp."""
    return compute_regional_mix(*_load_inputs(spark, source, period))

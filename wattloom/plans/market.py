"""Ingestion, staging and aggregation of spot price and demand data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, struct, when

from wattloom.domain import NETWORK
from wattloom.functions import labels, times
from wattloom.functions.columns import first_non_empty, alias_columns
from wattloom.functions.numbers import parse_number
from wattloom.jobs import job
from wattloom.operators.dedupe import last_per_key
from wattloom.operators.ordering import number_rows_by_key
from wattloom.operators.reshape import with_columns_evaluated_once, unpivot_non_null
from wattloom.operators.timeline import Timeline, compute_trailing_aggregates
from wattloom.plans.responses import (
    parse_response_series,
    explode_series_points,
    unreadable_files,
    warn_distinct_values,
)
from wattloom.session import pin
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

MARKET_MEASURES = ("price", "demand")
MARKET_KEY = ["network_region", "interval_ts"]
TRAILING_SPAN = timedelta(hours=6)


def aggregate_market_points(series: DataFrame) -> DataFrame:
    """Compute mean price and demand per timestamp and region from the market response series."""
    normalized_series = series.select(
        first_non_empty("own_metric", "metric").alias("metric"),
        first_non_empty("columns.network_region", "columns.region", lit(NETWORK)).alias(
            "network_region"
        ),
        "points",
    )
    points = explode_series_points(
        normalized_series.filter(col("metric").isin(*MARKET_MEASURES))
    )
    return (
        with_columns_evaluated_once(
            points,
            instant=times.parse_instant("interval_ts"),
            amount=parse_number("value"),
        )
        .dropna(subset=["instant", "amount"])
        .groupBy(col("instant").alias("interval_ts"), "network_region")
        .agg(
            *[
                avg(when(col("metric") == name, col("amount"))).alias(name)
                for name in MARKET_MEASURES
            ]
        )
    )


def stage_market(market: DataFrame) -> DataFrame:
    """Drop rows with neither price nor demand, and add units to the column names."""
    non_empty = market.dropna(how="all", subset=MARKET_MEASURES)
    return non_empty.withColumnsRenamed(
        {"price": "price_aud_mwh", "demand": "demand_mw"}
    )


def get_latest_revisions(market: DataFrame) -> DataFrame:
    """Deduplicate by region and interval, keeping the last row in the export as the latest revision."""
    return last_per_key(market, MARKET_KEY, "line_no").drop("line_no")


def build_market_timeline(market: DataFrame, skip_unpriced: bool = False) -> Timeline:
    """Build a timeline for as-of lookups of price and demand by region.

    Lookups use the latest row even if its price is null. Set ``skip_unpriced`` to use the latest priced row.
    """
    latest = get_latest_revisions(market)
    return Timeline(
        latest.filter("price IS NOT NULL") if skip_unpriced else latest, *MARKET_KEY
    )


def build_trailing_timeline(
    market: DataFrame, lookback: timedelta = TRAILING_SPAN
) -> Timeline:
    """Build a timeline of per-region aggregates over a trailing ``lookback`` window, inclusive of both bounds."""
    partial_aggregates = market.groupBy(MARKET_KEY).agg(
        count("*").alias("n"),
        *[
            expr(f"{agg_func}({name}) AS {name}_{agg_func}")
            for name in MARKET_MEASURES
            for agg_func in ("sum", "count", "min", "max")
        ],
    )
    observed_ts = expr("IF(n > 0, interval_ts, NULL)")
    trailing_aggregates = compute_trailing_aggregates(
        partial_aggregates,
        *MARKET_KEY,
        lookback,
        n_points=F.sum("n"),
        first_ts=F.min(observed_ts),
        last_ts=F.max(observed_ts),
        price_sum=F.sum("price_sum"),
        n_prices=F.sum("price_count"),
        min_price=F.min("price_min"),
        max_price=F.max("price_max"),
        demand_sum=F.sum("demand_sum"),
        n_demands=F.sum("demand_count"),
        max_demand=F.max("demand_max"),
    )
    return Timeline(trailing_aggregates, *MARKET_KEY)


def with_trailing_market(
    events: DataFrame,
    market: DataFrame,
    time_col: str,
    lookback: timedelta = TRAILING_SPAN,
) -> DataFrame:
    """Enrich each event with network-wide price and demand statistics for the window ending at its timestamp."""
    timeline = build_trailing_timeline(
        market.filter(col("network_region") == NETWORK), lookback
    )
    return timeline.attach(events, lit(NETWORK), time_col, "recent").selectExpr(
        *events.columns,
        "ifnull(recent.n_points, 0) AS n_points",
        "recent.first_ts",
        "recent.last_ts",
        "try_divide(recent.price_sum, recent.n_prices) AS avg_price",
        "recent.min_price",
        "recent.max_price",
        "try_divide(recent.demand_sum, recent.n_demands) AS avg_demand",
        "recent.max_demand",
    )


def compute_market_extremes(market: DataFrame) -> DataFrame:
    """Compute the mean, min and max per region and measure, with the earliest timestamp of each extreme."""

    def earliest_ts_of_min(value: Column) -> Column:
        return F.min(struct(value, "interval_ts"))["interval_ts"]

    return (
        unpivot_non_null(market, MARKET_KEY, MARKET_MEASURES, "measure", "value")
        .groupBy("network_region", "measure")
        .agg(
            *alias_columns(
                n_values=count("*"),
                avg_value=avg("value"),
                min_value=F.min("value"),
                min_ts=earliest_ts_of_min(col("value")),
                max_value=F.max("value"),
                max_ts=earliest_ts_of_min(-col("value")),
            )
        )
        .withColumn("max_label", labels.format_datetime(times.to_utc_ntz("max_ts")))
    )


@job
def market_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the cached market responses and export one price and demand row per region and interval as CSV."""
    series = pin(parse_response_series(Inputs(spark, source).market_responses()))
    warn_distinct_values(unreadable_files(series), "unreadable market files")
    return Store(spark, target)["market_csv"].replace(
        aggregate_market_points(series), csv=True
    )


@job
def market_staging(spark: SparkSession, source: str) -> DataFrame:
    """Stage the optional market export: apply types, drop empty rows and number rows by time within each region."""
    staged = stage_market(Inputs(spark, source).market())
    numbered = number_rows_by_key(
        staged, ["network_region"], ["interval_ts", "line_no"], "point_no"
    )
    return numbered.select(
        "line_no",
        "interval_ts",
        "network_region",
        "point_no",
        "price_aud_mwh",
        "demand_mw",
    )


@job
def market_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Report each region's mean, min and max price and demand, and when the extremes occurred."""
    return compute_market_extremes(Inputs(spark, source).market())

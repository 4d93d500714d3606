"""Hour-ahead price and emissions forecasts, and load-shifting recommendations.

Models are trained only on rows before ``training_end`` and stored as tables. The forecast marts start
an hour after that cutoff, and each forecast uses only rows at least an hour older than its target.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, when

from wattloom.defaults import MARKET_TRAINING_END, READINGS_TRAINING_END
from wattloom.domain import HOUR, INTERVAL
from wattloom.functions import fuels, times
from wattloom.functions.columns import first_match, alias_columns
from wattloom.functions.numbers import (
    energy_mwh,
    finite_or_null,
    null_to_zero,
    positive_part,
)
from wattloom.jobs import job
from wattloom.operators import seasonal
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.timeline import Timeline, with_time_lag
from wattloom.plans.market import get_latest_revisions
from wattloom.plans.readings import first_readings, prepare_market_readings
from wattloom.session import run_concurrently, pin
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

log = logging.getLogger(__name__)

HORIZON = HOUR

# Regularisation strength of the emissions model, as a number of pseudo-observations with zero change.
RIDGE_ROWS = 2.0
# Below this emissions-to-capacity ratio, emissions are too close to zero to scale a forecast reliably.
RIDGE_FLOOR = 1e-3

CARBON_PRICE_AUD_T = 75.0
MIN_SAVING_AUD_MWH = 5.0


def _before(column: str, cutoff: datetime) -> Column:
    return col(column) < times.instant(cutoff)


def build_price_series(market: DataFrame) -> DataFrame:
    """Build a price time series per region for the seasonal model, using the latest revisions."""
    prices = get_latest_revisions(market).filter("price IS NOT NULL")
    return prices.selectExpr(
        "network_region AS key", "interval_ts AS time", "price AS value"
    )


def score_prices(prices: DataFrame, model: DataFrame, start: datetime) -> DataFrame:
    """Return each price from ``start`` onwards with its forecast and baseline (the price as of an hour earlier)."""
    targets = prices.filter(~_before("time", start))
    with_baseline = Timeline(prices, "key", "time").attach(
        targets, "key", times.shift_timestamp("time", -HORIZON), "known"
    )
    scored = seasonal.predict(
        with_baseline,
        model,
        "forecast",
        key="key",
        time="time",
        last_time="known.time",
        last_value="known.value",
    )
    # Regions with no history fall back to the mean of the other regions' seasonal profiles.
    fallback_price = (
        model.selectExpr("explode(profile) AS price")
        .agg(F.round(avg("price"), 6))
        .scalar()
    )
    return scored.select(
        *alias_columns(
            network_region="key",
            interval_ts="time",
            price="value",
            baseline_price="known.value",
            predicted_price=coalesce(
                finite_or_null("forecast"), finite_or_null(fallback_price), lit(0.0)
            ),
        )
    )


def build_emission_features(readings: DataFrame) -> DataFrame:
    """Build one-hour lag features for thermal readings, dropping rows with no reading an hour earlier."""
    thermal = first_readings(readings).filter(
        fuels.is_thermal("fueltech_id") & (col("emissions_tco2e") >= 0)
    )
    lag_columns = ["emissions_tco2e", "fueltech_id", "capacity_registered_mw"]
    lagged = with_time_lag(
        thermal, ["facility_code"], "interval_ts", HORIZON, lag_columns
    ).filter("earlier IS NOT NULL")
    full_load = energy_mwh(
        positive_part(finite_or_null("earlier.capacity_registered_mw"))
    )
    return lagged.select(
        "facility_code",
        "interval_ts",
        "emissions_tco2e",
        *alias_columns(
            baseline_tco2e="earlier.emissions_tco2e",
            fueltech_id="earlier.fueltech_id",
            slot=times.slot_of_day("interval_ts", seasonal.SLOT_DURATION),
            full_load_mwh=full_load,
            is_sized=full_load > 0,
        ),
    )


def fit_emissions(features: DataFrame) -> DataFrame:
    """Fit a ridge regression of the hour-ahead change in emissions per technology and time-of-day slot.

    The predictors are current emissions (for ramping of running plants) and capacity (for start-up of
    idle plants). Every row also trains a variant without capacity, for facilities that do not report it.
    """
    without_capacity = features.withColumns(
        {"full_load_mwh": lit(0.0), "is_sized": lit(False)}
    )
    training_data = (
        features.filter("is_sized")
        .unionByName(without_capacity)
        .selectExpr(
            "fueltech_id",
            "slot",
            "is_sized",
            "baseline_tco2e AS e",
            "full_load_mwh AS c",
            "emissions_tco2e - e AS y",
        )
    )
    cross_products = training_data.groupBy("fueltech_id", "slot", "is_sized").agg(
        count("*").alias("n"),
        *[
            expr(f"sum({a} * {b}) AS {a}{b}")
            for a, b in ("ee", "ec", "cc", "ey", "cy", "yy")
        ],
    )
    regularised = cross_products.withColumns(
        {
            "ee": expr(
                f"ee * (1 + {RIDGE_ROWS}D / n) + ({RIDGE_FLOOR}D * cc + yy) / n"
            ),
            "cc": expr(f"IF(is_sized, cc * (1 + {RIDGE_ROWS}D / n), 1)"),
        }
    )
    # Round off floating-point differences caused by summation order so that refits are reproducible.
    return regularised.selectExpr(
        "fueltech_id",
        "slot",
        "is_sized",
        "round(try_divide(ey * cc - cy * ec, ee * cc - ec * ec), 6) AS per_tco2e",
        "round(try_divide(cy * ee - ey * ec, ee * cc - ec * ec), 6) AS per_full_load_mwh",
    )


def score_emissions(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score ``build_emission_features`` output, predicting no change where the model has no coefficients."""
    change = finite_or_null(
        expr("per_tco2e * baseline_tco2e + per_full_load_mwh * full_load_mwh")
    )
    forecast = positive_part(finite_or_null("baseline_tco2e") + null_to_zero(change))
    return features.join(
        broadcast_if_small(model), ["fueltech_id", "slot", "is_sized"], "left"
    ).select(
        "facility_code",
        "interval_ts",
        "emissions_tco2e",
        "baseline_tco2e",
        forecast.alias("predicted_tco2e"),
    )


def build_intensity_series(market_readings: DataFrame) -> DataFrame:
    """Build a carbon intensity time series per region for the seasonal model.

    Reading timestamps are floored to the start of their five-minute interval.
    """
    return (
        market_readings.filter("power_mw > 0 AND emissions_tco2e >= 0")
        .groupBy(
            *alias_columns(
                key="network_region", time=times.period_start("interval_ts", INTERVAL)
            )
        )
        .agg(
            expr("round(try_divide(sum(emissions_tco2e), sum(energy_mwh)), 9)").alias(
                "value"
            )
        )
        .filter("value IS NOT NULL")
    )


def recommend_load_shifts(
    intensities: DataFrame,
    prices: DataFrame,
    intensity_model: DataFrame,
    price_model: DataFrame,
    carbon_price: float = CARBON_PRICE_AUD_T,
    min_saving: float = MIN_SAVING_AUD_MWH,
) -> DataFrame:
    """Recommend per region and interval whether to defer load an hour, based on forecast price and carbon cost."""
    enriched = Timeline(prices, "key", "time").attach(
        intensities, "key", "time", "spot"
    )
    predict_kwargs = {"key": "key", "time": times.shift_timestamp("time", HORIZON)}
    enriched = seasonal.predict(
        enriched,
        intensity_model,
        "forecast_intensity",
        **predict_kwargs,
        last_time="time",
        last_value="value",
    )
    enriched = seasonal.predict(
        enriched,
        price_model,
        "forecast_price",
        **predict_kwargs,
        last_time="spot.time",
        last_value="spot.value",
    )
    price_saving = null_to_zero(col("spot.value") - col("forecast_price"))
    carbon_saving = (col("value") - col("forecast_intensity")) * carbon_price
    should_wait = price_saving + carbon_saving > min_saving
    return enriched.select(
        *alias_columns(network_region="key", interval_ts="time", price="spot.value"),
        "forecast_price",
        col("value").alias("intensity"),
        "forecast_intensity",
        *alias_columns(
            saving_aud_mwh=price_saving + carbon_saving,
            advice=when(should_wait, "wait").otherwise("use_now"),
            reason=first_match(
                {
                    "little_to_gain": ~should_wait,
                    "cheaper_later": price_saving >= carbon_saving,
                },
                "cleaner_later",
            ),
        ),
    )


@job
def price_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: datetime = MARKET_TRAINING_END,
    refit: bool = True,
) -> DataFrame:
    """Forecast each region's spot price an hour ahead and write the model, mart and error metrics.

    If ``refit`` is false, prices are scored with the model stored in ``target`` by a previous run.
    """
    store = Store(spark, target)
    prices = pin(build_price_series(Inputs(spark, source).market()))
    if refit:
        store["price_model"].replace(
            seasonal.fit(prices.filter(_before("time", training_end)))
        )
    model = store["price_model"].read()
    mart = store["price_forecast"].replace(
        score_prices(prices, model, training_end + HORIZON)
    )
    mae_by_region = (
        mart.filter("baseline_price IS NOT NULL")
        .groupBy("network_region")
        .agg(
            *[
                expr(f"avg(abs(price - {name}_price)) AS {name}_mae")
                for name in ("predicted", "baseline")
            ]
        )
    )
    for row in store["price_forecast_errors"].replace(mae_by_region).toLocalIterator():
        log.info(
            "%s: mean absolute error %.2f, against %.2f for the last known price", *row
        )
    return mart


@job
def emissions_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: datetime = READINGS_TRAINING_END,
    refit: bool = True,
) -> DataFrame:
    """Forecast each thermal facility's emissions an hour ahead and write the model and mart.

    If ``refit`` is false, readings are scored with the model stored in ``target`` by a previous run.
    """
    store = Store(spark, target)
    features = pin(build_emission_features(Inputs(spark, source).readings()))
    if refit:
        store["emissions_model"].replace(
            fit_emissions(features.filter(_before("interval_ts", training_end)))
        )
    model = store["emissions_model"].read()
    targets = features.filter(~_before("interval_ts", training_end + HORIZON))
    mart = store["emissions_forecast"].replace(score_emissions(targets, model))
    rmse_exprs = [
        f"sqrt(avg(pow(emissions_tco2e - {name}_tco2e, 2)))"
        for name in ("predicted", "baseline")
    ]
    log.info(
        "root mean squared error %s t, against %s t for no change",
        *mart.selectExpr(*rmse_exprs).collect()[0],
    )
    return mart


@job
def load_shift_signal(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_end: datetime = READINGS_TRAINING_END,
    carbon_price: float = CARBON_PRICE_AUD_T,
    min_saving: float = MIN_SAVING_AUD_MWH,
) -> DataFrame:
    """Recommend per region and interval whether to use power now or wait an hour.

    Waiting is recommended if the combined forecast price and carbon saving exceeds ``min_saving``
    dollars per MWh, with carbon valued at ``carbon_price`` dollars per tonne.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)

    def fit_and_save(table_name: str, series: DataFrame) -> tuple[DataFrame, DataFrame]:
        series = pin(series)
        return series, store[table_name].replace(
            seasonal.fit(series.filter(_before("time", training_end)))
        )

    (prices, price_model), (intensities, intensity_model) = run_concurrently(
        spark,
        lambda: fit_and_save(
            "load_shift_price_model", build_price_series(inputs.market())
        ),
        lambda: fit_and_save(
            "load_shift_intensity_model",
            build_intensity_series(prepare_market_readings(inputs.readings())),
        ),
    )
    scoring_data = intensities.filter(~_before("time", training_end))
    signal = recommend_load_shifts(
        scoring_data, prices, intensity_model, price_model, carbon_price, min_saving
    )
    return store["load_shift_signal"].replace(signal)

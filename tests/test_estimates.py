"""Test sketch estimates against exact results, and trained models against held-out data."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import write_edge_case_rows
from tests.support import (
    INPUT_SCHEMAS,
    SourceFolder,
    assert_same_rows,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
)
from wattloom.domain import utc
from wattloom.plans import forecasts
from wattloom.plans.observations import approx_daily_reporters
from wattloom.plans.shapes import daily_shape_clusters
from wattloom.plans.units import POWER_QUANTILES, approx_power_quantiles
from wattloom.sources.store import MissingTableError, Store
from wattloom.streaming.monitoring import stream_delivery_lag
from wattloom.streaming.runner import Pace

ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample tables", "odd rows", "empty tables"])
def folder(request, data_dir, tmp_path_factory):
    source = SourceFolder(tmp_path_factory.mktemp("source"))
    for table_name in INPUT_SCHEMAS:
        source.add(table_name, [])
    if request.param == "sample tables":
        return str(data_dir / "sf0.01")
    return write_edge_case_rows(source) if request.param == "odd rows" else source


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def delivered(folder):
    return [
        row
        for row in records(run_sql(folder, "parsed_observations"))
        if row["origin"] == "delivered"
    ]


def is_near_quantile(value, values, quantile):
    """Return whether the value's rank is within one percent of the target quantile."""
    values, n = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n + 1), n)
    return values[min_rank - 1] <= value <= values[max_rank - 1]


def perturb_future_values(source, sample, table_name, column, start):
    """Copy a sample table into ``source``, tripling ``column`` from ``start`` onwards."""
    table = pq.read_table(f"{sample}/{table_name}.parquet")
    is_future = pc.fill_null(
        pc.greater_equal(table["interval_ts"], pa.scalar(start)), False
    )
    perturbed_values = pc.if_else(
        is_future, pc.multiply(table[column], 3), table[column]
    )
    return source.add(
        table_name,
        table.set_column(table.column_names.index(column), column, perturbed_values),
    )


def test_reporter_estimates_are_within_five_percent(spark, folder):
    rows_by_period = defaultdict(list, all=[])
    for row in delivered(folder):
        for period in ("all", str(row["instant"].date())) if row["instant"] else ():
            rows_by_period[period].append(row)
    actual = {
        period: metrics
        for period, *metrics in collect_sorted_tuples(
            approx_daily_reporters(spark, folder)
        )
    }
    assert actual.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        key_columns = (["facility_code"], ["unit_code"], ["unit_code", "instant"])
        exact_counts = [
            len(
                {
                    tuple(map(row.get, columns))
                    for row in rows
                    if row[columns[0]] is not None
                }
            )
            for columns in key_columns
        ]
        assert actual[period] == [
            len(rows),
            *[pytest.approx(count, rel=0.05) for count in exact_counts],
        ]


def test_power_quantile_rank_error_is_within_one_percent(spark, folder):
    power_by_facility = defaultdict(list)
    for row in delivered(folder):
        if row["measure"] == "power_mw" and None not in (
            row["amount"],
            row["facility_code"],
        ):
            power_by_facility[row["facility_code"]].append(row["amount"])
    actual = {
        row["facility_code"]: row
        for row in records(approx_power_quantiles(spark, folder))
    }
    assert actual.keys() == power_by_facility.keys()
    for code, values in power_by_facility.items():
        exact_stats = [actual[code][name] for name in ("n_values", "min_mw", "max_mw")]
        assert exact_stats == [len(values), min(values), max(values)]
        assert all(
            is_near_quantile(actual[code][name], values, quantile)
            for name, quantile in POWER_QUANTILES.items()
        )


def test_delivery_lags_aggregate_across_micro_batches(spark, folder):
    hourly_df = stream_delivery_lag(spark, folder, pace=Pace(files_per_batch=1))
    actual = {row["hour_start"]: row for row in records(hourly_df)}
    expected = {
        row["hour_start"]: row["lags"]
        for row in records(run_sql(folder, "delivery_lags"))
    }
    assert actual.keys() == expected.keys()
    for hour, lags in expected.items():
        metrics = [
            actual[hour][name]
            for name in ("n_messages", "n_late", "avg_lag_ms", "max_lag_ms")
        ]
        assert metrics == pytest.approx(
            [len(lags), sum(lag > 300_000 for lag in lags), np.mean(lags), max(lags)]
        )
        assert is_near_quantile(actual[hour]["p50_lag_ms"], lags, 0.5)
        assert is_near_quantile(actual[hour]["p95_lag_ms"], lags, 0.95)


def test_forecasts_return_expected_rows_with_finite_predictions(spark, folder):
    prices_df = forecasts.price_forecast(spark, folder)
    emissions_df = forecasts.emissions_forecast(spark, folder)
    assert_same_rows(
        prices_df.drop("predicted_price"), run_sql(folder, "price_baselines")
    )
    assert_same_rows(
        emissions_df.drop("predicted_tco2e"), run_sql(folder, "emissions_baselines")
    )
    assert all(
        math.isfinite(price)
        for (price,) in collect_sorted_tuples(prices_df, "predicted_price")
    )
    assert all(
        0 <= tonnes < math.inf
        for (tonnes,) in collect_sorted_tuples(emissions_df, "predicted_tco2e")
    )
    assert set(
        collect_sorted_tuples(forecasts.load_shift_signal(spark, folder), "advice")
    ) <= {("wait",), ("use_now",)}


def test_price_forecast_beats_persistence_baseline_without_data_leakage(
    spark, sample, source, target
):
    forecast_df = forecasts.price_forecast(spark, sample, target)
    mae_ratios = collect_sorted_tuples(
        Store(spark, target)["price_forecast_errors"].read(),
        "predicted_mae / baseline_mae",
    )
    assert len(mae_ratios) == 6 and max(mae_ratios) < (0.6,)

    perturbed_source = perturb_future_values(
        source, sample, "market_series", "price", utc("2026-05-15")
    )
    unaffected_filter = "interval_ts < TIMESTAMP '2026-05-15 01:00:00Z'"
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        refitted_df = forecasts.price_forecast(spark, perturbed_source)
    assert collect_sorted_tuples(
        refitted_df.filter(unaffected_filter).drop("price")
    ) == collect_sorted_tuples(forecast_df.filter(unaffected_filter).drop("price"))


def test_emissions_forecast_beats_persistence_baseline_without_data_leakage(
    spark, sample, source, target
):
    forecast_df = forecasts.emissions_forecast(spark, sample, target)
    actual, baseline, predicted = np.array(
        collect_sorted_tuples(
            forecast_df, "emissions_tco2e", "baseline_tco2e", "predicted_tco2e"
        )
    ).T
    assert np.linalg.norm(predicted - actual) < 0.7 * np.linalg.norm(baseline - actual)

    perturbed_source = perturb_future_values(
        source, sample, "facility_readings", "emissions_tco2e", utc("2026-04-06")
    )
    unaffected_filter = "interval_ts BETWEEN TIMESTAMP '2026-04-05 01:00:00Z' AND TIMESTAMP '2026-04-06 00:59:59Z'"
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        refitted_df = forecasts.emissions_forecast(spark, perturbed_source)
        rescored_df = forecasts.emissions_forecast(
            spark, perturbed_source, target, refit=False
        )
    expected = collect_sorted_tuples(
        forecast_df.filter(unaffected_filter).drop("emissions_tco2e")
    )
    assert [
        collect_sorted_tuples(df.filter(unaffected_filter).drop("emissions_tco2e"))
        for df in (refitted_df, rescored_df)
    ] == [expected] * 2


@pytest.mark.parametrize(
    "job", [forecasts.price_forecast, forecasts.emissions_forecast]
)
def test_scoring_without_refit_requires_stored_model(spark, sample, target, job):
    with pytest.raises(MissingTableError, match="_model"):
        job(spark, sample, target, refit=False)


def test_load_shift_signal_captures_most_of_perfect_foresight_savings(spark, sample):
    signal_rows = records(forecasts.load_shift_signal(spark, sample))
    assert all(row["interval_ts"].timestamp() % 300 == 0 for row in signal_rows)
    signal_by_key = {
        (row["network_region"], row["interval_ts"]): row for row in signal_rows
    }
    costs = {
        key: row["price"] + forecasts.CARBON_PRICE_AUD_T * row["intensity"]
        for key, row in signal_by_key.items()
        if row["price"] is not None
    }
    savings = {
        (region, timestamp): cost - costs[region, timestamp + timedelta(hours=1)]
        for (region, timestamp), cost in costs.items()
        if (region, timestamp + timedelta(hours=1)) in costs
    }
    realized_savings = sum(
        saving
        for key, saving in savings.items()
        if signal_by_key[key]["advice"] == "wait"
    )
    assert len(savings) > 1000 and realized_savings > 0.6 * sum(
        saving for saving in savings.values() if saving > 0
    )


def test_shape_clusters_converge_and_are_deterministic(spark, folder, target):
    actual = collect_sorted_tuples(daily_shape_clusters(spark, folder, target))
    expected = sorted(
        tuple(row.values()) for row in records(run_sql(folder, "daily_profiles"))
    )
    assert [row[:2] for row in actual] == [
        (code, pytest.approx(scale)) for code, scale, _ in expected
    ]
    centroids = collect_sorted_tuples(
        Store(spark, target)["daily_shape_centres"].read()
    )
    assert [cluster_id for cluster_id, *_ in centroids] == list(
        range(min(4, len(actual)))
    )
    for cluster_id, centroid, size in centroids:
        members = [
            profile
            for row, (*_, profile) in zip(actual, expected)
            if row[2] == cluster_id
        ]
        assert (len(members), centroid) == (
            size,
            pytest.approx(np.mean(members, axis=0)),
        )
    for (*_, cluster_id, distance), (*_, profile) in zip(actual, expected):
        distances = [math.dist(profile, centroid) for _, centroid, _ in centroids]
        assert [distances[cluster_id], min(distances)] == pytest.approx(
            [distance] * 2, abs=1e-9
        )
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        assert [
            row[2] for row in collect_sorted_tuples(daily_shape_clusters(spark, folder))
        ] == [row[2] for row in actual]

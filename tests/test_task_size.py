"""Sort and aggregation task sizes stay bounded at any input size, and partitioning does not affect results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import (
    assert_same_rows,
    timestamp_at,
    entry,
    make_reading,
    run_sql,
    settings,
    collect_sorted_tuples,
    unit,
)
from wattloom.operators.lookup import BROADCAST_LIMIT_SETTING
from wattloom.operators.task_size import (
    TASK_ROWS_SETTING,
    apply_partitioned_by_key,
    repartition_by_range_if_needed,
)
from wattloom.plans import marts, warehouse
from wattloom.plans.observations import repeated_observations
from wattloom.plans.readings import first_readings
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store, Table

MAX_ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {TASK_ROWS_SETTING: str(MAX_ROWS_PER_TASK)}):
        yield


def max_partition_size(df, partition_col):
    return max(size for _, size in df.groupBy(partition_col).count().collect())


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_partitioning_by_key_avoids_hot_key_skew(spark, hot_key):
    def sum_by_key(input_df):
        return input_df.groupBy("k").agg(F.sum("id"))

    df = spark.range(3000, numPartitions=5).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 1400) AS k", "id"
    )
    assert (
        max_partition_size(
            apply_partitioned_by_key(df, ["k"], lambda subset_df: subset_df),
            spark_partition_id(),
        )
        < 2 * MAX_ROWS_PER_TASK
    )
    assert collect_sorted_tuples(
        apply_partitioned_by_key(df, ["k"], sum_by_key)
    ) == collect_sorted_tuples(sum_by_key(df))
    assert apply_partitioned_by_key(df.limit(0), ["k"], sum_by_key).isEmpty()


@pytest.fixture
def one_day(source):
    """Write one readings file covering eight intervals for 200 facilities, including some revisions."""
    source.add(
        "facility_catalogue", [entry(i, f"F{i}", unit(f"U{i}")) for i in range(200)]
    )
    readings = [
        make_reading(i, f"F{i % 200}", i // 200 % 8 * 5, float(i)) for i in range(1700)
    ]
    return source.add("facility_readings", readings)


def test_first_readings_bounds_task_size(spark, one_day):
    assert (
        max_partition_size(
            first_readings(Inputs(spark, one_day).readings()), spark_partition_id()
        )
        < 2 * MAX_ROWS_PER_TASK
    )


def test_repartitions_by_range_only_when_underpartitioned(spark):
    single_partition_df, partitioned_df = (
        spark.range(1600, numPartitions=num_partitions) for num_partitions in (1, 400)
    )
    assert (
        max_partition_size(
            repartition_by_range_if_needed(single_partition_df, "id"),
            spark_partition_id(),
        )
        < 2 * MAX_ROWS_PER_TASK
    )
    assert repartition_by_range_if_needed(partitioned_df, "id") is partitioned_df


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_fact_mart_write_bounds_task_size(spark, one_day, broadcast_limit):
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        mart_df = marts.mart_facility_interval(spark, one_day)
    assert_same_rows(mart_df, run_sql(one_day, "mart_facility_interval"))
    assert max_partition_size(mart_df, "_metadata.file_path") < 2 * MAX_ROWS_PER_TASK


def test_adhoc_mart_write_bounds_task_size(spark, one_day):
    assert_same_rows(
        marts.marts_adhoc_sql(spark, one_day), run_sql(one_day, "marts_adhoc_sql")
    )
    assert (
        max_partition_size(spark.table(marts.FACT_MART), input_file_name())
        < 2 * MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize("partitions", ["2", "32"])
def test_fact_join_bounds_task_size_when_dimension_is_too_large_to_broadcast(
    spark, one_day, target, partitions
):
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.shuffle.partitions": partitions},
    ):
        facts_df = warehouse.inspect_warehouse(
            Inputs(spark, one_day), Store(spark, target)
        )[warehouse.FACTS]
        assert (
            max_partition_size(facts_df, spark_partition_id()) < 2 * MAX_ROWS_PER_TASK
        )
        assert_same_rows(
            marts.marts_adhoc_sql(spark, one_day), run_sql(one_day, "marts_adhoc_sql")
        )


def test_warehouse_load_preserves_all_facts_for_skewed_facilities(
    spark, one_day, as_if_large
):
    hot_key_rows = [
        make_reading(2000 + i, "F0", i * 5, float(i))
        for i in range(3 * MAX_ROWS_PER_TASK)
    ]
    duplicate_rows = [
        make_reading(3000 + i, "F1", 60, float(i)) for i in range(3 * MAX_ROWS_PER_TASK)
    ]
    unmatched_rows = [
        make_reading(4000, None, 0, 1.0),
        make_reading(4001, "UNLISTED", 0, 1.0),
    ]
    one_day.add("facility_readings", hot_key_rows + duplicate_rows + unmatched_rows)
    assert_same_rows(
        warehouse.warehouse_load(spark, one_day), run_sql(one_day, "warehouse_load")
    )


@pytest.fixture
def appended(monkeypatch):
    """Capture the DataFrame passed to each ``Table.append`` call."""
    appended_dfs, original_append = [], Table.append

    def append_spy(table, df, *args, **progress):
        appended_dfs.append(df)
        return original_append(table, df, *args, **progress)

    monkeypatch.setattr(Table, "append", append_spy)
    return appended_dfs


def test_repeated_observations_bounds_task_size(spark, source):
    base_row = {
        "facility_code": "A",
        "metric": "power",
        "value": "1",
        "interval_ts": "2026-05-12T00:00:00Z",
    }
    equivalent_row = {
        **base_row,
        "metric": "POWER_MW",
        "interval_ts": "2026-05-12T10:00:00+10:00",
    }
    rows = [{**base_row, "unit_code": f"U{i}"} for i in [*range(1700), *[0] * 600]]
    rows += [
        {**equivalent_row, "unit_code": f"U{i}", "value": f" {i % 2}.0"}
        for i in range(1600)
    ]
    duplicates_df = repeated_observations(spark, source.add("unit_observations", rows))
    assert_same_rows(duplicates_df, run_sql(source, "repeated_observations"))
    assert (
        max_partition_size(duplicates_df, spark_partition_id()) < 2 * MAX_ROWS_PER_TASK
    )


def make_observation(interval_ts, unit_code="U1", value="1"):
    return {
        "interval_ts": interval_ts,
        "facility_code": "A",
        "unit_code": unit_code,
        "metric": "power",
        "value": value,
    }


def test_same_hour_observations_are_colocated_but_long_series_spans_partitions(
    spark, source
):
    rows = [make_observation(timestamp_at(i * 5).isoformat()) for i in range(2016)]
    duplicates_df = repeated_observations(
        spark, source.add("unit_observations", rows + rows)
    )
    hour_partition_pairs = set(
        collect_sorted_tuples(
            duplicates_df, "unix_seconds(interval_ts) DIV 3600", "spark_partition_id()"
        )
    )
    assert len(hour_partition_pairs) == 7 * 24
    assert (
        max_partition_size(duplicates_df, spark_partition_id()) < 2 * MAX_ROWS_PER_TASK
    )


def test_duplicates_preserve_exact_timestamps_with_null_and_malformed_rows(
    spark, source
):
    assert repeated_observations(spark, source.add("unit_observations", [])).isEmpty()
    timestamps = [
        "1969-12-31T23:59:59.5Z",
        "1970-01-01T00:00:00",
        "9999-12-31T23:59:59Z",
    ]
    timestamps += [
        "2026-05-12T02:59:59.999999Z",
        "2026-05-12T13:00:00+10:00",
        "2026-05-12T03:00:00.000001Z",
    ]
    rows = [
        make_observation(ts, f"U{i}", str(i)) for ts in timestamps for i in range(50)
    ]
    # These invalid values are synthetic.
    invalid_fields = [{name: text} for name in rows[0] for text in (None, "", "n/a")]
    rows += [
        rows[0] | override
        for override in [
            *invalid_fields,
            {"metric": "CO2_Emissions"},
            {"value": "-2.5"},
        ]
    ]
    duplicates_df = repeated_observations(
        spark, source.add("unit_observations", rows).add("unit_observations", rows)
    )
    assert duplicates_df.count() == 6 * 50 + 5
    assert_same_rows(duplicates_df, run_sql(source, "repeated_observations"))

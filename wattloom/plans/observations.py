"""Consolidate raw unit observations into the wide table and audit their quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count,
    count_distinct,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    timestamp_micros,
    when,
    xxhash64,
)

from wattloom import schemas
from wattloom.defaults import OBSERVATION_WINDOW
from wattloom.domain import HOUR, INTERVAL, MEASURE_METRICS, MEASURES, TimeWindow
from wattloom.functions import times
from wattloom.functions.columns import first_match, map_lookup, alias_columns
from wattloom.functions.numbers import parse_number, total
from wattloom.jobs import job
from wattloom.operators.lookup import left_join_preserving_order
from wattloom.operators.reshape import with_columns_evaluated_once
from wattloom.operators.task_size import apply_partitioned_by_key
from wattloom.plans.catalogue import build_facility_attributes
from wattloom.session import pin, create_literal_df
from wattloom.sources.inputs import CONSOLIDATED, Inputs
from wattloom.sources.store import Store

log = logging.getLogger(__name__)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# Time buckets are long enough to compress well in a shuffle and short enough to avoid skew from high-volume units.
_GAP_BUCKET_DURATION = 3 * HOUR

_METRIC_TO_MEASURE = {
    metric: measure
    for measure, metrics in MEASURE_METRICS.items()
    for metric in metrics
}


def with_parsed_fields(observations: DataFrame, only: str | None = None) -> DataFrame:
    """Add parsed ``measure``, ``instant`` and ``amount`` columns, each null where the raw value is invalid.

    If ``only`` is set, filter to that measure before the expensive parsing.
    """
    df = observations.withColumn(
        "measure", map_lookup(lower("metric"), _METRIC_TO_MEASURE)
    )
    if only:
        df = df.filter(col("measure") == only)
    return with_columns_evaluated_once(
        df, instant=times.parse_instant("interval_ts"), amount=parse_number("value")
    )


def get_valid_observations(
    observations: DataFrame, window: TimeWindow | None = None, only: str | None = None
) -> DataFrame:
    """Return parsed observations with a valid measure, value and timestamp, filtered to ``window`` if given."""
    valid = with_parsed_fields(observations, only).dropna(
        subset=["measure", "instant", "amount"]
    )
    return valid.filter(times.within("instant", window)) if window else valid


def sum_by_facility_interval(observations: DataFrame, window: TimeWindow) -> DataFrame:
    """Sum power and emissions across each facility's units per interval in a single aggregation."""
    sums = {
        measure: F.sum(when(col("measure") == measure, col("amount")))
        for measure in MEASURES
    }
    return (
        get_valid_observations(observations.filter("facility_code IS NOT NULL"), window)
        .groupBy(col("instant").alias("interval_ts"), "facility_code")
        .agg(*alias_columns(**sums, n_points=count("*")))
    )


def consolidate(
    observations: DataFrame, attributes: DataFrame, window: TimeWindow
) -> DataFrame:
    """Build the sorted wide table: one row per interval and facility, with facility attributes.

    Attributes are joined after range partitioning so that only the narrow aggregates are shuffled.
    """
    partitioned = (
        sum_by_facility_interval(observations, window)
        .drop("n_points")
        .repartitionByRange(*schemas.WIDE_KEY)
    )
    wide = left_join_preserving_order(
        partitioned, attributes, "facility_code", schemas.WIDE_KEY
    ).select(schemas.WIDE.names)
    return wide.sortWithinPartitions(*schemas.WIDE_KEY)


def store_consolidated(store: Store, wide: DataFrame) -> DataFrame:
    """Overwrite the stored wide table. The input must already be sorted by time and facility."""
    return store[CONSOLIDATED].replace(wide.select(schemas.WIDE.names))


def get_dropped_rows(observations: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the raw observations that consolidation drops, each tagged with the first matching drop reason."""
    drop_reason = first_match(
        {
            "bad_time": isnull("instant"),
            "outside_window": ~times.within("instant", window),
            "bad_value": isnull("amount"),
            "no_facility": isnull("facility_code"),
            "unknown_metric": isnull("measure"),
        }
    )
    classified = with_parsed_fields(observations).select(
        *observations.columns, drop_reason.alias("outcome")
    )
    return classified.filter("outcome IS NOT NULL")


def count_outcomes(observations: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count rows per facility and outcome. The kept count is total minus dropped, which avoids reparsing."""
    baseline = observations.selectExpr(
        "facility_code", "'kept' AS outcome", "1 AS change"
    )
    adjustments = dropped.selectExpr(
        "facility_code", "stack(2, outcome, 1, 'kept', -1) AS (outcome, change)"
    )
    counts = (
        baseline.unionByName(adjustments)
        .groupBy("facility_code", "outcome")
        .agg(F.sum("change").alias("n_rows"))
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("facility_code"))
    return counts.filter("n_rows > 0").withColumn("share", share)


def repeats(observations: DataFrame) -> DataFrame:
    """Find duplicate observations by unit, measure and timestamp.

    Duplicates can be in any partition, so a full shuffle is required. Each time bucket of a series goes to one
    task. Its rows differ only in value and offset, so they compress well in the shuffle.
    """
    unit_key = ["facility_code", "unit_code"]
    measures = lit(list(MEASURES))
    bucket_key = [*unit_key, "measure_no", "stretch_no"]

    def assign_time_buckets(df: DataFrame) -> DataFrame:
        return get_valid_observations(df).select(
            *unit_key,
            array_position(measures, col("measure")).cast("int").alias("measure_no"),
            times.period_index("instant", _GAP_BUCKET_DURATION).alias("stretch_no"),
            "amount",
            times.period_offset_micros("instant", _GAP_BUCKET_DURATION).alias("offset"),
        )

    def count_duplicates(df: DataFrame) -> DataFrame:
        aggregates = alias_columns(
            n_extra=count("*") - 1, min_value=F.min("amount"), max_value=F.max("amount")
        )
        return df.groupBy(*bucket_key, "offset").agg(*aggregates).filter("n_extra > 0")

    return apply_partitioned_by_key(
        observations.dropna(subset=unit_key),
        bucket_key,
        count_duplicates,
        prepare=assign_time_buckets,
    ).select(
        *unit_key,
        element_at(measures, col("measure_no")).alias("measure"),
        timestamp_micros(
            col("stretch_no") * times.to_microseconds(_GAP_BUCKET_DURATION)
            + col("offset")
        ).alias("interval_ts"),
        "n_extra",
        "min_value",
        "max_value",
        (col("min_value") != col("max_value")).alias("conflicting"),
    )


def find_power_gaps(observations: DataFrame, window: TimeWindow) -> DataFrame:
    """Find gaps longer than one interval in each unit's power series.

    A gap cannot fall within a single interval, so each interval is pre-aggregated to its min and max timestamp.
    This limits a unit's window partition to one row per interval, regardless of input volume.
    """
    unit_key = ["facility_code", "unit_code"]
    intervals = (
        get_valid_observations(
            observations.dropna(subset=unit_key), window, only="power_mw"
        )
        .groupBy(*unit_key, times.period_index("instant", INTERVAL))
        .agg(*alias_columns(next_seen_ts=F.min("instant"), latest=F.max("instant")))
    )
    last_seen = lag("latest").over(
        Window.partitionBy(*unit_key).orderBy("next_seen_ts")
    )
    missing_intervals = (
        ceil(times.elapsed("last_seen_ts", "next_seen_ts", INTERVAL)) - 1
    )
    candidate_gaps = intervals.select(
        *unit_key, last_seen.alias("last_seen_ts"), "next_seen_ts"
    )
    return candidate_gaps.withColumn("missing_intervals", missing_intervals).filter(
        "missing_intervals > 0"
    )


def estimate_distinct_reporters(observations: DataFrame) -> DataFrame:
    """Estimate distinct facilities, units and unit intervals per UTC day, and overall by merging the HLL sketches."""
    timestamped = with_columns_evaluated_once(
        observations, instant=times.parse_instant("interval_ts")
    ).filter("instant IS NOT NULL")
    # HLL sketches ignore empty strings, which are valid codes here, so hash the values first.
    distinct_keys = {
        "approx_facilities": ["facility_code"],
        "approx_units": ["unit_code"],
        "approx_unit_intervals": ["unit_code", "instant"],
    }
    sketches = {
        name: hll_sketch_agg(
            when(isnotnull(columns[0]), xxhash64(*columns)), SKETCH_PRECISION
        )
        for name, columns in distinct_keys.items()
    }
    daily_sketches = timestamped.groupBy(times.utc_date("instant").alias("day")).agg(
        *alias_columns(n_rows=count("*"), **sketches)
    )
    total_placeholder = create_literal_df(
        observations.sparkSession, [("all",)], "period string"
    )
    return (
        daily_sketches.withColumn("period", expr("explode(array(string(day), 'all'))"))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("n_rows").alias("n_rows"),
            *[hll_sketch_estimate(hll_union_agg(s)).alias(s) for s in sketches],
        )
    )


@job
def consolidate_observations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = OBSERVATION_WINDOW,
) -> DataFrame:
    """Clean unit observations, sum them per facility and interval, and write the ten-column wide table."""
    inputs = Inputs(spark, source)
    wide = consolidate(
        inputs.observations(), build_facility_attributes(inputs.catalogue()), window
    )
    stored = store_consolidated(Store(spark, target), wide)
    time_bounds = [
        times.iso_text(agg_func("interval_ts")) for agg_func in (F.min, F.max)
    ]
    [stats] = stored.agg(
        count("*"), count_distinct("facility_code"), *time_bounds
    ).collect()
    log.info("consolidated %d rows of %d facilities, from %s to %s", *stats)
    return stored


@job
def observation_drop_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = OBSERVATION_WINDOW,
) -> DataFrame:
    """Count raw observations by facility and cleaning outcome, and write the dropped rows."""
    observations = Inputs(spark, source).observations()
    dropped = Store(spark, target)["dropped_observations"].replace(
        get_dropped_rows(observations, window)
    )
    return count_outcomes(observations, dropped)


@job
def repeated_observations(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate observations, which consolidation would double-count."""
    return repeats(Inputs(spark, source).observations())


@job
def telemetry_gaps(
    spark: SparkSession, source: str, window: TimeWindow = OBSERVATION_WINDOW
) -> DataFrame:
    """List every gap in each unit's five-minute power series."""
    return find_power_gaps(Inputs(spark, source).observations(), window)


@job
def approx_daily_reporters(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many facilities and units report per day, shuffling only fixed-size HLL sketches."""
    return estimate_distinct_reporters(Inputs(spark, source).observations())

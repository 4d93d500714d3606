"""Reconcile the live stream with the warehouse to find discrepancies between the streaming and batch paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, equal_null, min_by

from wattloom import schemas
from wattloom.domain import MEASURES
from wattloom.functions import times
from wattloom.functions.columns import all_of, alias_columns
from wattloom.jobs import job
from wattloom.operators.lookup import broadcast_if_small
from wattloom.plans.catalogue import get_facility_units
from wattloom.plans.readings import drop_null_keys
from wattloom.plans.warehouse import FACTS, read_stored_warehouse
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store
from wattloom.streaming import messages

TOLERANCE = 1e-6
_ORDER_COLUMN_BY_SIDE = {"live": "arrival_no", "stored": "line_no"}


def reconcile(
    live: DataFrame, stored: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count matching, mismatched, live-only and stored-only readings per facility and UTC date.

    Each side is deduplicated by keeping the lowest ``arrival_no`` or ``line_no``. A single aggregation both
    deduplicates and pairs the sides, so skewed facilities are reduced map-side before the shuffle.
    """
    first_values = {
        f"{side}_{name}": min_by(name, order_col)
        for side, order_col in _ORDER_COLUMN_BY_SIDE.items()
        for name in MEASURES
    }
    presence_flags = {
        f"is_{side}": count(order_col) > 0
        for side, order_col in _ORDER_COLUMN_BY_SIDE.items()
    }
    pairs = (
        live.unionByName(stored, allowMissingColumns=True)
        .groupBy(schemas.WIDE_KEY)
        .agg(*alias_columns(**first_values | presence_flags))
    )
    abs_diffs = {
        name: F.abs(col(f"live_{name}") - col(f"stored_{name}")) for name in MEASURES
    }
    null_safe_equal = {
        name: equal_null(f"live_{name}", f"stored_{name}") for name in MEASURES
    }
    values_match = all_of(
        coalesce(abs_diffs[name] <= tolerance, null_safe_equal[name])
        for name in MEASURES
    )
    in_both = col("is_live") & col("is_stored")
    return pairs.groupBy(
        "facility_code", times.utc_date("interval_ts").alias("interval_date")
    ).agg(
        *alias_columns(
            n_agree=count_if(in_both & values_match),
            n_differ=count_if(in_both & ~values_match),
            n_live_only=count_if(~col("is_stored")),
            n_stored_only=count_if(~col("is_live")),
            max_power_gap_mw=F.max(abs_diffs["power_mw"]),
            max_emissions_gap_tco2e=F.max(abs_diffs["emissions_tco2e"]),
        )
    )


def _get_batch_readings(inputs: Inputs, store: Store) -> DataFrame:
    """Return the target's batch-loaded facts or, if it has no warehouse, the readings that would be loaded."""
    if warehouse := read_stored_warehouse(store):
        facts = warehouse[FACTS].filter(
            col("obs_id") <= store[FACTS].progress()["last_loaded_obs_id"]
        )
        facility_codes = broadcast_if_small(
            warehouse["facility"].select("facility_id", "facility_code")
        )
        return facts.withColumnRenamed("obs_id", "line_no").join(
            facility_codes, "facility_id"
        )
    facility_codes = broadcast_if_small(
        get_facility_units(inputs.catalogue()).select("facility_code").distinct()
    )
    return drop_null_keys(inputs.readings()).join(facility_codes, "facility_code")


@job
def live_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare live messages with batch-loaded warehouse facts per facility and day, excluding written-back facts."""
    inputs = Inputs(spark, source)
    live = messages.parse_timestamped_records(
        inputs.deliveries(), *MEASURES
    ).withColumnRenamed("event_time", "interval_ts")
    stored = _get_batch_readings(inputs, Store(spark, target)).select(
        *schemas.WIDE_KEY, "line_no", *MEASURES
    )
    return reconcile(live, stored, tolerance)

"""Streaming jobs whose results stay exact however late a message or a file arrives.

A watermark would drop late rows, and without one Spark's state store would grow unbounded. These
jobs keep their state in tables partitioned by UTC date, and each batch touches only its own dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from wattloom import schemas
from wattloom.defaults import BACKFILL_WINDOW
from wattloom.domain import HOUR, MEASURES, TimeWindow
from wattloom.functions import times
from wattloom.functions.numbers import energy_mwh
from wattloom.jobs import job
from wattloom.operators.dedupe import first_per_key
from wattloom.operators.lookup import (
    prepare_filter_keys,
    broadcast_if_small,
    exclude_existing_keys,
)
from wattloom.operators.ordering import number_rows
from wattloom.plans import responses
from wattloom.plans.observations import sum_by_facility_interval
from wattloom.plans.warehouse import FACTS, get_load_metadata, open_warehouse
from wattloom.session import pin
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import (
    StaleTableError,
    Store,
    Table,
    repartition_by_period,
    collect_period_names,
)
from wattloom.streaming import messages
from wattloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    for_each_batch,
    for_each_range,
    is_batch_committed,
)

COUNTED_READINGS = "counted_readings"
HOURLY_TOTALS = "hourly_region_totals"
INGESTED_SUMS = "ingested_sums"
UNREADABLE_FILES = "unreadable_files"


def get_first_arrivals(records: DataFrame) -> DataFrame:
    """Deduplicate ``parse_timestamped_records`` output, keeping the first arrival per facility and ``interval_ts``."""
    return first_per_key(
        records.withColumnRenamed("event_time", "interval_ts"),
        schemas.WIDE_KEY,
        "arrival_no",
    )


def _read_overlapping_hours(df: DataFrame, table: Table) -> DataFrame:
    """Read the table's rows in the hour range of the pinned ``df``, scanning only the dates present in ``df``."""
    hour_micros = unix_micros(times.period_start("interval_ts", HOUR))
    bound_exprs = (
        F.min(hour_micros),
        F.max(hour_micros) + times.to_microseconds(HOUR) - 1,
    )
    [(dates, *bounds)] = df.agg(
        collect_period_names(times.utc_date("interval_ts")), *bound_exprs
    ).collect()
    start_ts, end_ts = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return table.read(dates).filter(col("interval_ts").between(start_ts, end_ts))


def filter_new_rows(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not already in the table."""
    df = pin(df)
    return exclude_existing_keys(df, _read_overlapping_hours(df, table), key)


def upsert_sums(table: Table, df: DataFrame, key: Sequence[str], batch_id: int) -> None:
    """Idempotently add a batch's values to the stored sums per key. The first key column must be a timestamp."""
    if not is_batch_committed(table, batch_id):
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in key]
        table.merge(
            df,
            key,
            lambda union_df: union_df.groupBy(*key).agg(*sum_exprs),
            times.utc_date(key[0]),
            batch_id=batch_id,
        )


def _aggregate_hourly_totals(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(
        times.period_start("interval_ts", HOUR).alias("hour_start"), "network_region"
    ).agg(
        count("*").alias("n_readings"),
        F.sum(energy_mwh("power_mw")).alias("energy_mwh"),
        F.sum("emissions_tco2e").alias("emissions_tco2e"),
    )


def _update_hourly_totals(
    totals: Table, counted: Table, arrivals_df: DataFrame, batch_id: int
) -> None:
    """Add new readings to the hourly totals, recomputing any hour in which a counted reading is superseded."""
    hour_index = times.period_index("interval_ts", HOUR)
    stale_hours_expr = collect_set(when(isnotnull("displaced"), hour_index))
    [(dates, stale_hours)] = arrivals_df.agg(
        collect_period_names(times.utc_date("interval_ts")), stale_hours_expr
    ).collect()
    readings_df = arrivals_df.drop("displaced")
    if stale_hours:
        existing_df = _read_overlapping_hours(
            arrivals_df.filter("displaced IS NOT NULL"), counted
        ).filter(hour_index.isin(stale_hours))
        readings_df = first_per_key(
            readings_df.unionByName(existing_df), schemas.WIDE_KEY, "arrival_no"
        )
    hourly_df = _aggregate_hourly_totals(readings_df)
    if totals.exists():
        hourly_df = hourly_df.unionByName(
            totals.read(dates).filter(
                ~times.period_index("hour_start", HOUR).isin(stale_hours)
            )
        )
    sums_df = hourly_df.groupBy(*hourly_df.columns[:2]).agg(
        *[F.sum(name).alias(name) for name in hourly_df.columns[2:]]
    )
    totals.replace_periods(sums_df, times.utc_date("hour_start"), batch_id=batch_id)


def account_hours(store: Store, records: DataFrame, batch_id: int) -> None:
    """Add a batch's readings to the hourly totals, counting only the lowest ``arrival_no`` among duplicates.

    The totals are committed first: until the readings are recorded as counted, a replay selects the same ones.
    """
    counted = store[COUNTED_READINGS]
    totals = store[HOURLY_TOTALS]
    if is_batch_committed(counted, batch_id):
        return
    arrivals_df = pin(get_first_arrivals(records))
    if counted.exists():
        matched_df = _read_overlapping_hours(arrivals_df, counted).join(
            prepare_filter_keys(arrivals_df, schemas.WIDE_KEY),
            schemas.WIDE_KEY,
            "left_semi",
        )
        min_arrival_df = matched_df.groupBy(schemas.WIDE_KEY).agg(
            F.min("arrival_no").alias("displaced")
        )
        arrivals_df = pin(
            arrivals_df.join(min_arrival_df, schemas.WIDE_KEY, "left").filter(
                "displaced IS NULL OR arrival_no < displaced"
            )
        )
    else:
        arrivals_df = arrivals_df.withColumn("displaced", lit(None))
    if not is_batch_committed(totals, batch_id):
        _update_hourly_totals(totals, counted, arrivals_df, batch_id)
    partition_date = times.utc_date("interval_ts")
    counted.append(
        repartition_by_period(arrivals_df.drop("displaced"), partition_date),
        partition_date,
        batch_id=batch_id,
    )


def write_back(
    fact_table: Table, facility_ids_df: DataFrame, records: DataFrame
) -> None:
    """Append a batch's new facility intervals to the fact table. Replaying a batch is a no-op."""
    matched_df = (
        get_first_arrivals(records)
        .join(facility_ids_df, "facility_code")
        .drop("facility_code")
    )
    new_df = filter_new_rows(matched_df, fact_table, ["facility_id", "interval_ts"])
    previous_obs_id = fact_table.progress()["last_obs_id"]
    numbered_df, last_obs_id = number_rows(
        new_df, ["arrival_no"], "obs_id", after=previous_obs_id
    )
    if last_obs_id > previous_obs_id:
        inserts_df = numbered_df.select(
            "obs_id", "facility_id", "interval_ts", *MEASURES
        )
        fact_table.append(
            inserts_df, times.utc_date("interval_ts"), last_obs_id=last_obs_id
        )


def _run_write_back_for_load(
    inputs: Inputs, store: Store, load_id: str, pace: Pace
) -> DataFrame:
    """Run write-back for one warehouse load. Each load has its own surrogate keys, so it needs its own stream."""
    facility_ids_df = broadcast_if_small(
        store["facility"].read().select("facility_code", "facility_id")
    )

    def process_batch(deliveries_df: DataFrame, _: int) -> None:
        if get_load_metadata(store)["load_id"] != load_id:
            raise StaleTableError(f"{store.path} was loaded again")
        write_back(
            store[FACTS],
            facility_ids_df,
            messages.parse_timestamped_records(deliveries_df, *MEASURES),
        )

    stream_name = f"{FACTS}-{load_id}"
    return for_each_range(
        inputs.landed_deliveries(),
        col("arrival_no"),
        process_batch,
        store,
        stream_name,
        pace,
        keeps=FACTS,
    )


def _record_empty_files(inputs: Inputs, table: Table, window: TimeWindow) -> None:
    """Record empty files as unreadable, since they never appear in a micro-batch."""
    empty_files_df = responses.filter_files_by_window(
        inputs.empty_response_names(), window
    )
    if table.exists():
        empty_files_df = empty_files_df.join(table.read(), "file_name", "left_anti")
    if not empty_files_df.isEmpty():
        responses.warn_distinct_values(empty_files_df, "empty files")
        table.append(empty_files_df)


def ingest_files(
    store: Store, owners: DataFrame, window: TimeWindow, files: DataFrame, batch_id: int
) -> None:
    """Parse a batch of response files, record the unreadable ones and add the rest to the stored sums."""
    series_df = pin(
        responses.parse_unit_series(
            responses.filter_files_by_window(files, window), owners
        )
    )
    if not is_batch_committed(store[UNREADABLE_FILES], batch_id):
        unreadable_df = responses.unreadable_files(series_df)
        if responses.warn_distinct_values(unreadable_df, "unreadable files"):
            store[UNREADABLE_FILES].append(unreadable_df, batch_id=batch_id)
    sums_df = sum_by_facility_interval(
        responses.get_mapped_observations(series_df), window
    )
    upsert_sums(store[INGESTED_SUMS], sums_df, schemas.WIDE_KEY, batch_id)


@job
def stream_hourly_region_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly energy and emissions per region, deduplicating redelivered readings."""
    store = Store(spark, target)
    deliveries_df = Inputs(spark, source).delivery_stream(pace.files_per_batch)
    records = messages.parse_timestamped_records(
        deliveries_df, "network_region", *MEASURES
    )
    return for_each_batch(
        records, partial(account_hours, store), store, HOURLY_TOTALS, pace
    )


@job
def stream_write_back(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Insert new streamed readings into the warehouse fact table, and return the inserted facts.

    Landed messages are processed in ``arrival_no`` order, regardless of which files contain them. When the warehouse
    is reloaded, the stream restarts from the beginning and reinserts its facts under the new keys.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)
    while True:
        open_warehouse(inputs, store)
        load_id = get_load_metadata(store)["load_id"]
        try:
            facts_df = _run_write_back_for_load(inputs, store, load_id, pace)
        except StreamingQueryException:
            if get_load_metadata(store)["load_id"] == load_id:
                raise
        else:
            return facts_df.filter(
                col("obs_id") > store[FACTS].progress()["last_loaded_obs_id"]
            )


@job
def stream_payload_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally ingest cached response files, so that a long backfill never parses a file twice."""
    inputs = Inputs(spark, source)
    store = Store(spark, target)
    _record_empty_files(inputs, store[UNREADABLE_FILES], window)
    process_batch = partial(
        ingest_files,
        store,
        responses.build_unit_facility_lookup(inputs.catalogue()),
        window,
    )
    return for_each_batch(
        inputs.series_response_stream(pace.files_per_batch),
        process_batch,
        store,
        INGESTED_SUMS,
        pace,
    )

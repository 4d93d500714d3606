"""End-to-end batch jobs that load cached responses into the warehouse, then build and test the marts.

The jobs are idempotent: each table is replaced atomically and nothing is appended, so an
interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from wattloom import schemas
from wattloom.defaults import BACKFILL_WINDOW
from wattloom.domain import MEASURES, TimeWindow
from wattloom.jobs import job
from wattloom.operators.lookup import left_join_preserving_order
from wattloom.operators.ordering import number_rows
from wattloom.plans import marts
from wattloom.plans.catalogue import (
    dimensions,
    build_facility_attributes,
    get_facility_units,
)
from wattloom.plans.observations import sum_by_facility_interval, store_consolidated
from wattloom.plans.quality import GateReport, run_quality_gate
from wattloom.plans.readings import geocode
from wattloom.plans.responses import filter_files_by_window, read_observations
from wattloom.plans.warehouse import (
    FACTS,
    WAREHOUSE_TABLES,
    build_star_schema,
    store_warehouse,
)
from wattloom.session import run_concurrently, create_literal_df
from wattloom.sources.inputs import CONSOLIDATED, Inputs
from wattloom.sources.store import Store

ASSETS = ("catalogue_units", CONSOLIDATED, *WAREHOUSE_TABLES, *marts.MARTS)

_LOADED_FACT_SCHEMA = schemas.nullable_struct(
    obs_id=schemas.LONG,
    facility_id=schemas.LONG,
    **{field.name: field.dataType for field in schemas.WIDE},
    state=schemas.TEXT,
    geocode_source=schemas.TEXT,
)
_RUN_RECORD_SCHEMA = (
    "asset string, status string, n_rows long, n_facilities long,"
    " window_start timestamp, window_end timestamp, cached_files long, finished_at timestamp"
)


class LoadResult(NamedTuple):
    """The quality gate report and the tables written. ``tables`` is empty if the gate failed."""

    gate: GateReport
    tables: dict[str, DataFrame]


def load_cache(
    inputs: Inputs, store: Store, window: TimeWindow, strict: bool = False
) -> LoadResult:
    """Parse, consolidate, geocode and validate the window's responses; write only if the quality gate passes.

    The narrow aggregates are sorted and numbered once. That order is reused for the wide table and ``obs_id``.
    """

    def build_numbered_totals() -> DataFrame:
        totals = sum_by_facility_interval(
            read_observations(inputs, window), window
        ).drop("n_points")
        return number_rows(totals, schemas.WIDE_KEY, "obs_id").rows

    dims, totals = run_concurrently(
        inputs.spark,
        lambda: dimensions(build_facility_attributes(inputs.catalogue())),
        build_numbered_totals,
    )
    wide = geocode(
        left_join_preserving_order(
            totals, dims.facility, "facility_code", schemas.WIDE_KEY
        )
    )
    gate_report = run_quality_gate(wide, window)
    if strict:
        gate_report.require_pass()
    if gate_report.failed:
        return LoadResult(gate_report, {})
    facts = wide.select("obs_id", "facility_id", "interval_ts", *MEASURES)
    consolidated, warehouse_tables = run_concurrently(
        inputs.spark,
        lambda: store_consolidated(store, wide),
        lambda: store_warehouse(store, build_star_schema(dims, facts, inputs.market())),
    )
    return LoadResult(gate_report, {CONSOLIDATED: consolidated, **warehouse_tables})


def _count_rows_and_facilities(rows: DataFrame) -> tuple[int, int | None]:
    """Return the row count and distinct facility count (``None`` if there is no facility column)."""
    facility_column = next(
        (name for name in ("facility_id", "facility_code") if name in rows.columns),
        None,
    )
    return tuple(
        rows.agg(
            count("*"),
            count_distinct(facility_column) if facility_column else lit(None),
        ).collect()[0]
    )


def _build_run_record(
    inputs: Inputs, built_tables: Mapping[str, DataFrame], window: TimeWindow
) -> DataFrame:
    built_names = [name for name in ASSETS if name in built_tables]
    n_cached_files, *table_counts = run_concurrently(
        inputs.spark,
        filter_files_by_window(inputs.series_response_names(), window).count,
        *[
            partial(_count_rows_and_facilities, built_tables[name])
            for name in built_names
        ],
    )
    outcomes = dict.fromkeys(ASSETS, ("skipped", None, None)) | {
        name: ("built", *counts) for name, counts in zip(built_names, table_counts)
    }
    run_metadata = (window.start, window.end, n_cached_files, datetime.now(UTC))
    return create_literal_df(
        inputs.spark,
        [(name, *outcome, *run_metadata) for name, outcome in outcomes.items()],
        _RUN_RECORD_SCHEMA,
    )


@job
def raw_to_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Load the warehouse from cached responses and return the facts joined to geocoded facilities.

    If the quality gate fails, leave stored tables unchanged and return an empty DataFrame, or raise
    ``DataQualityError`` if ``strict``.
    """
    load_result = load_cache(
        Inputs(spark, source), Store(spark, target), window, strict
    )
    if load_result.gate.failed:
        return create_literal_df(spark, [], _LOADED_FACT_SCHEMA)
    return (
        load_result.tables[FACTS]
        .join(geocode(load_result.tables["facility"]), "facility_id")
        .select(_LOADED_FACT_SCHEMA.names)
    )


@job
def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = BACKFILL_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Run the daily refresh: rebuild all assets from cached responses, test the marts and record run metadata.

    A quality gate failure skips all downstream assets and, if ``strict``, raises at the end of the run.
    Data test failures are stored and logged but do not fail the job.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, target)
    built_tables = {
        "catalogue_units": store["catalogue_units"].replace(
            get_facility_units(inputs.catalogue())
        )
    }
    load_result = load_cache(inputs, store, window)
    report_tasks = [lambda: store["gate_report"].replace(load_result.gate.table(spark))]
    if not load_result.gate.failed:
        built_tables |= load_result.tables | marts.build_marts(
            store, load_result.tables
        )
        report_tasks.append(
            lambda: marts.run_checks(store, built_tables, marts.get_mart_checks(window))
        )
    run_record, *_ = run_concurrently(
        spark, lambda: _build_run_record(inputs, built_tables, window), *report_tasks
    )
    stored_record = store["run_metadata"].replace(run_record)
    if strict:
        load_result.gate.require_pass()
    return stored_record.select("asset", "status", "n_rows")

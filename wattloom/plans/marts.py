"""Building, testing and querying the marts."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom.defaults import ARCHIVE_WINDOW
from wattloom.domain import MARKET_REGIONS, TimeWindow
from wattloom.functions.fuels import FUEL_CATEGORIES
from wattloom.jobs import job
from wattloom.operators import constraints
from wattloom.operators.lookup import broadcast_if_small, enrich_and_sort
from wattloom.operators.reshape import union_all
from wattloom.plans import models
from wattloom.plans.catalogue import dimensions, build_facility_attributes
from wattloom.plans.market import stage_market
from wattloom.plans.quality import DataQualityError
from wattloom.plans.readings import first_readings
from wattloom.plans.stored_marts import FACT_MART, MARTS, open_marts
from wattloom.plans.warehouse import (
    FACTS,
    WAREHOUSE_KEYS,
    build_star_schema_from_archive,
    get_load_metadata,
    open_warehouse,
    read_stored_warehouse,
)
from wattloom.session import run_concurrently, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store

log = logging.getLogger(__name__)

DAILY_OUTPUT_RANGE_SQL = """
    WITH totals AS (
        SELECT network_region, interval_date, sum(power_mw) AS total_mw
        FROM fct_facility_interval
        WHERE power_mw IS NOT NULL
        GROUP BY network_region, interval_date, interval_ts
    )
    SELECT network_region, interval_date, count(*) AS n_intervals,
           min(total_mw) AS min_total_mw, avg(total_mw) AS avg_total_mw, max(total_mw) AS max_total_mw
    FROM totals
    GROUP BY network_region, interval_date
"""


def get_mart_checks(window: TimeWindow) -> list[constraints.Check]:
    """Return the data quality checks for the warehouse, staging views and marts."""
    regions = list(MARKET_REGIONS)
    return [
        *WAREHOUSE_KEYS,
        *constraints.key("stg_facilities.facility_id"),
        constraints.accepted_values("stg_facilities.network_region", regions),
        constraints.accepted_values("stg_facilities.is_renewable", [True, False]),
        *constraints.key("stg_power_emissions.obs_id"),
        constraints.relationships(
            "stg_power_emissions.facility_id", "stg_facilities.facility_id"
        ),
        constraints.not_null("stg_market.interval_ts"),
        *constraints.key("dim_facility.facility_id"),
        *constraints.key("dim_facility.facility_code"),
        constraints.accepted_values("dim_facility.fuel_category", FUEL_CATEGORIES),
        *constraints.key(f"{FACT_MART}.obs_id"),
        constraints.not_null(f"{FACT_MART}.interval_ts"),
        constraints.relationships(
            f"{FACT_MART}.facility_id", "dim_facility.facility_id"
        ),
        constraints.non_negative(f"{FACT_MART}.emissions_tco2e"),
        constraints.within_window(f"{FACT_MART}.interval_ts", window),
        constraints.not_null("agg_fuel_mix_daily.energy_mwh"),
        constraints.unique("agg_region_intensity.network_region"),
        constraints.accepted_values("agg_region_intensity.network_region", regions),
        constraints.not_null("agg_diurnal_profile.local_hour"),
        constraints.accepted_range("agg_diurnal_profile.local_hour", 0, 23),
    ]


def create_staging_views(warehouse: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the three staging models as temporary views and return them by name."""
    views = {
        "stg_facilities": models.stage_facilities(
            warehouse["facility"], warehouse["fuel_type"]
        ),
        "stg_power_emissions": models.stage_facts(warehouse[FACTS]),
        "stg_market": stage_market(warehouse["market_price_demand"]),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def _store_mart(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a mart and record the warehouse load it was built from. The fact mart is partitioned by date."""
    draft = store[name].draft(rows, col("interval_date") if name == FACT_MART else None)
    return store[name].publish(draft, **get_load_metadata(store), built_at=time.time())


def _store_fact_mart(
    store: Store, staged_facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    intervals = enrich_and_sort(
        staged_facts,
        dimension,
        models.facility_intervals,
        key="facility_id",
        order="obs_id",
    )
    return _store_mart(store, FACT_MART, intervals)


def _build_facility_dimension(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    return models.dim_facility(
        models.stage_facilities(warehouse["facility"], warehouse["fuel_type"])
    )


def build_marts(
    store: Store, warehouse: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the five marts in dependency order, reading upstream marts from storage. Return all eight models."""
    model_dfs = create_staging_views(warehouse)
    model_dfs["dim_facility"] = _store_mart(
        store, "dim_facility", models.dim_facility(model_dfs["stg_facilities"])
    )
    model_dfs[FACT_MART] = _store_fact_mart(
        store, model_dfs["stg_power_emissions"], model_dfs["dim_facility"]
    )
    write_tasks = [
        partial(
            _store_mart,
            store,
            name,
            model(model_dfs[FACT_MART], model_dfs["dim_facility"]),
        )
        for name, model in models.AGGREGATES.items()
    ]
    return model_dfs | dict(
        zip(models.AGGREGATES, run_concurrently(store.spark, *write_tasks))
    )


def compute_model_totals(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each model's row count, energy and emissions totals to reconcile the aggregates with the facts."""
    measures = ("energy_mwh", "emissions_tco2e")
    combined = union_all(
        df.selectExpr(
            f"'{name}' AS model",
            "1 AS is_row",
            *[
                measure if measure in df.columns else f"double(NULL) AS {measure}"
                for measure in measures
            ],
        )
        for name, df in model_dfs.items()
    )
    model_placeholders = create_literal_df(
        combined.sparkSession, [(name,) for name in model_dfs], "model string"
    )
    return (
        combined.unionByName(model_placeholders, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            when(col("model").isin(*MARTS), "table").otherwise("view").alias("kind"),
            F.count("is_row").alias("n_rows"),
            *[F.sum(measure).alias(measure) for measure in measures],
        )
    )


def run_checks(
    store: Store,
    tables: Mapping[str, DataFrame],
    checks: Sequence[constraints.Check],
    strict: bool = False,
) -> DataFrame:
    """Run all checks and write the results and violations. If ``strict``, raise afterwards if any check failed."""
    violations = store["test_offenders"].replace(
        constraints.find_violating_values(tables, checks)
    )
    failure_counts = constraints.count_failures(violations, checks)
    results = create_literal_df(
        store.spark,
        [
            (check.test, check.target, count, count == 0)
            for check, count in failure_counts.items()
        ],
        "test string, target string, failures long, passed boolean",
    )
    stored_results = store["test_results"].replace(results)
    if failed_checks := [check.name for check in checks if failure_counts[check]]:
        log.warning(
            "%d of %d data tests failed: %s",
            len(failed_checks),
            len(checks),
            ", ".join(failed_checks),
        )
        if strict:
            raise DataQualityError("the data tests", failed_checks)
    return stored_results


def query_marts(store: Store, statement: str) -> DataFrame:
    """Register the stored marts as temporary views and run a read-only SQL query. Other statements are rejected."""
    for name, mart in open_marts(store).items():
        mart.createOrReplaceTempView(name)
    # Only queries are valid inside parentheses, so Spark's parser rejects DDL and DML statements.
    return store.spark.sql(f"(\n{statement.strip().rstrip(';')}\n)")


def _store_aggregate(name: str, inputs: Inputs, store: Store) -> DataFrame:
    """Build and write one aggregate mart from the target's warehouse, or from the archive if there is none."""
    if warehouse := read_stored_warehouse(store):
        facilities = _build_facility_dimension(warehouse)
        facts = warehouse[FACTS].join(
            broadcast_if_small(facilities.select("facility_id", "facility_code")),
            "facility_id",
        )
    else:
        facilities = models.get_market_facilities(
            build_facility_attributes(inputs.catalogue())
        )
        facts = first_readings(inputs.readings())
    return _store_mart(
        store, name, models.AGGREGATES[name](models.stage_facts(facts), facilities)
    )


@job
def mart_dim_facility(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the facility dimension: facilities in the five market regions with their fuel attributes."""
    store = Store(spark, target)
    tables = (
        read_stored_warehouse(store)
        or dimensions(
            build_facility_attributes(Inputs(spark, source).catalogue())
        )._asdict()
    )
    return _store_mart(store, "dim_facility", _build_facility_dimension(tables))


@job
def mart_facility_interval(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact mart: one row per facility and interval with local time, energy, intensity and attributes."""
    store = Store(spark, target)
    tables = read_stored_warehouse(store) or build_star_schema_from_archive(
        Inputs(spark, source)
    )
    return _store_fact_mart(
        store, models.stage_facts(tables[FACTS]), _build_facility_dimension(tables)
    )


@job
def mart_fuel_mix_daily(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily energy, emissions and intensity per fuel technology."""
    return _store_aggregate(
        "agg_fuel_mix_daily", Inputs(spark, source), Store(spark, target)
    )


@job
def mart_region_intensity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each market region's energy, emissions, carbon intensity and renewable share."""
    return _store_aggregate(
        "agg_region_intensity", Inputs(spark, source), Store(spark, target)
    )


@job
def mart_diurnal_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write mean power and total energy and emissions by local hour of day and fuel category."""
    return _store_aggregate(
        "agg_diurnal_profile", Inputs(spark, source), Store(spark, target)
    )


@job
def marts_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the staging views and marts from the warehouse, and return their totals for reconciliation."""
    store = Store(spark, target)
    return compute_model_totals(
        build_marts(store, open_warehouse(Inputs(spark, source), store))
    )


@job
def marts_test_suite(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = ARCHIVE_WINDOW,
    strict: bool = False,
    checks: Sequence[constraints.Check] | None = None,
) -> DataFrame:
    """Run data quality checks on the warehouse, staging views and marts, first building missing or stale tables."""
    store = Store(spark, target)
    warehouse = open_warehouse(Inputs(spark, source), store)
    load_metadata = get_load_metadata(store).items()
    fresh_marts = (
        store.read_all(MARTS)
        if all(load_metadata <= store[name].progress().items() for name in MARTS)
        else None
    )
    model_dfs = (
        create_staging_views(warehouse) | fresh_marts
        if fresh_marts
        else build_marts(store, warehouse)
    )
    return run_checks(
        store, warehouse | model_dfs, checks or get_mart_checks(window), strict
    )


@job
def marts_adhoc_sql(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    statement: str = DAILY_OUTPUT_RANGE_SQL,
) -> DataFrame:
    """Run a SQL query against the marts in ``target``; the default returns each region's daily output range.

    If no target is given, there are no stored marts to read, so they are built just for this query.
    """
    store = Store(spark, target)
    if target is None:
        build_marts(store, build_star_schema_from_archive(Inputs(spark, source)))
    return query_marts(store, statement)


@job
def list_mart(
    spark: SparkSession,
    source: str,
    name: str = "agg_region_intensity",
    period: TimeWindow | None = None,
) -> DataFrame:
    """Read a mart from a refreshed target; ``period`` filters the fact mart. Use ``--order-by`` to sort."""
    marts = open_marts(Store(spark, source), period)
    if name not in marts:
        raise MissingTableError(f"{source} has no mart {name}, only {', '.join(marts)}")
    return marts[name]

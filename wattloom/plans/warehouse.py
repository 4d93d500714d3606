"""The warehouse star schema: two dimension tables, the facility fact table and the market series."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattloom.domain import MEASURES
from wattloom.functions import times
from wattloom.functions.columns import alias_columns
from wattloom.functions.numbers import energy_mwh, total
from wattloom.jobs import job
from wattloom.operators import constraints
from wattloom.operators.lookup import join_in_bounded_partitions
from wattloom.operators.ordering import number_rows
from wattloom.operators.task_size import get_partition_count
from wattloom.plans.catalogue import Dimensions, dimensions, build_facility_attributes
from wattloom.plans.quality import DataQualityError
from wattloom.plans.readings import first_readings
from wattloom.session import run_concurrently, pin, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import StaleTableError, Store, count_table_rows

log = logging.getLogger(__name__)

FACTS = "facility_power_emissions"
MARKET = "market_price_demand"
WAREHOUSE_TABLES = ("fuel_type", "facility", FACTS, MARKET)

# Parquet does not enforce key constraints, so every load is audited against these before it is published.
WAREHOUSE_KEYS = (
    *constraints.key("fuel_type.fuel_id"),
    *constraints.key("fuel_type.fuel_name"),
    *constraints.key("facility.facility_id"),
    *constraints.key("facility.facility_code"),
    constraints.relationships("facility.fuel_id", "fuel_type.fuel_id"),
    *constraints.key(f"{FACTS}.obs_id"),
    constraints.not_null(f"{FACTS}.facility_id"),
    constraints.not_null(f"{FACTS}.interval_ts"),
    constraints.relationships(f"{FACTS}.facility_id", "facility.facility_id"),
    constraints.not_null(f"{MARKET}.interval_ts"),
)
FACT_GRAIN = constraints.unique(f"{FACTS}.facility_id+interval_ts")


def build_star_schema(
    dims: Dimensions, facts: DataFrame, market: DataFrame
) -> dict[str, DataFrame]:
    """Return the four warehouse tables by name. Market rows keep ``line_no``, which orders their revisions."""
    return dict(zip(WAREHOUSE_TABLES, (dims.fuel_type, dims.facility, facts, market)))


def store_warehouse(
    store: Store, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Stage the tables and publish them only if their key constraints hold (write-audit-publish)."""
    partition_exprs = {FACTS: times.utc_date("interval_ts")}
    writes = [
        partial(store[name].draft, df, partition_exprs.get(name))
        for name, df in tables.items()
    ]
    staged_versions = dict(zip(tables, run_concurrently(store.spark, *writes)))
    staged_tables = {
        name: store[name].read(version=version)
        for name, version in staged_versions.items()
    }

    checks = [*WAREHOUSE_KEYS, FACT_GRAIN]
    failures, row_counts = run_concurrently(
        store.spark,
        lambda: constraints.count_failures(
            constraints.find_violating_values(staged_tables, checks), checks
        ),
        lambda: count_table_rows(staged_tables),
    )
    if any(failures.values()):
        raise DataQualityError(
            "the key audit", [check.name for check in checks if failures[check]]
        )
    # obs_id is gapless, so the row count is its high-water mark. Streaming loads continue from it.
    progress = {
        FACTS: {
            "last_obs_id": row_counts[FACTS],
            "last_loaded_obs_id": row_counts[FACTS],
        }
    }
    load_id = uuid.uuid4().hex
    for name, version in staged_versions.items():
        store[name].publish(version, load_id=load_id, **progress.get(name, {}))
    log.info("loaded the warehouse: %s", row_counts)
    return staged_tables


def _build_unnumbered_star_schema(inputs: Inputs) -> dict[str, DataFrame]:
    dims = dimensions(build_facility_attributes(inputs.catalogue()))
    facility_ids = dims.facility.select("facility_code", "facility_id")
    facts = join_in_bounded_partitions(
        inputs.readings(), facility_ids, "facility_code", prepare=first_readings
    )
    return build_star_schema(
        dims, facts.select("facility_id", "interval_ts", *MEASURES), inputs.market()
    )


def build_star_schema_from_archive(inputs: Inputs) -> dict[str, DataFrame]:
    """Build the warehouse tables from the archive, assigning ``obs_id`` from 1 in time and facility order."""
    tables = _build_unnumbered_star_schema(inputs)
    num_partitions = get_partition_count(
        inputs.spark, inputs.readings_as_stored().count()
    )
    return {
        **tables,
        FACTS: number_rows(
            tables[FACTS],
            ["interval_ts", "facility_id"],
            "obs_id",
            tasks=num_partitions,
        ).rows,
    }


def load_archive(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    return store_warehouse(store, build_star_schema_from_archive(inputs))


def read_stored_warehouse(store: Store) -> dict[str, DataFrame] | None:
    """Return the stored warehouse tables, or None if any is missing.

    Each load assigns new surrogate keys, so tables from different loads raise ``StaleTableError``.
    """
    tables = store.read_all(WAREHOUSE_TABLES)
    if tables and len({store[name].progress().get("load_id") for name in tables}) > 1:
        raise StaleTableError(
            f"the last load of {store.path} did not finish; run it again"
        )
    return tables


def get_load_metadata(store: Store) -> dict:
    """Return the metadata that identifies the current warehouse state. Derived tables are published with it."""
    progress = store[FACTS].progress()
    return {key: progress.get(key) for key in ("load_id", "last_obs_id")}


def open_warehouse(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Return the stored warehouse tables, first loading them from the archive if any is missing."""
    return read_stored_warehouse(store) or load_archive(inputs, store)


def inspect_warehouse(inputs: Inputs, store: Store) -> dict[str, DataFrame]:
    """Return the stored warehouse tables or, if any is missing, build them from the archive without writing."""
    return read_stored_warehouse(store) or _build_unnumbered_star_schema(inputs)


def compute_facility_totals(facts: DataFrame) -> DataFrame:
    """Count the fact rows and sum each measure per facility."""
    return facts.groupBy("facility_id").agg(
        count("*").alias("n_facts"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def compute_category_totals(
    facility_totals: DataFrame, facility: DataFrame, fuel_type: DataFrame
) -> DataFrame:
    """Roll up ``compute_facility_totals`` to fact and facility counts, energy and emissions per fuel category."""
    return (
        facility_totals.join(facility.select("facility_id", "fuel_id"), "facility_id")
        .join(fuel_type, "fuel_id")
        .groupBy("category")
        .agg(
            *alias_columns(
                n_facts=total("n_facts"),
                facilities=count("*"),
                approx_energy_mwh=F.round(energy_mwh(F.sum("power_mw")), 1),
                total_emissions_tco2e=F.round(F.sum("emissions_tco2e"), 1),
            )
        )
    )


@job
def warehouse_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the archive, with gapless surrogate keys, and return the fact table."""
    return load_archive(Inputs(spark, source), Store(spark, target))[FACTS]


@job
def warehouse_load_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sanity-check the warehouse by aggregating its facts per fuel category.

    If ``target`` has no warehouse, this is a dry run over the data that ``warehouse_load`` would write.
    """
    tables = inspect_warehouse(Inputs(spark, source), Store(spark, target))
    facility_totals, row_counts = run_concurrently(
        spark,
        lambda: pin(compute_facility_totals(tables[FACTS])),
        lambda: count_table_rows({name: tables[name] for name in Dimensions._fields}),
    )
    [(row_counts[FACTS],)] = facility_totals.agg(total("n_facts")).collect()
    log.info("warehouse rows: %s", row_counts)
    return compute_category_totals(
        facility_totals, tables["facility"], tables["fuel_type"]
    )


@job
def warehouse_row_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count the rows of every warehouse table in ``target``, or the rows that a load would write there."""
    row_counts = count_table_rows(
        inspect_warehouse(Inputs(spark, source), Store(spark, target))
    )
    return create_literal_df(
        spark, list(row_counts.items()), "table_name string, n_rows long"
    )

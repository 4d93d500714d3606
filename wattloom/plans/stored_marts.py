"""Read-only access to the marts of a target folder and to the input data for reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattloom.domain import TimeWindow
from wattloom.functions import fuels, times
from wattloom.plans import models
from wattloom.plans.catalogue import build_facility_attributes
from wattloom.plans.readings import first_readings, prepare_market_readings
from wattloom.plans.warehouse import MARKET, get_load_metadata
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import MissingTableError, StaleTableError, Store, Table

FACT_MART = "fct_facility_interval"
MARTS = ("dim_facility", FACT_MART, *models.AGGREGATES)

# The incremental refresh uses natural keys and stores its marts separately from those of a full build.
CURRENT_FACILITIES = "dim_facility_by_code"
DAILY_FACTS = "fct_facility_interval_by_day"
DAILY_MIX = "agg_fuel_mix_by_day"


def _filter_to_period(facts: Table, period: TimeWindow | None) -> DataFrame:
    """Read the facts within ``period``, scanning only the matching date partitions."""
    if period is None:
        return facts.read()
    first, last = (
        str(ts.astimezone(UTC).date())
        for ts in (period.start, period.end - timedelta(microseconds=1))
    )
    return facts.read(day for day in facts.periods() if first <= day <= last).filter(
        times.within("interval_ts", period)
    )


def open_marts(store: Store, period: TimeWindow | None = None) -> dict[str, DataFrame]:
    """Return the marts by name, from the full build or the incremental refresh, whichever ran last.

    ``period`` filters the fact mart only. Raises ``StaleTableError`` if a full-build mart's ``load_id``
    differs from the warehouse's.
    """
    fact_marts = [name for name in (FACT_MART, DAILY_FACTS) if store[name].exists()]
    if not fact_marts:
        raise MissingTableError(
            f"{store.path} has no {FACT_MART}; run marts_build first"
        )
    if (
        max(fact_marts, key=lambda name: store[name].progress().get("built_at", 0))
        == DAILY_FACTS
    ):
        facilities = store[CURRENT_FACILITIES].read()
        return {
            "dim_facility": facilities,
            FACT_MART: _filter_to_period(store[DAILY_FACTS], period),
            **{
                name: model(store[DAILY_FACTS].read(), facilities)
                for name, model in models.AGGREGATES.items()
            },
            "agg_fuel_mix_daily": store[DAILY_MIX]
            .read()
            .drop("n_added", "added_from_line_no"),
        }
    names = [name for name in MARTS if store[name].exists()]
    load_id = get_load_metadata(store)["load_id"]
    if stale := [
        name for name in names if store[name].progress().get("load_id") != load_id
    ]:
        raise StaleTableError(
            f"{store.path} was loaded after it built {', '.join(stale)}; run marts_build again"
        )
    return {
        name: _filter_to_period(store[name], period if name == FACT_MART else None)
        for name in names
    }


class ReportData(NamedTuple):
    """Input data for reports. Everything except ``readings`` is loaded lazily."""

    readings: DataFrame
    """All wide-format readings, each with a unique ``line_no``."""
    open_facts: Callable[[], DataFrame]
    open_rows: Callable[[], DataFrame]
    facilities: Callable[[], DataFrame]
    market: Callable[[], DataFrame]

    @property
    def facts(self) -> DataFrame:
        """The readings, deduplicated by facility and interval."""
        return self.open_facts()

    @property
    def rows(self) -> DataFrame:
        """The facts for the market regions, as returned by ``prepare_market_readings``."""
        return self.open_rows()


def _load_from_archive(inputs: Inputs, period: TimeWindow | None) -> ReportData:
    def load_facilities() -> DataFrame:
        return models.get_market_facilities(
            build_facility_attributes(inputs.catalogue())
        )

    readings = (
        inputs.readings().filter(times.within("interval_ts", period))
        if period
        else inputs.readings()
    )
    load_facts = cache(lambda: first_readings(readings))
    load_rows = cache(lambda: prepare_market_readings(readings))
    return ReportData(readings, load_facts, load_rows, load_facilities, inputs.market)


def _load_from_marts(
    inputs: Inputs, store: Store, period: TimeWindow | None
) -> ReportData:
    def load_facilities() -> DataFrame:
        return (
            marts["dim_facility"]
            if "dim_facility" in marts
            else store["dim_facility"].read()
        )

    def load_market() -> DataFrame:
        return store[MARKET].read() if store[MARKET].exists() else inputs.market()

    marts = open_marts(store, period)
    facts = marts[FACT_MART].withColumnRenamed("obs_id", "line_no")
    market_readings = facts.withColumn("fuel_group", fuels.fuel_group("fueltech_id"))
    return ReportData(
        facts, lambda: facts, lambda: market_readings, load_facilities, load_market
    )


def open_report_data(
    spark: SparkSession, source: str, period: TimeWindow | None = None
) -> ReportData:
    """Load report data for ``period`` (default: all history) from the archive in ``source``, or else its marts.

    The marts are already deduplicated, so reports that read them avoid shuffling the facts.
    """
    inputs = Inputs(spark, source)
    if inputs.has("facility_readings"):
        return _load_from_archive(inputs, period)
    return _load_from_marts(inputs, Store(spark, source), period)

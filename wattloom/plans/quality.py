"""Data quality: the pre-load gate, row quarantine and constraint checks on raw sources."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    isnull,
    sort_array,
    split,
    when,
)

from wattloom import schemas
from wattloom.defaults import ARCHIVE_WINDOW
from wattloom.domain import MARKET_REGIONS, TimeWindow
from wattloom.functions import geo, times
from wattloom.functions.columns import all_of, alias_columns
from wattloom.jobs import job
from wattloom.operators import constraints
from wattloom.operators.lookup import broadcast_if_small
from wattloom.plans.readings import geocode
from wattloom.session import run_concurrently, create_literal_df
from wattloom.sources.inputs import Inputs, conform_to_schema
from wattloom.sources.store import Store

log = logging.getLogger(__name__)

# Quality gate checks in report order, each with a description of the violations it counts.
GATE_CHECKS = {
    "row_count_positive": "empty tables",
    "schema_columns_present": "missing columns",
    "no_null_keys": "rows without an interval or a facility",
    "unique_grain": "extra rows for an interval and facility",
    "regions_in_domain": "regions outside the market",
    "timestamps_in_window": "rows outside the window",
    "emissions_non_negative": "rows with negative emissions",
    "negative_power_is_storage": "rows with negative power, which is normal while charging or pumping",
    "coords_within_australia": "rows without a place in Australia",
}
WARNING_CHECKS = {"negative_power_is_storage"}
# The report counts all unexpected regions but lists at most this many.
MAX_REPORTED_REGIONS = 50
_REPORT_SCHEMA = "check_name string, severity string, violations long, passed boolean, gate_ok boolean, detail string"

SOURCE_CHECKS = (
    constraints.unique("facility_catalogue.code"),
    constraints.unique("power_stations.station_name"),
    constraints.not_null("unit_observations.facility_code"),
    constraints.not_null("facility_readings.interval_ts"),
    constraints.accepted_values(
        "facility_readings.network_region", list(MARKET_REGIONS)
    ),
    constraints.accepted_values("unit_observations.metric", ["power", "emissions"]),
    constraints.accepted_range("annual_reports.fy_start", 2015, 2024),
    constraints.relationships(
        "unit_observations.facility_code", "catalogue_codes.code"
    ),
    constraints.relationships(
        "facility_readings.facility_code", "catalogue_codes.code"
    ),
    constraints.relationships(
        "annual_reports.station_name", "power_stations.station_name"
    ),
)


class DataQualityError(RuntimeError):
    """Raised when required data quality checks fail."""

    def __init__(
        self, suite_name: str, failed_checks: Sequence[str], details: Sequence[str] = ()
    ):
        super().__init__(
            "; ".join([f"{suite_name} failed: {', '.join(failed_checks)}", *details])
        )
        self.failed = list(failed_checks)


@dataclass(frozen=True)
class GateReport:
    """Violation counts for each quality gate check that was run."""

    violations: dict[str, int]
    missing_columns: list[str]
    unexpected_regions: list[str]

    @property
    def failed(self) -> list[str]:
        return [
            name
            for name, count in self.violations.items()
            if count and name not in WARNING_CHECKS
        ]

    def require_pass(self) -> None:
        if self.failed:
            raise DataQualityError(
                "the quality gate", self.failed, list(map(self.detail, self.failed))
            )

    def detail(self, name: str) -> str:
        violating_values = {
            "schema_columns_present": self.missing_columns,
            "regions_in_domain": self.unexpected_regions,
        }
        return " ".join(
            [
                str(self.violations[name]),
                GATE_CHECKS[name],
                *violating_values.get(name, []),
            ]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = []
        for name, count in self.violations.items():
            severity = "warn" if name in WARNING_CHECKS else "error"
            rows.append(
                (
                    name,
                    severity,
                    count,
                    name not in self.failed,
                    not self.failed,
                    self.detail(name),
                )
            )
        return create_literal_df(spark, rows, _REPORT_SCHEMA)


def _row_violation_conditions(window: TimeWindow) -> dict[str, Column]:
    """Map each row-level check to a condition that is true for violating rows."""
    return {
        "no_null_keys": isnull("interval_ts") | isnull("facility_code"),
        "regions_in_domain": ~geo.is_market_region(),
        "timestamps_in_window": isnull("interval_ts")
        | ~times.within("interval_ts", window),
        "emissions_non_negative": col("emissions_tco2e") < 0,
        "negative_power_is_storage": col("power_mw") < 0,
        "coords_within_australia": ~geo.in_australia(),
    }


def run_quality_gate(wide: DataFrame, window: TimeWindow) -> GateReport:
    """Validate a wide table, parsing string timestamps if needed.

    Missing columns are reported, then treated as null. Only the two key columns are shuffled; all
    other counts are aggregated map-side.
    """
    missing_columns = [name for name in schemas.WIDE.names if name not in wide.columns]
    if ("interval_ts", "string") in wide.dtypes:
        wide = wide.withColumn("interval_ts", times.parse_instant("interval_ts"))
    wide, conditions = conform_to_schema(wide, schemas.WIDE), _row_violation_conditions(
        window
    )
    unexpected_regions = wide.filter(conditions.pop("regions_in_domain")).select(
        "network_region"
    )
    distinct_counts = {
        name: df.distinct().agg(F.count("*")).scalar()
        for name, df in (
            ("n_keys", wide.select(schemas.WIDE_KEY)),
            ("regions_in_domain", unexpected_regions),
        )
    }
    count_exprs = alias_columns(
        n_rows=F.count("*"),
        **{name: count_if(condition) for name, condition in conditions.items()},
    )
    reported_regions = (
        unexpected_regions.distinct()
        .orderBy("network_region")
        .limit(MAX_REPORTED_REGIONS)
    )
    region_list = reported_regions.agg(
        sort_array(collect_list("network_region"))
    ).scalar()
    [row] = (
        wide.agg(*count_exprs)
        .withColumns({**distinct_counts, "regions": region_list})
        .collect()
    )
    counts = row.asDict() | {
        "row_count_positive": int(row.n_rows == 0),
        "schema_columns_present": len(missing_columns),
        "unique_grain": row.n_rows - row.n_keys,
    }
    checks = (
        list(GATE_CHECKS)
        if row.n_rows
        else ["row_count_positive", "schema_columns_present"]
    )
    report = GateReport(
        {name: counts[name] for name in checks}, missing_columns, row.regions
    )
    for name in report.failed:
        log.warning("gate check %s failed: %s", name, report.detail(name))
    return report


def split_valid_and_rejected(
    readings: DataFrame, window: TimeWindow
) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid rows, which pass the quality gate after geocoding, and rejected rows.

    Rejected rows list their failed checks in ``reasons``. Only duplicate keys are joined back, so
    the wide rows are not shuffled unless there are too many such keys to broadcast.
    """
    duplicate_keys = (
        readings.groupBy(
            *[col(name).alias(f"repeated_{name}") for name in schemas.WIDE_KEY]
        )
        .agg(*alias_columns(first_line_no=F.min("line_no"), n_copies=F.count("*")))
        .filter("n_copies > 1")
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"repeated_{name}")) for name in schemas.WIDE_KEY
    )
    conditions = _row_violation_conditions(window) | {
        "unique_grain": col("line_no") > col("first_line_no")
    }
    conditions["coords_within_australia"] &= isnull(geo.region_state())
    failed_checks = [
        when(conditions[name], name)
        for name in GATE_CHECKS
        if name in conditions.keys() - WARNING_CHECKS
    ]
    # Unlike array_compact, concat_ws skips nulls without falling back from codegen.
    flagged = readings.join(
        broadcast_if_small(duplicate_keys), join_condition, "left"
    ).withColumn("broken", concat_ws(",", *failed_checks))
    valid = flagged.filter("broken = ''").select(readings.columns)
    return valid, flagged.filter("broken <> ''").select(
        *readings.columns, split("broken", ",").alias("reasons")
    )


def get_source_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the raw source tables that constraint checks can reference, keyed by name."""
    catalogue = inputs.catalogue()
    return {
        "facility_catalogue": catalogue,
        "catalogue_codes": catalogue.selectExpr(
            "explode(array(code, facility_code)) AS code"
        ),
        "unit_observations": inputs.observations(),
        "facility_readings": inputs.readings(),
        "power_stations": inputs.stations(),
        "annual_reports": inputs.annual_reports(),
    }


@job
def quality_gate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = ARCHIVE_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Run the nine pre-load checks on the wide table and write the report; if ``strict``, then raise on failure."""
    report = run_quality_gate(Inputs(spark, source).readings_as_stored(), window)
    stored_report = Store(spark, target)["gate_report"].replace(report.table(spark))
    if strict:
        report.require_pass()
    return stored_report


@job
def readings_quarantine(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    window: TimeWindow = ARCHIVE_WINDOW,
) -> DataFrame:
    """Quarantine readings that would fail the quality gate, with reasons, and stage the valid ones for loading."""
    store = Store(spark, target)
    valid, rejected = split_valid_and_rejected(Inputs(spark, source).readings(), window)
    _, quarantined = run_concurrently(
        spark,
        lambda: store["clean_readings"].replace(geocode(valid)),
        lambda: store["quarantined_readings"].replace(rejected),
    )
    reason_counts = (
        quarantined.selectExpr("explode(reasons) AS reason").groupBy("reason").count()
    )
    log.info("quarantined rows per reason: %s", dict(sorted(reason_counts.collect())))
    return quarantined.select(
        "line_no", "interval_ts", "facility_code", "network_region", "reasons"
    )


@job
def constraint_offenders(
    spark: SparkSession,
    source: str,
    checks: Sequence[constraints.Check] = SOURCE_CHECKS,
) -> DataFrame:
    """Validate the raw sources against declared constraints and return the violating values."""
    return constraints.find_violating_values(
        get_source_tables(Inputs(spark, source)), checks
    )

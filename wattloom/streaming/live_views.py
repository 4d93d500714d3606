"""Live dashboard panels, materialized from the subscriber's state after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    max_by,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from wattloom.domain import MARKET_REGIONS, MEASURES, NETWORK
from wattloom.functions import fuels, geo, times
from wattloom.functions.columns import matches_selection, alias_columns
from wattloom.functions.numbers import (
    energy_mwh,
    null_to_zero,
    positive_part,
    ratio_or_zero,
    total,
    sum_if,
)
from wattloom.jobs import job
from wattloom.operators.ordering import get_top_rows
from wattloom.operators.reshape import unpivot_non_null, union_all
from wattloom.plans.catalogue import build_facility_attributes
from wattloom.plans.market import TRAILING_SPAN
from wattloom.session import pin, create_literal_df
from wattloom.sources.inputs import Inputs
from wattloom.sources.store import Store, count_table_rows
from wattloom.streaming.runner import AVAILABLE_NOW, Pace
from wattloom.streaming.subscriber import (
    COUNTERS_STATE,
    HISTORY_STATE,
    LATEST_STATE,
    StateTableSpec,
    subscribe,
)

LEADERBOARD_SIZE = 8
# Fuel groups in the order in which the live chart stacks them.
STACKING_ORDER = (
    "Coal",
    "Gas",
    "Hydro",
    "Wind",
    "Solar",
    "Bioenergy",
    "Storage",
    "Distillate",
    "Other",
)


def place(latest_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Return the latest records that have coordinates, using the catalogue's coordinates as a fallback."""
    coordinates_df = facilities_df.selectExpr(
        "facility_code", "lat AS listed_lat", "lon AS listed_lon"
    )
    return (
        latest_df.withColumn("from_catalogue", ~geo.has_coordinates())
        .join(coordinates_df, "facility_code", "left")
        .select(
            "facility_code",
            "event_time",
            "facility_name",
            "network_region",
            "fueltech_id",
            "capacity_registered_mw",
            *[
                expr(f"IF(from_catalogue, listed_{axis}, {axis}) AS {axis}")
                for axis in ("lat", "lon")
            ],
            "from_catalogue",
            *MEASURES,
            (F.abs(null_to_zero("power_mw")) + 1).alias("marker_size"),
        )
        .filter(geo.has_coordinates())
    )


def get_stream_time(latest_df: DataFrame) -> Column:
    """Return the event time of the last message to arrive, as a literal."""
    [(event_time_micros,)] = latest_df.agg(
        unix_micros(max_by("event_time", "arrival_no"))
    ).collect()
    return timestamp_micros(lit(event_time_micros).cast("long"))


def _filter_network_rows(market_df: DataFrame, as_of: Column) -> DataFrame:
    return market_df.filter(
        (col("network_region") == NETWORK) & (col("interval_ts") <= as_of)
    )


def compute_live_totals(
    snapshot_df: DataFrame, market_df: DataFrame, as_of: Column
) -> DataFrame:
    """Return one row of generation, emissions and clean share, with the network's price and demand at ``as_of``."""
    generation = positive_part("power_mw")
    clean_generation = sum_if(
        col("fueltech_id").isin(*fuels.CLEAN_TECHNOLOGIES), generation
    )
    spot_df = _filter_network_rows(market_df, as_of).agg(
        expr("max_by(struct(price, demand), struct(interval_ts, line_no))")
    )
    totals_df = snapshot_df.agg(
        *alias_columns(
            n_facilities=count("*"),
            generation_mw=total(generation),
            emissions_tco2e=total("emissions_tco2e"),
            clean_share_pct=100 * ratio_or_zero(clean_generation, total(generation)),
            event_time=as_of,
        )
    )
    return totals_df.withColumn("spot", spot_df.scalar()).select(
        *totals_df.columns, "spot.*"
    )


def get_recent_market(market_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the network's market rows for the six hours up to ``as_of``."""
    recent_df = _filter_network_rows(market_df, as_of).filter(
        col("interval_ts") >= times.shift_timestamp(as_of, -TRAILING_SPAN)
    )
    return recent_df.select("line_no", "interval_ts", "price", "demand")


def compute_breakdown(snapshot_df: DataFrame) -> DataFrame:
    """Sum each measure's positive values per technology and per region, excluding technologies with a zero total."""
    return (
        unpivot_non_null(
            snapshot_df,
            MEASURES,
            ["fueltech_id", "network_region"],
            "dimension",
            "member",
        )
        .groupBy("dimension", "member")
        .agg(*[total(positive_part(measure)).alias(measure) for measure in MEASURES])
        .unpivot(["dimension", "member"], list(MEASURES), "metric", "total")
        .filter("total > 0 OR dimension = 'network_region'")
        .select("metric", "dimension", "member", "total")
    )


def get_top_facilities(
    snapshot_df: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``limit`` facilities for each measure."""
    columns = (
        "position",
        "facility_code",
        "facility_name",
        "network_region",
        "fueltech_id",
    )
    return union_all(
        get_top_rows(
            snapshot_df, [desc_nulls_last(measure), "facility_code"], limit
        ).selectExpr(f"'{measure}' AS metric", *columns, f"{measure} AS value")
        for measure in MEASURES
    )


def compute_fuel_mix_trend(history_df: DataFrame) -> DataFrame:
    """Sum generation per interval, with one column per fuel group."""
    generation_df = history_df.withColumns(
        {"group": fuels.fuel_group("fueltech_id"), "mw": positive_part("power_mw")}
    )
    return generation_df.groupBy("interval_ts").agg(
        *[
            sum_if(col("group") == group, "mw").alias(f"{group.lower()}_mw")
            for group in STACKING_ORDER
        ]
    )


def compute_intensity_trend(history_df: DataFrame) -> DataFrame:
    """Compute carbon intensity for each interval with positive generation."""
    return (
        history_df.groupBy("interval_ts")
        .agg(
            *alias_columns(
                power_mw=total(positive_part("power_mw")),
                emissions_tco2e=total("emissions_tco2e"),
            )
        )
        .withColumn("energy_mwh", energy_mwh("power_mw"))
        .filter("energy_mwh > 0")
        .withColumn("intensity", try_divide("emissions_tco2e", "energy_mwh"))
    )


@dataclass(frozen=True)
class Viewer:
    """The subscriber's state filtered by region and technology. An empty filter matches all rows."""

    inputs: Inputs
    store: Store
    regions: Sequence[str] = ()
    technologies: Sequence[str] = ()

    def _chosen(self, df: DataFrame) -> DataFrame:
        return df.filter(
            matches_selection("network_region", self.regions)
            & matches_selection("fueltech_id", self.technologies)
        )

    @cached_property
    def _catalogued_places(self) -> DataFrame:
        """Facility coordinates from the catalogue, computed once per stream rather than per panel and batch."""
        return pin(
            build_facility_attributes(self.inputs.catalogue()).select(
                "facility_code", "lat", "lon"
            )
        )

    def snapshot(self) -> DataFrame:
        """Return the map snapshot, filling missing coordinates from the facility table if it exists, else the catalogue."""
        facility_table = self.store["facility"]
        facilities_df = (
            facility_table.read()
            if facility_table.exists()
            else self._catalogued_places
        )
        return place(self._chosen(self.store[LATEST_STATE.table].read()), facilities_df)

    def history(self) -> DataFrame:
        return self._chosen(self.store[HISTORY_STATE.table].read())

    def now(self) -> Column:
        return get_stream_time(self.store[LATEST_STATE.table].read())


# Maps each panel's table name to its source state table and the function that builds it.
PANELS: Mapping[str, tuple[StateTableSpec, Callable[[Viewer], DataFrame]]] = {
    "live_map": (LATEST_STATE, Viewer.snapshot),
    "live_totals": (
        LATEST_STATE,
        lambda viewer: compute_live_totals(
            viewer.snapshot(), viewer.inputs.market(), viewer.now()
        ),
    ),
    "live_breakdown": (
        LATEST_STATE,
        lambda viewer: compute_breakdown(viewer.snapshot()),
    ),
    "live_leaderboard": (
        LATEST_STATE,
        lambda viewer: get_top_facilities(viewer.snapshot()),
    ),
    "live_market_trend": (
        LATEST_STATE,
        lambda viewer: get_recent_market(viewer.inputs.market(), viewer.now()),
    ),
    "live_fuel_mix_trend": (
        HISTORY_STATE,
        lambda viewer: compute_fuel_mix_trend(viewer.history()),
    ),
    "live_intensity_trend": (
        HISTORY_STATE,
        lambda viewer: compute_intensity_trend(viewer.history()),
    ),
}


def maintain_panels(
    viewer: Viewer,
    panels: Sequence[str],
    pace: Pace,
    also: Sequence[StateTableSpec] = (),
) -> None:
    """Consume the live stream, updating the panel tables and only the state they need, plus any in ``also``."""
    state_specs = list(dict.fromkeys([*(PANELS[name][0] for name in panels), *also]))
    views = {name: partial(PANELS[name][1], viewer) for name in panels}
    subscribe(
        viewer.inputs.delivery_stream(pace.files_per_batch),
        viewer.store,
        state_specs,
        views,
        pace,
    )


def _run_panel(
    name: str,
    spark: SparkSession,
    source: str,
    target: str | None,
    pace: Pace,
    *filters,
) -> DataFrame:
    viewer = Viewer(Inputs(spark, source), Store(spark, target), *filters)
    maintain_panels(viewer, [name], pace)
    return viewer.store[name].read()


@job
def live_map_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the map of each facility's latest live record, falling back to catalogue coordinates."""
    return _run_panel("live_map", spark, source, target, pace, regions, technologies)


@job
def live_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live generation, emissions and clean share, with price and demand at the stream's current time."""
    return _run_panel("live_totals", spark, source, target, pace, regions, technologies)


@job
def live_breakdown(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = tuple(MARKET_REGIONS),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain current power and emissions by technology and by region."""
    return _run_panel(
        "live_breakdown", spark, source, target, pace, regions, technologies
    )


@job
def live_leaderboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top eight facilities by current power and the top eight by emissions."""
    return _run_panel(
        "live_leaderboard", spark, source, target, pace, regions, technologies
    )


@job
def live_fuel_mix_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain generation by fuel group for each of the latest 288 live intervals."""
    return _run_panel(
        "live_fuel_mix_trend", spark, source, target, pace, regions, technologies
    )


@job
def live_intensity_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the grid's carbon intensity for each of the latest 288 live intervals."""
    return _run_panel(
        "live_intensity_trend", spark, source, target, pace, regions, technologies
    )


@job
def live_market_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the network's price and demand over the six hours up to the stream's current time."""
    return _run_panel("live_market_trend", spark, source, target, pace)


@job
def live_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    regions: Sequence[str] = (),
    technologies: Sequence[str] = (),
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain all live panels and the health counters in one pass over the stream; return row counts per panel."""
    viewer = Viewer(Inputs(spark, source), Store(spark, target), regions, technologies)
    maintain_panels(viewer, list(PANELS), pace, also=[COUNTERS_STATE])
    counts = count_table_rows({name: viewer.store[name].read() for name in PANELS})
    return create_literal_df(spark, list(counts.items()), "panel string, n_rows long")

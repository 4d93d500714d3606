"""Exact geospatial radius searches without a cross join.

Points are indexed in a grid, and each probe (query point) searches only the surrounding cells. Points
are deduplicated first, and cells that are still dense are subdivided recursively. A dense tile's
bounding box determines whether it is outside, inside or partly inside the radius, so point-by-point
comparisons are limited to leaf tiles. The area must not contain a pole or cross the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    radians,
    sequence,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from wattloom.functions.columns import alias_columns
from wattloom.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_from_deltas_km,
    distance_km,
)
from wattloom.functions.numbers import null_to_zero
from wattloom.operators.components import connected_components, with_component
from wattloom.operators.lookup import broadcast_if_small
from wattloom.operators.reshape import spread, union_all
from wattloom.session import pin

MAX_POINTS_PER_TILE = 64

_TILE_SPLIT_FACTOR = 4
_CELLS_PER_ROW = 2**31
# Pad distance bounds by a micrometre so borderline cases are decided by point distances, not rounding error.
_MARGIN_KM = 1e-9


def _km_to_degrees(km: float) -> float:
    return math.degrees(km / EARTH_RADIUS_KM)


def _max_lon_delta(radius_km: float, max_abs_lat: float) -> float:
    """Return the maximum longitude difference, in degrees, between two points at most ``radius_km`` apart."""
    half_chord = math.sin(radius_km / EARTH_RADIUS_KM / 2)
    return math.degrees(2 * math.asin(half_chord / math.cos(math.radians(max_abs_lat))))


def _cell(height: float, width: float) -> Column:
    return floor(col("lat") / height) * _CELLS_PER_ROW + floor(col("lon") / width)


def _explode_neighbour_tiles(
    cell: Column, offsets: Iterable[tuple[int, int]]
) -> Column:
    """Explode to one tile ID per (row, column) grid offset from ``cell``."""
    return explode(
        array(
            *[(cell + (dy * _CELLS_PER_ROW + dx)).cast("string") for dy, dx in offsets]
        )
    )


def _iter_tile_levels(
    points: DataFrame, max_points: int
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the leaf-tile points and dense-tile summaries for each level, from coarse to fine.

    ``points`` must be distinct and have the columns ``tile``, ``lat``, ``lon`` and ``weight``.
    """
    while True:
        points = pin(points)
        tile_aggs = alias_columns(
            n_points=count("*"),
            tile_weight=F.sum("weight"),
            south=F.min("lat"),
            north=F.max("lat"),
            west=F.min("lon"),
            east=F.max("lon"),
            sample=min_by(struct("lat", "lon"), xxhash64("lat", "lon")),
        )
        dense_tiles = (
            points.groupBy("tile").agg(*tile_aggs).filter(col("n_points") > max_points)
        )
        if dense_tiles.isEmpty():
            yield broadcast_if_small(points), None
            return
        dense_tiles = broadcast_if_small(dense_tiles)
        yield broadcast_if_small(
            points.join(dense_tiles, "tile", "left_anti")
        ), dense_tiles
        subtile = _subtile_index(
            "lat", "south", "north"
        ) * _TILE_SPLIT_FACTOR + _subtile_index("lon", "west", "east")
        points = (
            points.join(dense_tiles, "tile")
            .withColumn("tile", concat_ws("/", "tile", subtile))
            .select(points.columns)
        )


def _subtile_index(coord_col: str, min_col: str, max_col: str) -> Column:
    fraction = null_to_zero(
        try_divide(col(coord_col) - col(min_col), col(max_col) - col(min_col))
    )
    return least(floor(fraction * _TILE_SPLIT_FACTOR), lit(_TILE_SPLIT_FACTOR - 1))


def _expand_to_subtiles(candidates: DataFrame, columns: list[str]) -> DataFrame:
    """Expand each (probe, dense tile) pair into one row per subtile."""
    candidates = spread(candidates, "probe_lat", "probe_lon")
    subtiles = candidates.withColumn(
        "part", explode(sequence(lit(0), lit(_TILE_SPLIT_FACTOR**2 - 1)))
    )
    return subtiles.withColumn("tile", concat_ws("/", "tile", "part")).select(columns)


def _join_dense_tiles(
    frontier: DataFrame, dense_tiles: DataFrame, radius_km: float
) -> DataFrame:
    """Join probes to dense tiles that may overlap the radius, adding bounds on the distance to each tile's points."""
    lat, lon = col("probe_lat"), col("probe_lon")
    south, north, west, east = map(col, ("south", "north", "west", "east"))
    zero = lit(0.0)
    max_cos_product = cos(radians(lat)) * cos(radians(greatest(south, -north, zero)))
    min_cos_product = cos(radians(lat)) * cos(radians(greatest(-south, north)))
    min_km = haversine_from_deltas_km(
        greatest(south - lat, lat - north, zero),
        greatest(west - lon, lon - east, zero),
        min_cos_product,
    )
    max_km = haversine_from_deltas_km(
        greatest(lat - south, north - lat),
        greatest(lon - west, east - lon),
        max_cos_product,
    )
    bounds = {
        "at_least_km": min_km - _MARGIN_KM,
        "at_most_km": max_km + _MARGIN_KM,
        "sample_km": distance_km(lat, lon, "sample.lat", "sample.lon"),
    }
    return (
        frontier.join(dense_tiles, "tile")
        .withColumns(bounds)
        .filter(col("at_least_km") <= radius_km)
    )


def _join_leaf_points(
    frontier: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Join probes to the leaf-tile points within the radius."""
    pairs = frontier.join(points, "tile").withColumn(
        "km", distance_km("probe_lat", "probe_lon", "lat", "lon")
    )
    return pairs.filter(col("km") <= radius_km)


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    label_col: str,
    radius_km: float,
    max_abs_lat: float,
    max_points_per_tile: int = MAX_POINTS_PER_TILE,
) -> DataFrame:
    """Add each probe's target count within the radius (``n_candidates``) and its nearest match.

    The match is returned in ``label_col`` and ``distance_km``; ties are broken by the smallest label.
    Both DataFrames must have non-null ``lat`` and ``lon``.
    """
    cell = _cell(
        _km_to_degrees(radius_km) * 1.001,
        _max_lon_delta(radius_km, max_abs_lat) * 1.001,
    )
    points = targets.groupBy("lat", "lon").agg(
        count("*").alias("weight"), F.min(label_col).alias("label")
    )
    offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    probe_keys = ["probe_lat", "probe_lon"]
    frontier = (
        probes.select("lat", "lon")
        .distinct()
        .select(
            *alias_columns(
                probe_lat="lat",
                probe_lon="lon",
                tile=_explode_neighbour_tiles(cell, offsets),
                counted=lit(False),
            )
        )
    )

    matches = []
    for leaf_points, dense_tiles in _iter_tile_levels(
        points.withColumn("tile", cell.cast("string")), max_points_per_tile
    ):
        weight = when(~col("counted"), col("weight"))
        matches.append(
            _join_leaf_points(frontier, leaf_points, radius_km).select(
                *probe_keys, *alias_columns(n=weight, hit=struct("km", "label"))
            )
        )
        if dense_tiles is not None:
            candidates = pin(_join_dense_tiles(frontier, dense_tiles, radius_km))
            is_contained = col("at_most_km") <= radius_km
            contained_tiles = candidates.filter(is_contained & ~col("counted"))
            matches.append(
                contained_tiles.select(
                    *probe_keys, *alias_columns(n="tile_weight", hit=lit(None))
                )
            )
            # Prune tiles that are already counted unless they could contain the nearest point.
            best_km = F.min("sample_km").over(Window.partitionBy(*probe_keys))
            candidates = candidates.withColumns(
                {"counted": col("counted") | is_contained, "best_km": best_km}
            )
            frontier = _expand_to_subtiles(
                candidates.filter("NOT counted OR at_least_km <= best_km"),
                frontier.columns,
            )

    match_summary = (
        union_all(matches)
        .groupBy(*probe_keys)
        .agg(F.sum("n").alias("_n"), F.min("hit").alias("_hit"))
    )
    joined = probes.join(
        broadcast_if_small(match_summary.toDF("lat", "lon", "_n", "_hit")),
        ["lat", "lon"],
        "left",
    )
    return joined.select(
        *probes.columns,
        *alias_columns(
            n_candidates=null_to_zero("_n"),
            **{label_col: "_hit.label"},
            distance_km="_hit.km",
        ),
    )


def cluster_by_distance(
    df: DataFrame,
    output_col: str,
    radius_km: float,
    max_abs_lat: float,
    max_points_per_tile: int = MAX_POINTS_PER_TILE,
) -> DataFrame:
    """Add a cluster ID as ``output_col``, using single-linkage clustering with a threshold of ``radius_km``.

    Cells are sized so that all points in a cell are within the radius of each other. Connected components
    can therefore be computed over cells, and one matching pair of points is enough to connect two cells.
    """
    cell_size = _km_to_degrees(radius_km) / math.sqrt(2) * 0.999
    max_dy = math.ceil(_km_to_degrees(radius_km) / cell_size)
    max_dx = math.ceil(_max_lon_delta(radius_km, max_abs_lat) / cell_size)
    forward_offsets = [
        (dy, dx)
        for dy in range(max_dy + 1)
        for dx in range(-max_dx, max_dx + 1)
        if (dy, dx) > (0, 0)
    ]
    df = pin(df.withColumn("_cell", _cell(cell_size, cell_size)))
    points = df.groupBy("_cell", "lat", "lon").agg(count("*").alias("weight"))
    frontier = points.select(
        *alias_columns(
            probe_cell="_cell",
            probe_lat="lat",
            probe_lon="lon",
            tile=_explode_neighbour_tiles(col("_cell"), forward_offsets),
        )
    )

    edges = []
    for leaf_points, dense_tiles in _iter_tile_levels(
        points.withColumn("tile", col("_cell").cast("string")), max_points_per_tile
    ):
        edges.append(
            _join_leaf_points(frontier, leaf_points, radius_km).select(
                "probe_cell", "tile"
            )
        )
        if dense_tiles is not None:
            candidates = pin(_join_dense_tiles(frontier, dense_tiles, radius_km))
            edges.append(
                candidates.filter(col("sample_km") <= radius_km).select(
                    "probe_cell", "tile"
                )
            )
            frontier = _expand_to_subtiles(
                candidates.filter(col("sample_km") > radius_km), frontier.columns
            )

    other_cell = substring_index("tile", "/", 1).cast("long").alias("other_cell")
    cell_edges = union_all(edges).select("probe_cell", other_cell).distinct()
    components = connected_components(cell_edges, "probe_cell", "other_cell")
    return with_component(df, "_cell", components, output_col).drop("_cell")

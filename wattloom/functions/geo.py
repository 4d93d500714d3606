"""Column expressions for regions, coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    isnotnull,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from wattloom.domain import LAT_RANGE, LON_RANGE, MARKET_REGIONS
from wattloom.functions.columns import ColumnLike, as_column, map_lookup, alias_columns

EARTH_RADIUS_KM = 6371.0


def is_market_region(region: ColumnLike = "network_region") -> Column:
    return as_column(region).isin(*MARKET_REGIONS)


def region_state(region: ColumnLike = "network_region") -> Column:
    return map_lookup(
        region, {code: info.state for code, info in MARKET_REGIONS.items()}
    )


def region_centroid(region: ColumnLike = "network_region") -> tuple[Column, Column]:
    """Return the latitude and longitude of a market region's centroid, or nulls for any other region."""
    return (
        map_lookup(region, {code: info.lat for code, info in MARKET_REGIONS.items()}),
        map_lookup(region, {code: info.lon for code, info in MARKET_REGIONS.items()}),
    )


def in_australia(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
    """Check whether the coordinates are within Australia's bounding box. False for null and NaN."""
    in_bounds = as_column(lat).between(*LAT_RANGE) & as_column(lon).between(*LON_RANGE)
    return coalesce(in_bounds, lit(False))


def has_coordinates(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
    return isnotnull(lat) & isnotnull(lon)


def point(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
    """Return a ``(lon, lat)`` struct, or null if either coordinate is null."""
    return when(has_coordinates(lat, lon), struct(*alias_columns(lon=lon, lat=lat)))


def haversine_from_deltas_km(
    delta_lat: Column, delta_lon: Column, cos_lat_product: Column
) -> Column:
    """Compute the haversine distance from deltas in degrees and the product of both latitudes' cosines."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(delta) / 2) for delta in (delta_lat, delta_lon)
    )
    return (
        2
        * EARTH_RADIUS_KM
        * asin(
            sqrt(
                sin_half_dlat * sin_half_dlat
                + cos_lat_product * sin_half_dlon * sin_half_dlon
            )
        )
    )


def distance_km(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Return the great-circle distance between two points."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    return haversine_from_deltas_km(
        lat2 - lat1, lon2 - lon1, cos(radians(lat1)) * cos(radians(lat2))
    )

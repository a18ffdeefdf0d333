"""Great-circle distances and local planar approximations."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    expr,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


def is_valid_position(lat_col: str = "lat", lon_col: str = "lon") -> Column:
    """Check that coordinates are in range and not (0, 0), which GPS receivers report without a fix."""
    in_range = f"{lat_col} BETWEEN -90 AND 90 AND {lon_col} BETWEEN -180 AND 180"
    return expr(f"({in_range} AND ({lat_col} <> 0 OR {lon_col} <> 0)) IS TRUE")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamp(haversine, 0.0, 1.0)))


def metres_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute ``distance_m`` for Python floats. Return infinity if any coordinate is not finite."""
    if not math.isfinite((lat2 - lat1) + (lon2 - lon1)):
        return math.inf
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    cos_lat_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(max(haversine, 0.0), 1.0)))


def metres_per_degree_longitude(lat: Column) -> Column:
    """Return the length in metres of one degree of longitude at the given latitude."""
    return METRES_PER_DEGREE * cos(radians(lat))


def distance_to_segment_m(
    lat: Column, lon: Column, start: Column, end: Column
) -> Column:
    """Return the point-to-segment distance in metres, using an equirectangular projection centred on the point.

    ``start`` and ``end`` are structs with the fields ``lat`` and ``lon``; they may be equal.
    """
    lon_scale = metres_per_degree_longitude(lat)
    x = (start["lon"] - lon) * lon_scale
    y = (start["lat"] - lat) * METRES_PER_DEGREE
    dx = (end["lon"] - start["lon"]) * lon_scale
    dy = (end["lat"] - start["lat"]) * METRES_PER_DEGREE
    projected_fraction = coalesce(
        try_divide(-(x * dx + y * dy), dx * dx + dy * dy), lit(0.0)
    )
    clamped_fraction = least(greatest(projected_fraction, lit(0.0)), lit(1.0))
    return hypot(x + clamped_fraction * dx, y + clamped_fraction * dy)


def flip_bearing(degrees: Column) -> Column:
    """Return the opposite bearing, in [0, 360)."""
    return pmod(degrees + 180, lit(360.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)

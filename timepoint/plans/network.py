"""Lookup tables for trips, routes, stops and shapes.

Agency files contain duplicate ids, sometimes with conflicting values. Deduplication keeps the row
that sorts first for each id, so joins never fan out and never depend on file order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    reverse,
    size,
    transform,
    zip_with,
)

from timepoint import schemas
from timepoint.functions.geo import distance_m, is_valid_position
from timepoint.operators.ranking import first_per_key
from timepoint.schemas import ROUTE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY

TRIP_ATTRIBUTES = [
    "route_id",
    "trip_headsign",
    "shape_id",
    "route_short_name",
    "route_color",
]


def filter_by_city(agencies: DataFrame, city: str | None) -> DataFrame:
    """Filter agencies by city, or return all of them if ``city`` is None."""
    return agencies if city is None else agencies.filter(col("city") == city)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per trip id."""
    return _deduplicate_by_key(trips, TRIP_KEY, schemas.TRIPS)


def deduplicate_routes(routes: DataFrame) -> DataFrame:
    """Return one row per route id."""
    return _deduplicate_by_key(routes, ROUTE_KEY, schemas.ROUTES)


def deduplicate_stops(stops: DataFrame) -> DataFrame:
    """Return one row per stop id."""
    return _deduplicate_by_key(stops, STOP_KEY, schemas.STOPS)


def get_stop_locations(stops: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lon`` for the deduplicated stops that have a valid position."""
    locations = deduplicate_stops(stops).selectExpr(
        *STOP_KEY, "stop_lat AS lat", "stop_lon AS lon"
    )
    return locations.filter(is_valid_position())


def labelled_trips(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the trips on known routes, enriched with the route's short name and colour."""
    return (
        deduplicate_trips(trips)
        .join(deduplicate_routes(routes), ROUTE_KEY)
        .select(*TRIP_KEY, *TRIP_ATTRIBUTES)
    )


def select_representative_trips(trips_with_labels: DataFrame) -> DataFrame:
    """Select the trip with the lowest id to represent each route on a map."""
    return first_per_key(trips_with_labels, ROUTE_KEY, ["trip_id"])


def get_valid_shape_points(shapes: DataFrame) -> DataFrame:
    """Return the shape points with no null fields, as ``sequence``, ``lat`` and ``lon``."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in schemas.SHAPES)
    return shapes.filter(all_not_null).selectExpr(
        *SHAPE_KEY,
        "shape_pt_sequence AS sequence",
        "shape_pt_lat AS lat",
        "shape_pt_lon AS lon",
    )


def build_route_paths(shapes: DataFrame) -> DataFrame:
    """Build each shape's ``route_path``: an array of ``[lat, lon]`` points in sequence order."""
    path_expr = "transform(sort_array(collect_list(struct(sequence, lat, lon))), p -> array(p.lat, p.lon))"
    return (
        get_valid_shape_points(shapes)
        .groupBy(SHAPE_KEY)
        .agg(expr(path_expr).alias("route_path"))
    )


def swap_axes(path: Column) -> Column:
    """Convert ``[lat, lon]`` points to the ``[lon, lat]`` order that GeoJSON and WebGL layers expect."""
    return transform(path, lambda point: reverse(point))


def path_length_m(path: Column) -> Column:
    """Sum the distances, in metres, between consecutive ``[lat, lon]`` points of a path."""
    num_segments = size(path) - 1
    lengths = zip_with(
        F.slice(path, 1, num_segments),
        F.slice(path, 2, num_segments),
        lambda a, b: distance_m(a[0], a[1], b[0], b[1]),
    )
    return aggregate(lengths, lit(0.0), lambda total, length: total + length)


def trip_dimension(trips_with_labels: DataFrame, paths: DataFrame) -> DataFrame:
    """Build the trip dimension for the maps: labelled trips with their path, or null if there is none."""
    return trips_with_labels.join(paths, SHAPE_KEY, "left").select(
        *TRIP_KEY, *TRIP_ATTRIBUTES, "route_path"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count ``nulls`` and ``total_rows`` per agency for each remaining column, in a single pass."""
    columns = [name for name in df.columns if name != "agency"]
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    return (
        df.groupBy("agency")
        .agg(count("*").alias("total_rows"), *null_counts)
        .unpivot(["agency", "total_rows"], columns, "column_name", "nulls")
        .select("agency", "column_name", "nulls", "total_rows")
    )


def _deduplicate_by_key(
    df: DataFrame, key: list[str], columns: schemas.Columns
) -> DataFrame:
    non_key_columns = [name for name in columns if name not in key]
    return first_per_key(df.filter(isnotnull(key[-1])), key, non_key_columns)

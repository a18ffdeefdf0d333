"""Spatial joins and distance calculations for pings, stops and shapes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    hypot,
    inline_outer,
    isnull,
    least,
    lit,
    pandas_udf,
    sequence,
    struct,
    transform,
    when,
)

from timepoint.functions import geo
from timepoint.operators.partitioning import prepare_skew_join_lookup
from timepoint.operators.proximity import join_within_distance
from timepoint.operators.ranking import first_per_key
from timepoint.operators.sequences import with_preceding_max
from timepoint.plans import network
from timepoint.plans.pings import is_stopped
from timepoint.schemas import REPORT_KEY, SHAPE_KEY, TRIP_KEY
from timepoint.workspace import materialize

_LOCATION_KEY = ["agency", "lat", "lon"]
_CELL_KEY = ["cell_lat", "cell_lon"]
_CELL_DEGREES = 0.005
_MAX_CELLS_ACROSS = 8
_SEQUENCES_PER_BLOCK = 50


def find_walkable_pairs(stops: DataFrame, radius_m: float = 400) -> DataFrame:
    """Pair each agency's geolocated stops within ``radius_m`` of each other, with the smaller ID first."""
    stops = materialize(stops)
    target_stops = stops.selectExpr(
        "agency", "stop_id AS stop_b", "lat AS to_lat", "lon AS to_lon"
    )
    return (
        join_within_distance(stops, target_stops, ["agency"], radius_m, salted=True)
        .where("stop_id < stop_b")
        .selectExpr("agency", "stop_id AS stop_a", "stop_b", "distance_m")
    )


def with_nearest_stop(
    locations: DataFrame, stops: DataFrame, radius_m: float
) -> DataFrame:
    """Add the ``nearest_stop_id`` within ``radius_m`` and its ``distance_m``. Reads ``locations`` twice.

    Both sides are deduplicated by position first, so hot spots such as depots or default coordinates stay cheap.
    """
    targets = stops.groupBy(
        "agency", col("lat").alias("to_lat"), col("lon").alias("to_lon")
    ).agg(F.min("stop_id").alias("nearest_stop_id"))
    candidates = join_within_distance(
        locations.select(_LOCATION_KEY).distinct(), targets, ["agency"], radius_m
    )
    nearest = first_per_key(
        candidates, _LOCATION_KEY, ["distance_m", "nearest_stop_id"]
    )
    return locations.join(
        prepare_skew_join_lookup(nearest.drop("to_lat", "to_lon")),
        _LOCATION_KEY,
        "left",
    )


def check_reported_stops(
    reports: DataFrame, stops: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Compare each stopped vehicle's reported stop with the nearest geolocated stop."""
    stopped_reports = reports.where(is_stopped() & geo.is_valid_position())
    stopped_reports = materialize(
        stopped_reports.selectExpr(
            *REPORT_KEY, "lat", "lon", "stop_id AS reported_stop_id"
        )
    )
    match_status = (
        when(isnull("nearest_stop_id"), "none")
        .when(isnull("reported_stop_id"), "filled")
        .when(expr("reported_stop_id = nearest_stop_id"), "agrees")
        .otherwise("differs")
    )
    return with_nearest_stop(stopped_reports, stops, radius_m).select(
        *REPORT_KEY,
        "reported_stop_id",
        "nearest_stop_id",
        "distance_m",
        match_status.alias("verdict"),
    )


def build_shape_segments(shapes: DataFrame) -> DataFrame:
    """Split shapes into line segments from ``start`` to ``end``. A shape's first point yields a zero-length segment."""
    order = ["sequence", "lat", "lon"]
    points = network.get_valid_shape_points(shapes).withColumn("end", struct(*order))
    block = floor(col("sequence") / _SEQUENCES_PER_BLOCK)
    segments = with_preceding_max(points, SHAPE_KEY, block, order, col("end"), "start")
    return segments.select(
        *SHAPE_KEY, coalesce("start", "end").alias("start"), "end"
    ).distinct()


def find_off_route_reports(
    reports: DataFrame, trips: DataFrame, shapes: DataFrame, tolerance_m: float = 100
) -> DataFrame:
    """Return reports farther than ``tolerance_m`` from their trip's shape, with the exact ``offset_m``.

    ``trips`` must have one row per trip. A grid index filters out the many reports with a nearby segment,
    so only the remainder are compared against their full shape.
    """
    segments = materialize(build_shape_segments(shapes))
    reports_with_shape = (
        reports.where(geo.is_valid_position())
        .select(*REPORT_KEY, "trip_id", "lat", "lon")
        .join(prepare_skew_join_lookup(trips.select(*TRIP_KEY, "shape_id")), TRIP_KEY)
    )
    candidates = _drop_reports_near_segments(reports_with_shape, segments, tolerance_m)
    candidates = candidates.select(*REPORT_KEY, "trip_id", "shape_id", "lat", "lon")
    return _with_distance_to_shape(candidates, segments).where(
        col("offset_m") > tolerance_m
    )


def simplify_paths(paths: DataFrame, tolerance_m: float = 10) -> DataFrame:
    """Simplify each ``route_path`` to a ``simple_path`` within ``tolerance_m`` of the original."""

    @pandas_udf("array<int>")
    def get_retained_indices(coordinates: pd.Series) -> pd.Series:
        return coordinates.map(
            lambda flat_path: douglas_peucker(flat_path.reshape(-1, 2), tolerance_m)
        )

    return paths.withColumn(
        "places", get_retained_indices(flatten("route_path"))
    ).selectExpr(
        *SHAPE_KEY,
        "size(route_path) AS points",
        "size(places) AS kept",
        "transform(places, place -> route_path[place]) AS simple_path",
    )


def douglas_peucker(path: np.ndarray, tolerance_m: float) -> list[int]:
    """Return the indices of the ``[lat, lon]`` points retained by the Douglas-Peucker algorithm."""
    points = (
        (path - path[0])
        * geo.METRES_PER_DEGREE
        * [1, math.cos(math.radians(path[0, 0]))]
    )
    retained_indices = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        chord = points[last] - points[first]
        interior = points[first + 1 : last] - points[first]
        projections = np.clip(interior @ chord / (chord @ chord or 1.0), 0, 1)
        distances = np.hypot(*(interior - np.outer(projections, chord)).T)
        if distances.max() > tolerance_m:
            farthest = first + 1 + int(distances.argmax())
            retained_indices.add(farthest)
            stack += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)


def _distance_to_segment() -> Column:
    return geo.distance_to_segment_m(col("lat"), col("lon"), col("start"), col("end"))


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / _CELL_DEGREES)


def _segment_bounds(axis: str) -> tuple[Column, Column]:
    return least(f"start.{axis}", f"end.{axis}"), greatest(
        f"start.{axis}", f"end.{axis}"
    )


def _drop_reports_near_segments(
    reports: DataFrame, segments: DataFrame, tolerance_m: float
) -> DataFrame:
    """Drop reports whose grid cell contains a segment of their shape within ``tolerance_m``.

    This is only a prefilter, so very long segments can safely be excluded from the grid.
    """
    padding = tolerance_m / geo.METRES_PER_DEGREE
    for axis in ("lat", "lon"):
        low, high = _segment_bounds(axis)
        cells = sequence(_cell_index(low - padding), _cell_index(high + padding))
        segments = segments.where(high - low < _MAX_CELLS_ACROSS * _CELL_DEGREES)
        segments = segments.withColumn(f"cell_{axis}", explode(cells))
        reports = reports.withColumn(f"cell_{axis}", _cell_index(col(axis)))
    join_conditions = [
        col(f"report.{name}") == col(f"segment.{name}")
        for name in SHAPE_KEY + _CELL_KEY
    ]
    return reports.alias("report").join(
        segments.alias("segment"),
        [*join_conditions, _distance_to_segment() <= tolerance_m],
        "left_anti",
    )


def _with_distance_to_shape(reports: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``offset_m``, the minimum distance to any segment of the report's shape, using branch and bound.

    Segments are grouped by grid cell into patches. One point per patch gives an upper bound on the distance,
    and only patches whose bounding box is within that bound are checked segment by segment. Each shape's
    patches are joined as a single array and pruned before exploding, which limits row fan-out.
    """
    indexed_segments = segments.withColumns(
        {f"cell_{a}": _cell_index(col(f"end.{a}")) for a in ("lat", "lon")}
    )
    bbox_aggs = [
        agg_fn(bound).alias(f"{name}_{axis}")
        for axis in ("lat", "lon")
        for name, agg_fn, bound in zip(
            ("low", "high"), (F.min, F.max), _segment_bounds(axis), strict=True
        )
    ]
    patches = indexed_segments.groupBy(*SHAPE_KEY, *_CELL_KEY).agg(
        F.min("end").alias("point"), *bbox_aggs
    )
    patch_array = collect_list(
        struct(*(name for name in patches.columns if name not in SHAPE_KEY))
    )
    lat, lon = col("lat"), col("lon")

    def planar_distance_m(delta_lat: Column, delta_lon: Column) -> Column:
        return hypot(
            delta_lat * geo.METRES_PER_DEGREE,
            delta_lon * geo.metres_per_degree_longitude(lat),
        )

    def distance_to_patch_point(patch: Column) -> Column:
        return planar_distance_m(
            patch["point"]["lat"] - lat, patch["point"]["lon"] - lon
        )

    def is_within_upper_bound(patch: Column) -> Column:
        delta_lat = greatest(patch["low_lat"] - lat, lat - patch["high_lat"], lit(0))
        delta_lon = greatest(patch["low_lon"] - lon, lon - patch["high_lon"], lit(0))
        return planar_distance_m(delta_lat, delta_lon) <= col("at_most")

    return (
        reports.join(
            prepare_skew_join_lookup(
                patches.groupBy(SHAPE_KEY).agg(patch_array.alias("patches"))
            ),
            SHAPE_KEY,
        )
        .withColumn("at_most", array_min(transform("patches", distance_to_patch_point)))
        .select(
            *reports.columns, inline_outer(F.filter("patches", is_within_upper_bound))
        )
        .join(indexed_segments, SHAPE_KEY + _CELL_KEY)
        .groupBy(reports.columns)
        .agg(F.min(_distance_to_segment()).alias("offset_m"))
    )

"""Infer paths for trips without a shape from the GPS traces of vehicles on the same route.

A ping reports the vehicle's current or next stop, which splits each trace into *legs*. A leg's
pings from all vehicles are bucketed into rings by distance from the stop, and each ring's median
position becomes a path point. Medians are robust to GPS jitter, jumps and occasional detours, and
as aggregates they never require collecting a whole trace.

Pings without a stop are ordered by time instead. Their longest run provides an outline, and each
outline point is then replaced by the median position of the nearby pings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    posexplode,
    session_window,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
    zeroifnull,
)

from timepoint.functions.clock import DAY, floor_to
from timepoint.functions.geo import METRES_PER_DEGREE, distance_m, is_valid_position
from timepoint.operators.proximity import join_within_distance
from timepoint.operators.ranking import first_per_key
from timepoint.plans.network import path_length_m, get_valid_shape_points
from timepoint.plans.pings import is_stopped
from timepoint.plans.tracking import LIVE_RULES
from timepoint.schemas import SHAPE_KEY, TRIP_KEY
from timepoint.workspace import materialize

# Ping columns required for inference, in addition to vehicle and timestamp.
TRACE_COLUMNS = [
    "trip_id",
    "stop_id",
    "current_status",
    "current_stop_sequence",
    "lat",
    "lon",
]

_LINE_KEY = ["agency", "line"]
_LEG_KEY = [*_LINE_KEY, "sequence", "stop_id"]
_PATTERN_KEY = [*_LINE_KEY, "pattern"]
_RUN_KEY = [*_PATTERN_KEY, "trip_id", "vehicle_id"]
_MAX_RUN_GAP_S = 1_800


def infer_paths(
    reports: DataFrame,
    trips: DataFrame,
    shapes: DataFrame,
    ring_width_m: float = 60,
    max_detour_ratio: float = 1.4,
) -> DataFrame:
    """Return one row per trip entry whose shape is missing, with its inferred ``route_path``.

    Trips that reference the same missing shape share one path. ``status`` is ``legs`` or ``outline``,
    whichever method is supported by more pings; with no pings it is ``untraced`` and the path is empty.
    A point is dropped as noise if it makes its leg longer than ``max_detour_ratio`` times the
    straight-line distance.
    """
    trips = trips.withColumns(
        {
            "line": struct("route_id", "direction_id"),
            "pattern": struct(
                "shape_id", expr("if(shape_id IS NULL, trip_id, NULL) AS alone")
            ),
        }
    )
    trips_without_shape = materialize(
        trips.join(
            get_valid_shape_points(shapes).select(SHAPE_KEY).distinct(),
            SHAPE_KEY,
            "left_anti",
        )
    )
    patterns = materialize(trips_without_shape.select(_PATTERN_KEY).distinct())
    traces = materialize(
        reports.filter(is_valid_position())
        .withColumnRenamed("current_stop_sequence", "sequence")
        .join(trips.join(patterns, _LINE_KEY, "left_semi"), TRIP_KEY)
        .withColumns({"standing": is_stopped(), "at": array("lat", "lon")})
        .select(*_RUN_KEY, "sequence", "stop_id", "timestamp", "standing", "at")
    )
    has_stop = expr("stop_id IS NOT NULL AND sequence IS NOT NULL")
    candidate_paths = _infer_paths_from_legs(
        traces.filter(has_stop), patterns, ring_width_m, max_detour_ratio
    ).unionByName(
        _infer_paths_from_outlines(
            traces.filter(~has_stop).join(patterns, _PATTERN_KEY), ring_width_m
        )
    )
    best_paths = first_per_key(candidate_paths, _PATTERN_KEY, [desc("pings"), "status"])
    best_paths = best_paths.withColumn("route_path", _remove_gps_jumps("route_path"))
    path = coalesce("route_path", array())
    return trips_without_shape.join(best_paths, _PATTERN_KEY, "left").select(
        *TRIP_KEY,
        "route_id",
        "direction_id",
        "shape_id",
        coalesce("status", lit("untraced")).alias("status"),
        zeroifnull("pings").alias("pings"),
        size(path).alias("points"),
        when(size(path) > 0, path_length_m(path)).alias("length_m"),
        path.alias("route_path"),
    )


def _infer_paths_from_legs(
    traces: DataFrame, patterns: DataFrame, ring_width_m: float, max_detour_ratio: float
) -> DataFrame:
    endpoints = materialize(_estimate_leg_endpoints(traces))
    ring_index = when(col("standing"), 0).otherwise(
        F.round(_column_distance_m("at", "end") / ring_width_m)
    )
    points = (
        traces.join(endpoints, _LEG_KEY)
        .groupBy(*_LEG_KEY, ring_index.alias("ring"))
        .agg(_median_point(col("at")).alias("at"), count("*").alias("pings"))
    )

    leg_ping_counts = (
        traces.join(patterns, _PATTERN_KEY).groupBy(*_LEG_KEY, "pattern").count()
    )
    legs = (
        first_per_key(
            leg_ping_counts, [*_PATTERN_KEY, "sequence"], [desc("count"), "stop_id"]
        )
        .join(endpoints, _LEG_KEY)
        .withColumn(
            "start",
            lag("end").over(Window.partitionBy(_PATTERN_KEY).orderBy("sequence")),
        )
    )
    direct_m = _column_distance_m("start", "end")
    remaining_m = _column_distance_m("at", "end")
    is_on_leg = (remaining_m < direct_m) & (
        _column_distance_m("start", "at") + remaining_m <= max_detour_ratio * direct_m
    )
    path_expr = "transform(sort_array(collect_list(struct(sequence, -ring, at))), point -> point.at)"
    return (
        legs.join(points, _LEG_KEY)
        .filter((col("ring") == 0) | is_on_leg)
        .groupBy(_PATTERN_KEY)
        .agg(
            expr(path_expr).alias("route_path"),
            F.sum("pings").alias("pings"),
            lit("legs").alias("status"),
        )
    )


def _infer_paths_from_outlines(traces: DataFrame, spacing_m: float) -> DataFrame:
    # A vehicle has at most one report per second, so splitting runs at week boundaries bounds their size.
    run_window = session_window(
        timestamp_seconds("timestamp"), f"{_MAX_RUN_GAP_S} seconds"
    )
    runs = (
        traces.groupBy(*_RUN_KEY, floor_to(col("timestamp"), 7 * DAY), run_window)
        .agg(sort_array(collect_list(struct("timestamp", "at")))["at"].alias("path"))
        .select(*_PATTERN_KEY, _remove_gps_jumps("path").alias("path"))
    )

    def to_grid_cell(point: Column) -> Column:
        return array(
            *(floor(point[axis] * METRES_PER_DEGREE / spacing_m) for axis in (0, 1))
        )

    distinct_cells = array_distinct(transform("path", to_grid_cell))
    cell = to_grid_cell(col("col"))
    path_window = Window.partitionBy(_PATTERN_KEY).orderBy("pos")
    outlines = materialize(
        first_per_key(runs, _PATTERN_KEY, [size(distinct_cells).desc(), "path"])
        .select(*_PATTERN_KEY, posexplode("path"))
        .withColumn("stands_still", cell.eqNullSafe(lag(cell).over(path_window)))
        .filter("NOT stands_still")
        .selectExpr(*_PATTERN_KEY, "pos", "col[0] AS to_lat", "col[1] AS to_lon")
    )
    positions = traces.selectExpr(*_PATTERN_KEY, "at", "at[0] AS lat", "at[1] AS lon")
    return (
        join_within_distance(positions, outlines, _PATTERN_KEY, spacing_m / 2)
        .groupBy(*_PATTERN_KEY, "pos")
        .agg(_median_point(col("at")).alias("at"))
        .groupBy(_PATTERN_KEY)
        .agg(sort_array(collect_list(struct("pos", "at")))["at"].alias("route_path"))
        .join(traces.groupBy(_PATTERN_KEY).agg(count("*").alias("pings")), _PATTERN_KEY)
        .withColumn("status", lit("outline"))
    )


def _remove_gps_jumps(path_col: str) -> Column:
    """Drop outliers that are implausibly far from two neighbours that are much closer to each other."""
    last_index = size(path_col) - 1

    def is_inlier(point: Column, index: Column) -> Column:
        neighbour_a = get(path_col, when(index == 0, 2).otherwise(index - 1))
        neighbour_b = get(
            path_col, when(index == last_index, last_index - 2).otherwise(index + 1)
        )
        nearest_m = least(
            _point_distance_m(point, neighbour_a), _point_distance_m(point, neighbour_b)
        )
        return (last_index < 2) | (
            nearest_m
            <= greatest(
                lit(LIVE_RULES.max_move_m),
                3 * _point_distance_m(neighbour_a, neighbour_b),
            )
        )

    return F.filter(path_col, is_inlier)


def _estimate_leg_endpoints(traces: DataFrame) -> DataFrame:
    """Estimate each leg's stop location as the median position of its stopped pings.

    Falls back to the median of all the leg's pings if there are no stopped pings, or if those few pings
    are implausibly far from the rest.
    """
    medians = traces.groupBy(_LEG_KEY).agg(
        _median_point(when(col("standing"), col("at"))).alias("stood"),
        _median_point(col("at")).alias("middle"),
    )
    is_plausible = _column_distance_m("stood", "middle") <= LIVE_RULES.max_move_m
    return medians.select(
        *_LEG_KEY,
        when(is_plausible, col("stood")).otherwise(col("middle")).alias("end"),
    )


def _median_point(point: Column) -> Column:
    lat, lon = (percentile_approx(point[axis], 0.5, 1_000) for axis in (0, 1))
    return when(lat.isNotNull(), array(lat, lon))


def _column_distance_m(from_col: str, to_col: str) -> Column:
    return _point_distance_m(col(from_col), col(to_col))


def _point_distance_m(from_point: Column, to_point: Column) -> Column:
    return distance_m(from_point[0], from_point[1], to_point[0], to_point[1])

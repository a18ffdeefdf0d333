"""Waypoints along each shape, annotated with the next stop and the scheduled travel time to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, floor, lag

from timepoint.functions.geo import distance_m, is_valid_position
from timepoint.operators.proximity import join_within_distance
from timepoint.operators.ranking import first_per_key
from timepoint.operators.sequences import with_preceding_sum
from timepoint.plans.spatial import build_shape_segments
from timepoint.schemas import SHAPE_KEY, STOP_KEY, TRIP_KEY
from timepoint.workspace import materialize

_SPACING_M = 50
_MAX_STOP_TO_SHAPE_M = 150
_SEQUENCES_PER_BLOCK = 50


def build_waypoints(
    calls: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Build waypoints (``to_lat``, ``to_lon``, ``stop_id``, ``seconds_to_stop``) per route and direction.

    Expects filled calls, trip entries and stops with coordinates. Each leg's mean scheduled travel time is
    linearly interpolated between the waypoints nearest to its two stops.
    """
    trip_window = Window.partitionBy(TRIP_KEY).orderBy("stop_sequence")
    travel_seconds = col("arrival_seconds") - lag("arrival_seconds").over(trip_window)
    legs = materialize(
        calls.withColumns(
            {
                "from_stop_id": lag("stop_id").over(trip_window),
                "seconds": travel_seconds,
            }
        )
        .join(trips, TRIP_KEY)
        .groupBy(*SHAPE_KEY, "route_id", "direction_id", "from_stop_id", "stop_id")
        .agg(avg("seconds").alias("seconds"))
    )
    waypoints = materialize(_resample_shapes(shapes))
    served_stops = legs.select(*SHAPE_KEY, "stop_id").distinct().join(stops, STOP_KEY)
    nearby_waypoints = join_within_distance(
        served_stops, waypoints, SHAPE_KEY, _MAX_STOP_TO_SHAPE_M
    )
    stop_waypoints = materialize(
        first_per_key(nearby_waypoints, [*SHAPE_KEY, "stop_id"], ["distance_m", "mark"])
    )
    leg_starts = stop_waypoints.selectExpr(
        *SHAPE_KEY, "stop_id AS from_stop_id", "mark AS first"
    )
    return (
        legs.join(
            stop_waypoints.selectExpr(*SHAPE_KEY, "stop_id", "mark AS last"),
            [*SHAPE_KEY, "stop_id"],
        )
        .join(leg_starts, [*SHAPE_KEY, "from_stop_id"])
        .filter("first < last AND seconds >= 0")
        .withColumn("mark", expr("explode(sequence(first + 1, last))"))
        .join(waypoints, [*SHAPE_KEY, "mark"])
        .withColumn(
            "seconds_to_stop", expr("bigint(seconds * (last - mark) / (last - first))")
        )
        .select(
            *STOP_KEY, "route_id", "direction_id", "to_lat", "to_lon", "seconds_to_stop"
        )
    )


def _resample_shapes(shapes: DataFrame) -> DataFrame:
    """Resample each shape into evenly spaced points, indexed by ``mark``."""
    valid_points = shapes.filter(is_valid_position("shape_pt_lat", "shape_pt_lon"))
    length_m = distance_m(
        *(
            col(f"{endpoint}.{axis}")
            for endpoint in ("start", "end")
            for axis in ("lat", "lon")
        )
    )
    segments = materialize(
        build_shape_segments(valid_points)
        .withColumn("span", length_m / _SPACING_M)
        .filter("span > 0")
    )
    block = floor(col("end.sequence") / _SEQUENCES_PER_BLOCK)
    coordinate_exprs = (
        f"start.{axis} + (end.{axis} - start.{axis}) * (mark - before) / span AS to_{axis}"
        for axis in ("lat", "lon")
    )
    return (
        with_preceding_sum(segments, SHAPE_KEY, block, ["end"], col("span"), "before")
        .filter("ceil(before) < before + span")
        .withColumn(
            "mark", expr("explode(sequence(ceil(before), ceil(before + span) - 1))")
        )
        .selectExpr(*SHAPE_KEY, "mark", *coordinate_exprs)
    )

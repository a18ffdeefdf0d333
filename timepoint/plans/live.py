"""Queries for the live map.

The map is built from *vehicles*: each vehicle's state, an ``active`` flag that is true until its latest
track's lease expires, and, for active vehicles, a ``trail`` of that track's latest points.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from timepoint.functions import clock
from timepoint.functions.geo import flip_bearing
from timepoint.functions.labels import css_color, rgb_color
from timepoint.plans.network import filter_by_city
from timepoint.plans.tracking import LIVE_RULES, build_vehicle_states
from timepoint.schemas import TRIP_KEY, VEHICLE_KEY

TRAIL_POINTS = 5


def vehicles_as_of(
    points: DataFrame, as_of: datetime, lease_s: int = LIVE_RULES.lease_s
) -> DataFrame:
    """Reconstruct vehicle states at ``as_of`` from all track points logged up to that time."""
    is_active = _is_active(as_of, lease_s)
    states = build_vehicle_states(
        points.filter(col("logged_at") <= as_of), _collect_trail(is_active)
    )
    return states.withColumn("active", is_active)


def get_current_vehicles(
    states: DataFrame, points: DataFrame, now: datetime, lease_s: int
) -> DataFrame:
    """Return the current vehicles, using their stored states and only the points of active tracks."""
    is_active = _is_active(now, lease_s)
    track_key = [*VEHICLE_KEY, "track_start"]
    trails = points.filter(is_active).groupBy(track_key).agg(_collect_trail(is_active))
    return states.join(trails, track_key, "left").withColumn("active", is_active)


def build_live_snapshot(
    vehicles: DataFrame,
    agencies: DataFrame,
    labelled_trips: DataFrame,
    city: str | None = None,
) -> DataFrame:
    """Return active vehicles on known trips, with position, ``[lat, lon]`` trail, bearing and labels."""
    last_seen = clock.epoch_to_local_seconds(col("timestamp"), col("timezone"))
    return (
        _get_map_vehicles(vehicles, labelled_trips)
        .join(filter_by_city(agencies, city), "agency")
        .fillna("", ["trip_headsign", "route_short_name"])
        .select(
            "city",
            *VEHICLE_KEY,
            expr("transform(trail, p -> array(p.lat, p.lon)) AS trail"),
            "lat",
            "lon",
            clock.clock_label(last_seen).alias("last_timestamp"),
            "bearing",
            css_color(col("route_color")).alias("route_color"),
            "trip_headsign",
            "route_short_name",
            "trip_id",
            "route_id",
        )
    )


def build_trail_layer(vehicles: DataFrame, labelled_trips: DataFrame) -> DataFrame:
    """Format fully labelled vehicles for an animated layer: ``[lon, lat, time]`` paths and RGB colours.

    ``route_id`` comes from the feed and can differ from the trip's route.
    """
    return (
        _get_map_vehicles(vehicles, labelled_trips)
        .filter("trip_headsign IS NOT NULL AND route_short_name IS NOT NULL")
        .select(
            *VEHICLE_KEY,
            expr(
                "transform(trail, p -> array(p.lon, p.lat, double(p.timestamp))) AS path"
            ),
            "bearing",
            "trip_id",
            col("reported_route_id").alias("route_id"),
            rgb_color(col("route_color")).alias("route_color"),
            "trip_headsign",
            "route_short_name",
        )
    )


def count_vehicles(
    vehicles: DataFrame, agencies: DataFrame, labelled_trips: DataFrame
) -> DataFrame:
    """Count each agency's vehicles: ever tracked, currently active and shown on the map."""
    counts = (
        vehicles.join(
            labelled_trips.selectExpr(*TRIP_KEY, "true AS on_known_trip"),
            TRIP_KEY,
            "left",
        )
        .groupBy("agency")
        .agg(
            count("*").alias("known_vehicles"),
            count_if("active").alias("active_vehicles"),
            count_if(expr("active AND on_known_trip")).alias("shown_vehicles"),
        )
    )
    return agencies.select("agency", "city").join(counts, "agency", "left").fillna(0)


def _is_active(as_of: datetime, lease_s: int) -> Column:
    return col("track_start") > clock.epoch_seconds(as_of) - lease_s


def _collect_trail(condition: Column) -> Column:
    """Collect one track's latest points. The buffer holds at most one point per second of its lease."""
    points = collect_list(when(condition, struct("timestamp", "lat", "lon")))
    return F.slice(sort_array(points, asc=False), 1, TRAIL_POINTS).alias("trail")


def _get_map_vehicles(vehicles: DataFrame, labelled_trips: DataFrame) -> DataFrame:
    """Join active vehicles to their trip labels and convert ``bearing`` to the marker's rotation."""
    return (
        vehicles.filter("active")
        .withColumnRenamed("route_id", "reported_route_id")
        .join(labelled_trips, TRIP_KEY)
        .withColumn("bearing", flip_bearing(zeroifnull("bearing")))
    )

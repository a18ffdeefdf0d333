"""Match vehicle reports with a missing or unknown trip id to scheduled trips.

Matching runs in two stages:

1. Feeds often drop the trip id for a ping or two. The id is filled from the vehicle's
   neighbouring ping, provided that route, direction and stop sequence are consistent.
2. The remaining pings are grouped into sessions, one per vehicle run. Each stop observed in a session
   votes for the trip scheduled there closest in time, among the trips that no vehicle reported that day.
   A ping with no stop id and no nearby stop is snapped to the shapes to find its next stop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from timepoint.functions import clock
from timepoint.functions.geo import is_valid_position
from timepoint.functions.labels import null_if_empty
from timepoint.models.waypoints import build_waypoints
from timepoint.operators.proximity import join_within_distance
from timepoint.operators.sequences import (
    collapse_consecutive_runs,
    asof_join_bidirectional,
)
from timepoint.plans.pings import is_stopped
from timepoint.plans.spatial import with_nearest_stop
from timepoint.schemas import CALL_KEY, REPORT_KEY, STOP_KEY, TRIP_KEY, VEHICLE_KEY
from timepoint.workspace import materialize

# Ping columns required for matching, in addition to vehicle and timestamp.
MATCHING_COLUMNS = [
    "trip_id",
    "route_id",
    "direction_id",
    "stop_id",
    "current_status",
    "current_stop_sequence",
    "lat",
    "lon",
]

MAX_REPORT_GAP_S = 300
MAX_DEVIATION_S = 1_800
STOP_RADIUS_M = 50

# Cost multiplier for early arrivals, since vehicles are late far more often than early.
EARLY_PENALTY = 3

_UNIT_KEY = [*VEHICLE_KEY, "claim"]
_SESSION_KEY = [*_UNIT_KEY, "spell_start"]
_ANY_LINE = "*"


def match_trips(
    reports: DataFrame,
    calls: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    shapes: DataFrame,
) -> DataFrame:
    """Return one row per report without a scheduled trip, with its most likely trip.

    Expects filled calls, trip entries and stops with coordinates. ``method`` is ``neighbour``, ``timetable``
    or ``none``; ``confidence`` is the fraction of the session's stops that voted for the matched trip.
    Reports from a vehicle stopped at one of that trip's stops also get ``delay_seconds``.
    """
    calls = materialize(calls)
    timetable = materialize(
        calls.groupBy(TRIP_KEY).agg(avg("arrival_seconds").alias("midway"))
    )
    scheduled_trips = timetable.withColumn("scheduled", lit(True))
    reports = materialize(
        reports.withColumnRenamed("current_stop_sequence", "stop_sequence")
        .withColumns({"standing": is_stopped(), "reported_trip_id": col("trip_id")})
        .withColumn("trip_id", null_if_empty(col("trip_id")))
    )
    unassigned_reports = materialize(
        _fill_trip_from_neighbours(reports.filter("trip_id IS NULL"), reports)
        .unionByName(
            reports.filter("trip_id IS NOT NULL").join(timetable, TRIP_KEY, "left_anti")
        )
        .join(scheduled_trips, TRIP_KEY, "left")
    )
    neighbour_matches = unassigned_reports.filter("scheduled").selectExpr(
        "*", "'neighbour' AS method", "1D AS confidence"
    )

    sessionized_reports = materialize(
        _sessionize_reports(unassigned_reports.filter("scheduled IS NULL"))
    )
    stop_arrivals = materialize(
        _estimate_stop_arrivals(
            sessionized_reports, stops, build_waypoints(calls, trips, stops, shapes)
        )
    )
    candidate_calls = _find_candidate_calls(
        calls, trips, reports.join(timetable, TRIP_KEY), stop_arrivals
    )
    timetable_matches = (
        sessionized_reports.drop("trip_id")
        .join(
            _select_trips_by_vote(stop_arrivals, candidate_calls), _SESSION_KEY, "left"
        )
        .withColumn("method", expr("if(trip_id IS NULL, 'none', 'timetable')"))
    )

    timestamp = col("timestamp")
    timezone = col("timezone")
    delay = clock.arrival_delay(
        timestamp,
        clock.local_date(timestamp, timezone),
        col("arrival_seconds"),
        timezone,
    )
    return (
        neighbour_matches.unionByName(timetable_matches, allowMissingColumns=True)
        .join(calls, CALL_KEY, "left")
        .select(
            *REPORT_KEY,
            "reported_trip_id",
            col("trip_id").alias("matched_trip_id"),
            "method",
            "confidence",
            "stop_id",
            when(col("standing"), delay).alias("delay_seconds"),
        )
    )


def _is_same_run(before: Column, after: Column) -> Column:
    """Check whether two reports can belong to the same run. Null fields do not count as conflicts."""
    has_conflict = (
        (before["route_id"] != after["route_id"])
        | (before["direction_id"] != after["direction_id"])
        | (before["stop_sequence"] > after["stop_sequence"])
    )
    return ~has_conflict.eqNullSafe(True) & (
        after["timestamp"] - before["timestamp"] <= MAX_REPORT_GAP_S
    )


def _line_key() -> Column:
    return coalesce(concat("direction_id", lit("/"), "route_id"), lit(_ANY_LINE))


def _explode_line_keys() -> Column:
    """Explode into the trip's line key and a wildcard key that matches reports without a line."""
    return explode(array_distinct(array(_line_key(), lit(_ANY_LINE))))


def _fill_trip_from_neighbours(
    reports_without_trip: DataFrame, reports: DataFrame
) -> DataFrame:
    run_cols = ["timestamp", "route_id", "direction_id", "stop_sequence"]
    reports_with_trip = reports.filter("trip_id IS NOT NULL").select(
        *VEHICLE_KEY, *run_cols, "trip_id"
    )
    before = col("before")
    current = struct(*run_cols)
    after = col("after")
    filled_trip_id = when(_is_same_run(before, current), before["trip_id"]).when(
        _is_same_run(current, after), after["trip_id"]
    )
    return (
        asof_join_bidirectional(
            reports_without_trip,
            reports_with_trip,
            VEHICLE_KEY,
            "timestamp",
            MAX_REPORT_GAP_S,
        )
        .withColumn("trip_id", filled_trip_id)
        .drop("before", "after")
    )


def _sessionize_reports(reports: DataFrame) -> DataFrame:
    """Add each report's session start time as ``spell_start``.

    An unknown trip id is kept as ``claim`` to distinguish vehicles that share a vehicle id.
    """
    hour = clock.floor_to(col("timestamp"), clock.HOUR)
    reports = reports.withColumns({"claim": coalesce("trip_id", lit("")), "hour": hour})
    carry_cols = ["route_id", "direction_id", "stop_sequence"]
    sessions = collapse_consecutive_runs(
        reports, _UNIT_KEY, hour, ["timestamp"], carry_cols, _is_same_run, {}
    )
    hours = sequence(
        clock.floor_to(col("spell_start"), clock.HOUR), "spell_end", lit(clock.HOUR)
    )
    session_bounds = sessions.selectExpr(
        *_UNIT_KEY, "first.timestamp AS spell_start", "last.timestamp AS spell_end"
    )
    return reports.join(
        session_bounds.withColumn("hour", explode(hours)), [*_UNIT_KEY, "hour"]
    ).filter("timestamp BETWEEN spell_start AND spell_end")


def _estimate_stop_arrivals(
    reports: DataFrame, stops: DataFrame, waypoints: DataFrame
) -> DataFrame:
    """Estimate arrival times per session and stop from the first stopped ping, or the last one en route."""
    reports = reports.withColumn("line", _line_key())
    snapped_to_stops = with_nearest_stop(
        reports.filter(isnull("stop_id") & is_valid_position()), stops, STOP_RADIUS_M
    )
    snapped_to_stops = materialize(
        snapped_to_stops.withColumn("stop_id", col("nearest_stop_id")).select(
            reports.columns
        )
    )
    waypoints = waypoints.select(
        *STOP_KEY,
        _explode_line_keys().alias("line"),
        "to_lat",
        "to_lon",
        "seconds_to_stop",
    )
    between_stops = snapped_to_stops.filter("stop_id IS NULL").drop("stop_id")
    snapped_to_shapes = join_within_distance(
        between_stops, waypoints, ["agency", "line"], STOP_RADIUS_M
    )

    timestamp = col("timestamp")
    has_stop = isnull("seconds_to_stop")
    arrival_time = coalesce(
        F.min(when(has_stop & col("standing"), timestamp)),
        F.max(when(has_stop, timestamp)),
        expr(
            "max(struct(timestamp, -distance_m, timestamp + seconds_to_stop AS due)).due"
        ),
    )
    return (
        reports.unionByName(snapped_to_stops)
        .unionByName(snapped_to_shapes, allowMissingColumns=True)
        .filter("stop_id IS NOT NULL")
        .groupBy(*_SESSION_KEY, "timezone", "stop_id")
        .agg(arrival_time.alias("timestamp"), F.max("line").alias("line"))
    )


def _find_candidate_calls(
    calls: DataFrame,
    trips: DataFrame,
    assigned_reports: DataFrame,
    stop_arrivals: DataFrame,
) -> DataFrame:
    """Return timestamped calls near any observed arrival, excluding trips reported on that service day.

    Calls are joined on stop and hour of day, so only those that can receive a vote are expanded to dates.
    """
    timestamp = col("timestamp")
    timezone = col("timezone")
    local_seconds = clock.epoch_to_local_seconds(timestamp, timezone)
    search_bounds = (
        clock.epoch_to_local_seconds(timestamp + sign * MAX_DEVIATION_S, timezone)
        for sign in (-1, 1)
    )
    hours = explode(
        sequence(*(floor(bound / clock.HOUR) for bound in search_bounds))
    ).alias("hour")
    lookup_keys = materialize(
        stop_arrivals.select(*STOP_KEY, "line", "timezone", hours).distinct()
    )

    service_midnight = clock.floor_to(
        local_seconds - floor("midway") + clock.DAY // 2, clock.DAY
    )
    reported_trips = assigned_reports.select(
        *TRIP_KEY, service_midnight.alias("midnight")
    ).distinct()
    service_hour = floor(col("arrival_seconds") / clock.HOUR)
    scheduled_time = clock.local_to_epoch_seconds(
        col("midnight") + col("arrival_seconds"), timezone
    )
    return (
        calls.join(trips, TRIP_KEY, "left")
        .withColumn("line", _explode_line_keys())
        .withColumn("of_day", service_hour % 24)
        .join(
            lookup_keys.selectExpr("*", "pmod(hour, 24) AS of_day"),
            [*STOP_KEY, "line", "of_day"],
        )
        .withColumn("midnight", (col("hour") - service_hour) * clock.HOUR)
        .join(reported_trips, [*TRIP_KEY, "midnight"], "left_anti")
        .select(*STOP_KEY, "line", scheduled_time.alias("timestamp"), "trip_id")
    )


def _select_trips_by_vote(
    stop_arrivals: DataFrame, candidate_calls: DataFrame
) -> DataFrame:
    late_match = struct(expr("timestamp - before.timestamp AS cost"), "before.trip_id")
    early_match = struct(
        expr(f"{EARLY_PENALTY} * (after.timestamp - timestamp) AS cost"),
        "after.trip_id",
    )
    best_match = least(
        when(isnotnull("before"), late_match), when(isnotnull("after"), early_match)
    )
    sort_key = struct((-col("votes")).alias("behind"), "cost", "trip_id", "votes")
    return (
        asof_join_bidirectional(
            stop_arrivals,
            candidate_calls,
            [*STOP_KEY, "line"],
            "timestamp",
            MAX_DEVIATION_S,
        )
        .withColumn("vote", best_match)
        .groupBy(*_SESSION_KEY, "vote.trip_id")
        .agg(count("*").alias("votes"), F.sum("vote.cost").alias("cost"))
        .groupBy(_SESSION_KEY)
        .agg(
            F.min(when(isnotnull("trip_id"), sort_key)).alias("best"),
            F.sum("votes").alias("stops"),
        )
        .selectExpr(*_SESSION_KEY, "best.trip_id", "best.votes / stops AS confidence")
    )

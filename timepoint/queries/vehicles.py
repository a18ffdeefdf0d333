"""Queries for vehicle positions and activity, computed from a batch replay of the log.

The four live map queries accept an optional ``tracker`` and then read its stored state instead of the log.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.exports import write_metric_series
from timepoint.plans import audits, fleet, live, network, spatial, tracking
from timepoint.plans.pings import get_identified_pings
from timepoint.queries.inputs import LOG_END, QueryInputs
from timepoint.schemas import EVENT_ORDER, MESSAGE_KEY, REPORT_KEY
from timepoint.streaming.tracker import LiveTracker
from timepoint.workspace import materialize, allocate_temp_path


def live_vehicle_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    city: str | None = None,
    tracker: LiveTracker | None = None,
) -> DataFrame:
    """Return each active vehicle's position, trail, heading and trip labels for the live map."""
    inputs = QueryInputs(spark, data_dir)
    return live.build_live_snapshot(
        inputs.vehicles(as_of, tracker),
        inputs["agencies"],
        inputs.labelled_trips(),
        city,
    )


def live_trail_layer(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    tracker: LiveTracker | None = None,
) -> DataFrame:
    """Build the animated map layer: labelled vehicles with timestamped trails and RGB colours."""
    inputs = QueryInputs(spark, data_dir)
    return live.build_trail_layer(
        inputs.vehicles(as_of, tracker), inputs.labelled_trips()
    )


def active_vehicles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    tracker: LiveTracker | None = None,
) -> DataFrame:
    """Return each active vehicle's position and assignment, including those on unknown trips, which the map hides."""
    active = QueryInputs(spark, data_dir).vehicles(as_of, tracker).filter("active")
    return active.select(*REPORT_KEY, "lat", "lon", *tracking.ASSIGNMENT_COLUMNS)


def tracked_vehicle_count(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOG_END,
    tracker: LiveTracker | None = None,
) -> DataFrame:
    """Count the vehicles ever tracked, currently active and shown on the live map, per city."""
    inputs = QueryInputs(spark, data_dir)
    return live.count_vehicles(
        inputs.vehicles(as_of, tracker), inputs["agencies"], inputs.labelled_trips()
    )


def movement_filter_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the movement filter in event-time order and return its decision and reason for each ping."""
    pings = (
        QueryInputs(spark, data_dir)
        .tracking_pings(extras=[])
        .filter(tracking.is_trackable())
    )
    classified = tracking.classify_pings(
        materialize(pings.drop("logged_at")), order=EVENT_ORDER
    )
    return classified.select(
        *MESSAGE_KEY, *REPORT_KEY, "reason", "accepted", "track_start", "distance_m"
    )


def track_gap_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points retained when only long reporting gaps end tracks and old samples expire."""
    rules = tracking.TrackRules(lease_s=None)
    points = tracking.build_track_points(
        QueryInputs(spark, data_dir).tracking_pings(extras=[]), rules
    )
    return tracking.apply_track_retention(
        materialize(points.select(*REPORT_KEY, "lat", "lon", "reason"))
    )


def vehicle_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tracks as latitude, longitude, speed and bearing time series, and read them back."""
    points = tracking.build_track_points(
        QueryInputs(spark, data_dir).tracking_pings(extras=["speed", "bearing"])
    )
    return write_metric_series(points, allocate_temp_path(spark, "series")).read()


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop visit with its dwell time."""
    return fleet.detect_stop_visits(
        QueryInputs(spark, data_dir).reports(["trip_id", "stop_id", "current_status"])
    )


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, moving time and mean speed per vehicle and day, excluding GPS noise."""
    return fleet.compute_daily_distance(
        QueryInputs(spark, data_dir).reports(["lat", "lon"])
    )


def vehicle_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trip assignments as validity intervals."""
    return fleet.build_assignment_history(
        QueryInputs(spark, data_dir).reports(["trip_id", "route_id"])
    )


def fleet_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position at every minute boundary, for map playback."""
    return fleet.build_playback_frames(
        QueryInputs(spark, data_dir).reports(["lat", "lon", "trip_id"])
    )


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the speeds reported between stops into a congestion grid."""
    return fleet.aggregate_speed_grid(
        QueryInputs(spark, data_dir).reports(["lat", "lon", "speed", "current_status"])
    )


def off_route_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pings more than 100 m from their trip's shape, which indicate detours or bad positions."""
    inputs = QueryInputs(spark, data_dir)
    reports = inputs.reports(["lat", "lon", "trip_id"])
    return spatial.find_off_route_reports(
        reports, network.deduplicate_trips(inputs["trips"]), inputs["shapes"]
    )


def nearest_stop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stopped vehicles to the nearest stop, to fill in missing stop ids and validate reported ones."""
    inputs = QueryInputs(spark, data_dir)
    reports = inputs.reports(["lat", "lon", "stop_id", "current_status"])
    return spatial.check_reported_stops(
        reports, network.get_stop_locations(inputs["stops"])
    )


def stop_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's position from stopped vehicles, to correct or fill in its listed coordinates."""
    inputs = QueryInputs(spark, data_dir)
    reports = inputs.reports(["lat", "lon", "stop_id", "current_status"])
    return audits.audit_stop_positions(
        reports, network.get_stop_locations(inputs["stops"])
    )


def vehicle_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicle ids shared by multiple units, and clocks that run ahead."""
    inputs = QueryInputs(spark, data_dir)
    pings = get_identified_pings(
        inputs.messages(), inputs["agencies"], ["trip_id", "lat", "lon"]
    )
    return audits.detect_vehicle_faults(pings)

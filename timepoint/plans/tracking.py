"""Movement filter that turns noisy pings into clean vehicle tracks.

Each ping is compared with the last *accepted* ping rather than the previous row, so a vehicle's
pings must be processed sequentially. Batch replays and the streaming tracker share this code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from timepoint.functions.geo import metres_between
from timepoint.functions.labels import null_if_empty
from timepoint.operators.fold import fold_groups
from timepoint.plans.pings import decode_pings
from timepoint.plans.track_lanes import (
    LANE_KEY,
    split_at_lease_renewals,
    split_with_state_handover,
)
from timepoint.schemas import LOG_ORDER, REPORT_KEY, VEHICLE_KEY
from timepoint.workspace import materialize

METRIC_COLUMNS = ["lat", "lon", "speed", "bearing"]
ASSIGNMENT_COLUMNS = ["trip_id", "route_id"]
EXTRA_COLUMNS = ("speed", "bearing", *ASSIGNMENT_COLUMNS)

TRACK_START_REASONS = ("first", "lease", "gap")
ACCEPTED_REASONS = (*TRACK_START_REASONS, "moved")


@dataclass(frozen=True)
class TrackRules:
    """Thresholds that determine whether a ping extends a track, starts a new one or is rejected.

    Moves below ``min_move_m`` are jitter and moves above ``max_move_m`` are GPS jumps. A track expires
    ``lease_s`` after its start, so the filter recovers when a vehicle really has moved far. It also ends
    after more than ``gap_s`` of inactivity. With ``lease_s=None`` only the inactivity timeout applies.
    """

    min_move_m: float = 5
    max_move_m: float = 1_000
    lease_s: int | None = 300
    gap_s: int = 60_000

    def __post_init__(self) -> None:
        if self.lease_s is not None and not 0 < self.lease_s <= self.gap_s:
            raise ValueError("a lease must be positive and no longer than gap_s")

    def decide(
        self,
        state: tuple | None,
        timestamp: int,
        opened_at: int,
        lat: float,
        lon: float,
    ) -> tuple:
        """Classify one ping, returning the updated state and ``(reason, track_start, distance_m)``."""
        if state is None:
            return (opened_at, timestamp, lat, lon), ("first", opened_at, None)
        track_start, last_timestamp, last_lat, last_lon = state
        if timestamp <= last_timestamp:
            return state, ("dup", track_start, None)
        lease_expired = (
            self.lease_s is not None and timestamp - track_start >= self.lease_s
        )
        if lease_expired or timestamp - last_timestamp > self.gap_s:
            return (timestamp, timestamp, lat, lon), (
                "lease" if lease_expired else "gap",
                timestamp,
                None,
            )
        distance_m = metres_between(last_lat, last_lon, lat, lon)
        if self.min_move_m <= distance_m <= self.max_move_m:
            return (track_start, timestamp, lat, lon), (
                "moved",
                track_start,
                distance_m,
            )
        return state, (
            "still" if distance_m < self.min_move_m else "jump",
            track_start,
            distance_m,
        )


LIVE_RULES = TrackRules()


def tracking_pings(
    messages: DataFrame, agencies: DataFrame, extras: Sequence[str] = EXTRA_COLUMNS
) -> DataFrame:
    """Decode all pings, trackable or not, with the filter's input columns and the pass-through ``extras``."""
    columns = ["vehicle_id", "timestamp", "lat", "lon", *extras]
    return decode_pings(messages, agencies, columns).drop("timezone")


def is_trackable() -> Column:
    """Check that a ping has a non-null vehicle ID, timestamp and position."""
    return expr(
        " AND ".join(
            f"{c} IS NOT NULL" for c in ("vehicle_id", "timestamp", "lat", "lon")
        )
    )


def classify_pings(
    pings: DataFrame, rules: TrackRules = LIVE_RULES, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Add ``reason``, ``accepted``, ``track_start`` and ``distance_m`` to trackable pings.

    ``order`` is ``LOG_ORDER`` or ``EVENT_ORDER``. Each vehicle's pings are split into lanes that are processed
    in parallel. To resume a track, include its last point so that it sorts first, with the track's start time
    in an ``opened_at`` column. Reads ``pings`` more than once.
    """

    def classify_lanes(lane_pings: DataFrame) -> DataFrame:
        input_columns = ["timestamp", "opened_at", "lat", "lon"]
        output_schema = "reason string, track_start bigint, distance_m double"
        classified = fold_groups(
            lane_pings, LANE_KEY, order, rules.decide, input_columns, output_schema
        )
        return classified.withColumn("accepted", col("reason").isin(*ACCEPTED_REASONS))

    resumed_start = col("opened_at") if "opened_at" in pings.columns else lit(None)
    pings = pings.withColumn("opened_at", coalesce(resumed_start, "timestamp"))
    if rules.lease_s:
        classified = classify_lanes(
            split_at_lease_renewals(pings, order, rules.lease_s)
        )
        classified = classified.withColumn(
            "reason", expr("if(lane > 0 AND reason = 'first', 'lease', reason)")
        )
    else:
        classified = classify_lanes(
            split_with_state_handover(pings, order, classify_lanes)
        )
        classified = classified.filter("handover IS NULL")
    return classified.drop("lane", "handover", "opened_at")


def build_track_points(pings: DataFrame, rules: TrackRules = LIVE_RULES) -> DataFrame:
    """Return the pings that the filter accepts in log order, as the streaming tracker would store them."""
    trackable_pings = materialize(pings.filter(is_trackable()).drop("topic"))
    return (
        classify_pings(trackable_pings, rules)
        .filter("accepted")
        .drop("accepted", "distance_m")
    )


def build_vehicle_states(points: DataFrame, *track_aggs: Column) -> DataFrame:
    """Summarize each vehicle's latest track in one row, including any extra aggregates in ``track_aggs``.

    Each metric is the track's latest non-null value. Trip and route are the latest non-empty values across all
    tracks, since feeds sometimes omit them. An optional ``points`` column weights pre-aggregated rows.
    """
    weight = col("points") if "points" in points.columns else lit(1)
    assignment_aggs = [
        _newest(null_if_empty(col(name))).alias(name) for name in ASSIGNMENT_COLUMNS
    ]
    tracks = points.groupBy(*VEHICLE_KEY, "track_start").agg(
        F.sum(weight).alias("points"),
        F.max("timestamp").alias("timestamp"),
        *(_newest(col(name)).alias(name) for name in METRIC_COLUMNS),
        *track_aggs,
        *assignment_aggs,
    )
    track = struct(
        *(
            name
            for name in tracks.columns
            if name not in VEHICLE_KEY + ASSIGNMENT_COLUMNS
        )
    )
    return (
        tracks.groupBy(VEHICLE_KEY)
        .agg(max_by(track, "track_start").alias("track"), *assignment_aggs)
        .select(*VEHICLE_KEY, "track.*", *ASSIGNMENT_COLUMNS)
    )


def apply_track_retention(points: DataFrame, retention_s: int = 300) -> DataFrame:
    """Keep the points of each vehicle's latest track that are within ``retention_s`` of its last point.

    ``resets`` counts the vehicle's earlier tracks. Reads ``points`` twice.
    """
    is_track_start = col("reason").isin(*TRACK_START_REASONS)
    latest_tracks = points.groupBy(VEHICLE_KEY).agg(
        F.max(when(is_track_start, col("timestamp"))).alias("track_start"),
        (F.max("timestamp") - retention_s).alias("oldest_kept"),
        (count_if(is_track_start) - 1).alias("resets"),
    )
    return (
        points.select(*REPORT_KEY, "lat", "lon")
        .join(latest_tracks, VEHICLE_KEY)
        .filter("timestamp >= greatest(track_start, oldest_kept)")
        .drop("oldest_kept")
    )


def unpivot_metrics(points: DataFrame) -> DataFrame:
    """Unpivot points into time series samples, with one row per ``metric`` that has a non-null ``value``."""
    samples = points.unpivot(REPORT_KEY, METRIC_COLUMNS, "metric", "value").filter(
        "value IS NOT NULL"
    )
    return samples.select(*VEHICLE_KEY, "metric", "timestamp", "value")


def pair_coordinates(samples: DataFrame) -> DataFrame:
    """Pivot latitude and longitude samples back into points, leaving a missing coordinate null."""
    axes = ["lat", "lon"]
    return (
        samples.filter(col("metric").isin(axes))
        .groupBy(REPORT_KEY)
        .agg(
            *(
                F.max(when(col("metric") == axis, col("value"))).alias(axis)
                for axis in axes
            )
        )
    )


def _newest(value: Column) -> Column:
    return max_by(value, when(value.isNotNull(), col("timestamp")))

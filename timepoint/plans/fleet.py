"""Vehicle activity over time. The input is *reports*: pings deduplicated by vehicle and second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from timepoint.functions.clock import HOUR, floor_to, local_date
from timepoint.functions.geo import distance_m, is_valid_position
from timepoint.operators.sequences import (
    collapse_consecutive_runs,
    with_next,
    with_previous,
)
from timepoint.plans.pings import is_stopped
from timepoint.plans.tracking import LIVE_RULES, TrackRules
from timepoint.schemas import VEHICLE_KEY


def detect_stop_visits(reports: DataFrame, max_gap_s: int = 120) -> DataFrame:
    """Sessionize each vehicle's consecutive stopped reports at one stop into visits with dwell times."""

    def is_same_visit(prev: Column, curr: Column) -> Column:
        within_max_gap = curr["timestamp"] - prev["timestamp"] <= max_gap_s
        return within_max_gap & (curr["at_stop"] == prev["at_stop"])

    def is_same_session(prev: Column, curr: Column) -> Column:
        # Also collapse reports between stops into one session, leaving fewer rows to shuffle and discard.
        return is_same_visit(prev, curr) | (prev["moving"] & curr["moving"])

    sessions = collapse_consecutive_runs(
        reports.withColumn("at_stop", when(is_stopped(), col("stop_id"))).withColumn(
            "moving", isnull("at_stop")
        ),
        VEHICLE_KEY,
        block=floor_to(col("timestamp"), HOUR),
        order=["timestamp"],
        carry=["at_stop", "moving", "trip_id"],
        continues=is_same_session,
        totals={"pings": (F.sum, lit(1))},
    )
    return sessions.filter("NOT first.moving").selectExpr(
        *VEHICLE_KEY,
        "first.timestamp AS arrived",
        "last.timestamp AS last_seen",
        "first.at_stop AS stop_id",
        "first.trip_id",
        "pings",
        "last.timestamp - first.timestamp AS dwell_seconds",
    )


def compute_daily_distance(
    reports: DataFrame, max_gap_s: int = 300, rules: TrackRules = LIVE_RULES
) -> DataFrame:
    """Compute distance, moving time and mean speed per vehicle and local day.

    Movement between consecutive reports is excluded if ``rules`` classify it as GPS jitter or a jump.
    """
    valid_reports = reports.filter(is_valid_position())
    step_distance_m = distance_m(
        col("previous.lat"), col("previous.lon"), col("lat"), col("lon")
    )
    is_valid_move = col("metres").between(rules.min_move_m, rules.max_move_m)
    step_duration_s = expr("timestamp - previous.timestamp")
    return (
        with_previous(
            valid_reports, VEHICLE_KEY, ["timestamp"], ["lat", "lon"], max_gap_s
        )
        .withColumn("metres", step_distance_m)
        .groupBy(
            *VEHICLE_KEY, local_date(col("timestamp"), col("timezone")).alias("day")
        )
        .agg(
            count("*").alias("pings"),
            F.sum(when(is_valid_move, col("metres")).otherwise(0.0)).alias(
                "distance_m"
            ),
            F.sum(when(is_valid_move, step_duration_s).otherwise(0)).alias(
                "moving_seconds"
            ),
        )
        .withColumn("mean_speed", try_divide("distance_m", "moving_seconds"))
    )


def build_assignment_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's trips. ``valid_to`` is null for the current trip."""
    timestamped_route = when(col("route_id") != "", struct("timestamp", "route_id"))
    assignments = collapse_consecutive_runs(
        reports.filter("trip_id <> ''"),
        VEHICLE_KEY,
        block=floor_to(col("timestamp"), HOUR),
        order=["timestamp"],
        carry=["trip_id"],
        continues=lambda prev, curr: prev["trip_id"] == curr["trip_id"],
        totals={"pings": (F.sum, lit(1)), "newest": (F.max, timestamped_route)},
    )
    return assignments.selectExpr(
        *VEHICLE_KEY,
        "first.timestamp AS valid_from",
        "following.timestamp AS valid_to",
        "first.trip_id",
        "newest.route_id",
        "pings",
    )


def build_playback_frames(
    reports: DataFrame, frame_interval_s: int = 60, max_age_s: int = 300
) -> DataFrame:
    """Forward-fill each vehicle's position to every frame while it is less than ``max_age_s`` old.

    Each report is exploded into the frames before the next report, which avoids an as-of join.
    """
    timestamp = col("timestamp")
    frame_bounds = {
        "first_frame": floor_to(timestamp + (frame_interval_s - 1), frame_interval_s),
        "until": least("next.timestamp", timestamp + max_age_s) - 1,
    }
    return (
        with_next(
            reports.filter(is_valid_position()),
            VEHICLE_KEY,
            ["timestamp"],
            [],
            max_age_s,
        )
        .withColumns(frame_bounds)
        .filter("first_frame <= until")
        .withColumn(
            "frame", explode(sequence("first_frame", "until", lit(frame_interval_s)))
        )
        .selectExpr(
            *VEHICLE_KEY,
            "frame",
            "lat",
            "lon",
            "trip_id",
            "int(frame - timestamp) AS age_seconds",
        )
    )


def aggregate_speed_grid(
    reports: DataFrame, cells_per_degree: int = 200, slow_threshold: float = 4
) -> DataFrame:
    """Aggregate speeds reported between stops, in m/s, on a lat/lon grid for the congestion map."""
    cell_columns = [
        floor(col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    ]
    return (
        reports.filter(is_valid_position() & (col("speed") >= 0) & ~is_stopped())
        .groupBy("agency", *cell_columns)
        .agg(
            count("*").alias("pings"),
            count_distinct("vehicle_id").alias("vehicles"),
            avg("speed").alias("mean_speed"),
            avg((col("speed") < slow_threshold).cast("int")).alias("slow_share"),
        )
    )

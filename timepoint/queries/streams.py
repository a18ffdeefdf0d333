"""Queries that run a streaming job over all available input and return its output table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from timepoint.plans.expiry import ExpiryRules
from timepoint.plans.releases import apply_releases
from timepoint.queries.inputs import LOG_END, LOG_MIDDLE, QueryInputs
from timepoint.sources.gtfs import parse_release_files
from timepoint.streaming.activity import RouteActivityStream
from timepoint.streaming.dedup import PingDeduplicator
from timepoint.streaming.delays import (
    AgencySummaryStream,
    RouteDelayStream,
    DelayFactStream,
)
from timepoint.streaming.expiry import ExpiringTrackStore
from timepoint.streaming.lag import FeedLagMonitor
from timepoint.streaming.live_map import LiveMap
from timepoint.streaming.sessions import VehicleSessionStream
from timepoint.streaming.stalls import StallAlertStream
from timepoint.streaming.tracker import LiveTracker
from timepoint.workspace import run_concurrently, allocate_temp_path


def live_tracker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's current state from the position stream, filtering out duplicates, jitter and jumps."""
    return LiveTracker(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def live_tracker_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = LOG_MIDDLE
) -> DataFrame:
    """Simulate failure recovery: stop the tracker, restart it from its checkpoint, and return its history.

    The log is replayed incrementally, so the first run only sees messages logged before ``stop_at``.
    """
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "replay")
    options = {
        **_build_log_stream_options(data),
        "log": f"{output_dir}/log",
        "tracks": f"{output_dir}/tracks",
    }
    before_cutoff = col("logged_at") < stop_at
    for batch_filter in (before_cutoff, ~before_cutoff):
        data["position_log"].filter(batch_filter).write.parquet(
            options["log"], "append"
        )
        tracker = LiveTracker(spark, **options)
        tracker.catch_up()
    return tracker.history.read().drop("logged_at", "track_hour")


def live_store_expiry_stream(
    spark: SparkSession, data_dir: str, lifetime_s: int = 300
) -> DataFrame:
    """Return the points remaining in a store that expires each track ``lifetime_s`` seconds after creation."""
    options = _build_log_stream_options(QueryInputs(spark, data_dir))
    return ExpiringTrackStore(
        spark, rules=ExpiryRules(lifetime_s), **options
    ).catch_up()


def feed_to_live_map(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Run the full live pipeline: extend the log's tracks with new polls and label them with releases applied."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "live")
    paths = {name: f"{output_dir}/{name}" for name in ("log", "state", "checkpoint")}
    live_map = LiveMap(data["agencies"], polls=data.path("feed_snapshots"), **paths)

    def run_tracking() -> None:
        live_map.take_over(data.path("position_log"))
        live_map.catch_up()

    def load_with_releases(table: str) -> DataFrame:
        return apply_releases(
            data[table], parse_release_files(data.release_files(), table), table
        )

    run_concurrently(
        spark,
        run_tracking,
        lambda: live_map.store_labels(
            load_with_releases("trips"), load_with_releases("routes")
        ),
    )
    (last_poll,) = data["feed_snapshots"].agg(F.max(unix_seconds("fetched_at"))).first()
    return live_map.positions(
        LOG_END if last_poll is None else datetime.fromtimestamp(last_poll, UTC), city
    )


def ping_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the position stream, keeping the first report per vehicle and timestamp."""
    return PingDeduplicator(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def delay_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays continuously, correcting them when an earlier ping arrives late."""
    data = QueryInputs(spark, data_dir)
    return DelayFactStream(
        spark, timetable=data.path("stop_times"), **_build_log_stream_options(data)
    ).catch_up()


def route_delay_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's delay over 15-minute windows that slide every five minutes."""
    data = QueryInputs(spark, data_dir)
    return RouteDelayStream(
        spark, timetable=data.path("stop_times"), **_build_log_stream_options(data)
    ).catch_up()


def route_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles and messages per route in five-minute windows."""
    return RouteActivityStream(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def vehicle_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings with a ten-minute inactivity gap."""
    return VehicleSessionStream(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def stalled_vehicle_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a vehicle reports from the same location for five minutes."""
    return StallAlertStream(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def feed_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag and message validity per agency in five-minute windows."""
    return FeedLagMonitor(
        spark, **_build_log_stream_options(QueryInputs(spark, data_dir))
    ).catch_up()


def agency_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily agency summary as new fact files arrive."""
    archive_path = QueryInputs(spark, data_dir).path("delay_archive")
    return AgencySummaryStream(
        spark, archive=archive_path, **_create_stream_paths(spark)
    ).catch_up()


def _create_stream_paths(spark: SparkSession) -> dict:
    output_dir = allocate_temp_path(spark, "stream")
    return {"output": f"{output_dir}/output", "checkpoint": f"{output_dir}/checkpoint"}


def _build_log_stream_options(data: QueryInputs) -> dict:
    source_options = {"log": data.path("position_log"), "agencies": data["agencies"]}
    return {**source_options, **_create_stream_paths(data.spark)}

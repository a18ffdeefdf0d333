"""Live vehicle tracking that applies the movement filter to the position stream."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_seconds, zeroifnull

from timepoint.functions.clock import HOUR, epoch_seconds, floor_to
from timepoint.plans import live, tracking
from timepoint.schemas import REPORT_KEY, VEHICLE_KEY
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.runner import BatchJournal, LogStreamJob, MergeOnReadTable
from timepoint.workspace import materialize, materialize_and_count

logger = logging.getLogger(__name__)

_READINGS_SCHEMA = {
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "bearing": "double",
    "trip_id": "string",
    "route_id": "string",
}
VEHICLE_STATE_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "track_start": "bigint",
    "points": "bigint",
    "timestamp": "bigint",
    **_READINGS_SCHEMA,
}
TRACK_POINTS_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "timestamp": "bigint",
    "track_start": "bigint",
    **_READINGS_SCHEMA,
    "logged_at": "timestamp",
    "track_hour": "bigint",
}


@dataclass(frozen=True, kw_only=True)
class LiveTracker(LogStreamJob):
    """Filters out duplicates, jitter and GPS jumps, and maintains one state row per vehicle in ``output``.

    Each micro-batch resumes its vehicles' tracks from the state table. Using the batch filter instead of
    a per-key state function spreads a hot key (a vehicle ID shared by many units) across many tasks.
    If ``tracks`` is set, every accepted point is also written there to provide trails for the live map.

    If ``retention_s`` is set, each compaction also evicts vehicles and points logged at least that many
    seconds before the micro-batch's latest message.
    """

    tracks: str | None = None
    rules: tracking.TrackRules = tracking.LIVE_RULES
    retention_s: int | None = None

    @property
    def states(self) -> MergeOnReadTable:
        """The state table of each vehicle's latest track and assignment. Every update has a later timestamp."""
        schema = {**VEHICLE_STATE_SCHEMA, "logged_at": "timestamp"}
        table = ParquetTable(self.spark, self.output, schema, VEHICLE_KEY, ["agency"])
        return MergeOnReadTable(table, [desc("timestamp")], self.compact_every)

    @property
    def history(self) -> ParquetTable:
        """The deduplicated table of accepted points, partitioned by track start hour."""
        if self.tracks is None:
            raise ValueError("this tracker was given no location for its tracks")
        return ParquetTable(
            self.spark, self.tracks, TRACK_POINTS_SCHEMA, REPORT_KEY, ["track_hour"]
        )

    def result(self) -> DataFrame:
        return self.states.read().drop("logged_at")

    def vehicles(self, now: datetime) -> DataFrame:
        """Return the vehicles for the live map, scanning only the state table and the last hour of history."""
        lease_s = self.rules.lease_s
        if lease_s is None:
            raise ValueError("without a lease, no vehicle ever leaves the live map")
        recent_points = self.history.read().filter(
            col("track_hour") > epoch_seconds(now) - lease_s - HOUR
        )
        return live.get_current_vehicles(self.result(), recent_points, now, lease_s)

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        if self.tracks is None:
            states = journal.record(
                batch_df,
                lambda messages: _get_changed_states(self._accepted_points(messages)),
            )
        else:
            points = journal.record(batch_df, self._accepted_points)
            track_hour = floor_to(col("track_start"), HOUR)
            self.history.insert_missing(
                points.filter("logged_at IS NOT NULL").withColumn(
                    "track_hour", track_hour
                )
            )
            states = _get_changed_states(points)
        self.states.add(states, journal)
        if self.retention_s is not None and self.states.compacts(journal):
            self._forget(batch_df, journal)

    def _accepted_points(self, messages: DataFrame) -> DataFrame:
        """Return the accepted pings, plus a seed row holding each vehicle's previous state.

        Seed rows have no log position, so they sort first.
        """
        is_trackable = tracking.is_trackable()
        pings = tracking.tracking_pings(messages, self.agencies).drop("topic")
        pings, skipped_count = materialize_and_count(pings, ~is_trackable)
        logger.info(
            "skipped %d pings without a vehicle, timestamp or position", skipped_count
        )
        pings = pings.filter(is_trackable).withColumn("points", lit(1))
        prev_states = (
            self._stored_states(pings)
            .drop("logged_at")
            .withColumnRenamed("track_start", "opened_at")
        )
        classified = tracking.classify_pings(
            pings.unionByName(prev_states, allowMissingColumns=True), self.rules
        )
        return classified.filter("accepted").select(*VEHICLE_STATE_SCHEMA, "logged_at")

    def _stored_states(self, pings: DataFrame) -> DataFrame:
        """Look up the state of each vehicle in ``pings``, scanning the pings and the state table once each.

        The lookup reads the vehicle keys three times and the filter reads the result twice, so both
        are materialized. Each has one row per vehicle.
        """
        vehicle_keys = pings.select(VEHICLE_KEY).distinct()
        if not self.states.records.exists():
            return self.states.read_matching(vehicle_keys)
        return materialize(self.states.read_matching(materialize(vehicle_keys)))

    def _forget(self, messages: DataFrame, journal: BatchJournal) -> None:
        ((max_logged_at,),) = messages.agg(
            zeroifnull(F.max(unix_seconds("logged_at")))
        ).collect()
        within_retention = unix_seconds("logged_at") > max_logged_at - self.retention_s
        tables = {"states": self.states.records} | (
            {} if self.tracks is None else {"tracks": self.history}
        )
        for name, table in tables.items():
            table.overwrite(
                journal.record(
                    table.read(), lambda df: df.filter(within_retention), f"kept-{name}"
                )
            )


def _get_changed_states(points: DataFrame) -> DataFrame:
    states = tracking.build_vehicle_states(
        points, F.max("logged_at").alias("logged_at")
    )
    return states.filter("logged_at IS NOT NULL")

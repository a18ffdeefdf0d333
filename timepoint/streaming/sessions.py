"""Streaming sessionization of vehicle pings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    exists,
    explode,
    from_json,
    lit,
    sequence,
    to_json,
)

from timepoint.functions.clock import date_of, floor_to
from timepoint.plans.pings import get_identified_pings
from timepoint.schemas import VEHICLE_KEY
from timepoint.streaming.runner import BatchJournal, LogStreamJob, MergeOnReadTable
from timepoint.workspace import materialize

SESSIONS_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "session_start": "bigint",
    "session_end": "bigint",
    "messages": "bigint",
    "max_speed": "double",
    "start_date": "date",
    "end_date": "date",
}


@dataclass(frozen=True, kw_only=True)
class VehicleSessionStream(LogStreamJob):
    """Groups each vehicle's pings into sessions separated by inactivity gaps longer than ``silence_s``.

    A late-arriving ping can bridge two existing sessions, in which case the merged session replaces both.
    """

    silence_s: int = 600

    @property
    def sessions(self) -> MergeOnReadTable:
        """The sessions table, partitioned by UTC start and end date. Rows with zero messages are tombstones."""
        key_cols = [*VEHICLE_KEY, "session_start"]
        return self.versioned_table(
            self.output, SESSIONS_SCHEMA, key_cols, ["start_date", "end_date"]
        )

    def result(self) -> DataFrame:
        return self._current().drop("start_date", "end_date")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        partial_sessions = journal.record(batch_df, self._new_and_nearby_pieces)
        merged = materialize(self._merge(partial_sessions))
        join_keys = [*VEHICLE_KEY, "session_start", "start_date", "end_date"]
        superseded = (
            partial_sessions.filter("stored")
            .drop("stored")
            .join(merged, join_keys, "left_anti")
        )
        changes = merged.unionByName(superseded.withColumn("messages", lit(0)))
        self.sessions.add(journal.stamp(changes), journal)

    def _current(self) -> DataFrame:
        return self.sessions.read().filter("messages > 0").drop("version")

    def _new_and_nearby_pieces(self, messages: DataFrame) -> DataFrame:
        pings = get_identified_pings(messages, self.agencies, ["speed"]).selectExpr(
            *VEHICLE_KEY,
            "timestamp AS session_start",
            "timestamp AS session_end",
            "1 AS messages",
            "speed AS max_speed",
        )
        # Pings in the same silence_s time bucket always share a session. Pre-aggregating before the shuffle
        # leaves one row per vehicle and bucket, which avoids skew when many units share a vehicle ID.
        new_sessions = materialize(
            _merge_sessions(pings, floor_to(col("session_start"), self.silence_s))
        )
        stored_sessions = self._stored_near(new_sessions).withColumn(
            "stored", lit(True)
        )
        return new_sessions.unionByName(stored_sessions, allowMissingColumns=True)

    def _stored_near(self, incoming: DataFrame) -> DataFrame:
        """Return stored sessions that may merge with incoming ones. Ten-digit timestamps bound the date list."""
        bounds = [
            col("session_start") - self.silence_s,
            col("session_end") + self.silence_s,
        ]
        dates = incoming.select(explode(sequence(*map(date_of, bounds))).alias("date"))
        ((dates_json,),) = dates.agg(to_json(collect_set("date"))).collect()
        date_array = from_json(lit(dates_json), "array<date>")
        overlaps = exists(
            date_array, lambda day: day.between(col("start_date"), col("end_date"))
        )
        return (
            self._current()
            .filter(overlaps)
            .join(incoming.select(VEHICLE_KEY).distinct(), VEHICLE_KEY, "left_semi")
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy(VEHICLE_KEY).orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_sessions.withColumn(
            "opens", col("session_start") - prev_max_end > self.silence_s
        )
        return _merge_sessions(flagged, count_if("opens").over(window))


def _merge_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_key)
        .groupBy(*VEHICLE_KEY, "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.max("max_speed").alias("max_speed"),
            date_of(F.min("session_start")).alias("start_date"),
            date_of(F.max("session_end")).alias("end_date"),
        )
        .drop("group")
    )

"""Windowed vehicle and message counts per route."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from timepoint.functions.clock import HOUR, date_of, floor_to
from timepoint.plans.pings import decode_pings, is_stopped
from timepoint.schemas import ROUTE_WINDOW_KEY
from timepoint.streaming.runner import BatchJournal, LogStreamJob, MergeOnReadTable
from timepoint.workspace import materialize

_WINDOW_COUNTS_SCHEMA = {
    "agency": "string",
    "route_id": "string",
    "window_start": "bigint",
    "messages": "bigint",
    "stopped_messages": "bigint",
}


@dataclass(frozen=True, kw_only=True)
class RouteActivityStream(LogStreamJob):
    """Counts each route's messages and distinct vehicles in tumbling event-time windows."""

    window_s: int = 300

    @property
    def windows(self) -> MergeOnReadTable:
        """The output table of counts, partitioned by the UTC date of the window start."""
        schema = {**_WINDOW_COUNTS_SCHEMA, "vehicles": "bigint", "utc_date": "date"}
        return self.versioned_table(self.output, schema, ROUTE_WINDOW_KEY, ["utc_date"])

    @property
    def tallies(self) -> MergeOnReadTable:
        """The state table of per-vehicle counts, used to count distinct vehicles without storing a set."""
        schema = {
            **_WINDOW_COUNTS_SCHEMA,
            "vehicle_id": "string",
            "hour_start": "bigint",
        }
        key = [*ROUTE_WINDOW_KEY, "vehicle_id"]
        return self.versioned_table(
            self.state_path("tallies"), schema, key, ["hour_start"]
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("utc_date", "version")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        per_vehicle_counts = journal.record(batch_df, self._tallies_of_changed_windows)
        self.tallies.add(journal.stamp(per_vehicle_counts), journal)
        vehicle_count = count("vehicle_id").alias("vehicles")
        window_counts = per_vehicle_counts.groupBy(ROUTE_WINDOW_KEY).agg(
            *_sum_message_counts(), vehicle_count
        )
        output_df = window_counts.withColumn("utc_date", date_of(col("window_start")))
        self.windows.add(journal.stamp(output_df), journal)

    def _tallies_of_changed_windows(self, messages: DataFrame) -> DataFrame:
        group_columns = [*ROUTE_WINDOW_KEY, "hour_start", "vehicle_id"]
        window_start = floor_to(col("timestamp"), self.window_s)
        derived_columns = {
            "window_start": window_start,
            "hour_start": floor_to(window_start, HOUR),
            "messages": lit(1),
            "stopped_messages": is_stopped().cast("int"),
        }
        batch_counts = materialize(
            decode_pings(
                messages,
                self.agencies,
                ["route_id", "timestamp", "current_status", "vehicle_id"],
            )
            .filter("timestamp IS NOT NULL AND route_id <> ''")
            .withColumns(derived_columns)
            .groupBy(group_columns)
            .agg(*_sum_message_counts())
        )
        existing_df = self.tallies.read_matching(
            batch_counts.select(*ROUTE_WINDOW_KEY, "hour_start")
        ).drop("version")
        return (
            batch_counts.unionByName(existing_df)
            .groupBy(group_columns)
            .agg(*_sum_message_counts())
        )


def _sum_message_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("messages", "stopped_messages")]

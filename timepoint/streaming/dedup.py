"""Deduplication of the position stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timepoint.functions.clock import HOUR, floor_to
from timepoint.plans.pings import deduplicate_pings, get_identified_pings
from timepoint.schemas import REPORT_KEY
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.runner import BatchJournal, LogStreamJob
from timepoint.workspace import materialize

_PAYLOAD_SCHEMA = {
    "trip_id": "string",
    "route_id": "string",
    "stop_id": "string",
    "current_status": "string",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "bearing": "double",
}
REPORTS_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "timestamp": "bigint",
    "partition": "bigint",
    "offset": "bigint",
    **_PAYLOAD_SCHEMA,
    "hour_start": "bigint",
}


@dataclass(frozen=True, kw_only=True)
class PingDeduplicator(LogStreamJob):
    """Stores the first ping per vehicle and second, regardless of how late duplicates arrive.

    The output table also serves as the deduplication state. Each micro-batch is checked against
    the hourly partitions for its timestamps, which also makes replays idempotent.
    """

    @property
    def reports(self) -> ParquetTable:
        """The output table of deduplicated pings, partitioned by event-time hour."""
        return ParquetTable(
            self.spark, self.output, REPORTS_SCHEMA, REPORT_KEY, ["hour_start"]
        )

    def result(self) -> DataFrame:
        return self.reports.read().drop("hour_start")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        unique_pings = deduplicate_pings(
            get_identified_pings(batch_df, self.agencies, list(_PAYLOAD_SCHEMA))
        )
        unique_pings = unique_pings.withColumn(
            "hour_start", floor_to(col("timestamp"), HOUR)
        )
        self.reports.insert_missing(
            materialize(unique_pings.selectExpr(*REPORTS_SCHEMA))
        )

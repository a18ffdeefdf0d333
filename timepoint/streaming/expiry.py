"""A track point store that stays small by expiring each track shortly after it is created."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds, zeroifnull

from timepoint.plans.expiry import ExpiryRules, get_unexpired_points
from timepoint.plans.tracking import METRIC_COLUMNS, is_trackable, tracking_pings
from timepoint.schemas import REPORT_KEY
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.runner import BatchJournal, LogStreamJob
from timepoint.workspace import materialize

LIVE_POINTS_SCHEMA = {
    "agency": "string",
    "vehicle_id": "string",
    "timestamp": "bigint",
    **dict.fromkeys(METRIC_COLUMNS, "double"),
    "expires_at": "bigint",
}


@dataclass(frozen=True, kw_only=True)
class ExpiringTrackStore(LogStreamJob):
    """Stores the accepted pings of live tracks in ``output``, with no separate state tables.

    Expiry is evaluated against the latest log time across all topics. Each micro-batch rewrites the
    table without expired points, so vehicles that stop reporting are removed too.
    """

    rules: ExpiryRules = ExpiryRules()

    @property
    def points(self) -> ParquetTable:
        """The output table of track points, each expired from its ``expires_at`` second onward."""
        return ParquetTable(self.spark, self.output, LIVE_POINTS_SCHEMA, REPORT_KEY)

    def result(self) -> DataFrame:
        return self.points.read()

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        self.points.overwrite(
            journal.record(batch_df, self._points_after).filter("agency IS NOT NULL")
        )

    def _points_after(self, messages: DataFrame) -> DataFrame:
        """Return the unexpired points plus a null sentinel row, so an empty store is still journaled."""
        ((max_log_time,),) = messages.agg(
            zeroifnull(F.max(unix_seconds("logged_at")))
        ).collect()
        pings = tracking_pings(
            messages, self.agencies, extras=["speed", "bearing"]
        ).filter(is_trackable())
        points = get_unexpired_points(
            self.points.read(), materialize(pings), max_log_time, self.rules
        )
        return points.unionByName(
            self.spark.range(1).select(), allowMissingColumns=True
        )

"""The streaming pipeline from feed polls to the live map."""

from dataclasses import KW_ONLY, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from timepoint.plans.live import build_live_snapshot
from timepoint.plans.network import TRIP_ATTRIBUTES, labelled_trips
from timepoint.schemas import TRIP_KEY
from timepoint.sources.log import ParquetLog, PositionLog
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.publisher import FeedPublisher
from timepoint.streaming.tracker import LiveTracker


@dataclass(frozen=True)
class LiveMap:
    """Publishes ``polls`` to an intermediate ``log``, tracks vehicles in ``state``, and serves the map."""

    agencies: DataFrame
    _: KW_ONLY
    polls: str
    log: str
    state: str
    checkpoint: str

    def take_over(self, historical_log: str | PositionLog) -> None:
        """Bootstrap the tracking state from a log written before the first poll."""
        self._tracker(historical_log, "earlier").catch_up()

    def catch_up(self) -> None:
        """Publish new polls and update the stored tracks with their messages."""
        spark = self.agencies.sparkSession
        # Use one partition per topic to preserve message order within a poll.
        log = ParquetLog(spark, self.log, partitions_per_topic=1)
        publisher = FeedPublisher(
            spark,
            snapshots=self.polls,
            agencies=self.agencies,
            output=log,
            undecodable=f"{self.state}/undecodable",
            checkpoint=f"{self.checkpoint}/publisher",
        )
        publisher.catch_up()
        self._tracker(log, "tracker").catch_up()

    def store_labels(self, trips: DataFrame, routes: DataFrame) -> None:
        """Overwrite the map's lookup table of trips and their labels."""
        self._labels.overwrite(labelled_trips(trips, routes))

    def positions(self, as_of: datetime, city: str | None = None) -> DataFrame:
        """Build a map snapshot using only the stored state and labels."""
        vehicles = self._tracker(self.log, "tracker").vehicles(as_of)
        return build_live_snapshot(vehicles, self.agencies, self._labels.read(), city)

    @property
    def _labels(self) -> ParquetTable:
        schema = dict.fromkeys([*TRIP_KEY, *TRIP_ATTRIBUTES], "string")
        return ParquetTable(self.agencies.sparkSession, f"{self.state}/labels", schema)

    def _tracker(self, log: str | PositionLog, checkpoint_name: str) -> LiveTracker:
        return LiveTracker(
            self.agencies.sparkSession,
            log=log,
            agencies=self.agencies,
            output=f"{self.state}/vehicles",
            tracks=f"{self.state}/tracks",
            checkpoint=f"{self.checkpoint}/{checkpoint_name}",
        )

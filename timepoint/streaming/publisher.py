"""Streaming ingestion of feed polls into the position log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from timepoint.jobs.ingest import assign_log_offsets, decode_polls
from timepoint.schemas import FEED_SNAPSHOTS
from timepoint.sources.dataset import stream_parquet
from timepoint.sources.log import PositionLog, open_log
from timepoint.streaming.runner import BatchJournal, StreamJob


@dataclass(frozen=True, kw_only=True)
class FeedPublisher(StreamJob):
    """Decodes new poll files in ``snapshots`` and publishes their messages to the ``output`` log.

    Messages are journaled with their offsets, so replaying a micro-batch adds no duplicates to a Parquet
    log. Kafka assigns its own offsets, so a failure can produce duplicates there.
    """

    output: str | PositionLog
    snapshots: str
    agencies: DataFrame
    undecodable: str

    def source(self) -> DataFrame:
        return stream_parquet(self.spark, self.snapshots, FEED_SNAPSHOTS)

    def result(self) -> DataFrame:
        return open_log(self.spark, self.output).read()

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        log = open_log(self.spark, self.output)
        is_replay = journal.holds(self.spark)
        messages_with_offsets = journal.record(
            batch_df,
            lambda polls: assign_log_offsets(
                decode_polls(polls, self.agencies, self.undecodable), log
            ),
        )
        log.publish(messages_with_offsets, is_replay)

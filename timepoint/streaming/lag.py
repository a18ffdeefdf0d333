"""Monitoring of each agency's message freshness and quality at ingestion into the log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, unix_seconds, when

from timepoint.functions.clock import date_of, floor_to
from timepoint.plans.pings import decode_pings
from timepoint.plans.tracking import LIVE_RULES, is_trackable
from timepoint.streaming.runner import BatchJournal, LogStreamJob, MergeOnReadTable
from timepoint.workspace import materialize

_WINDOW_KEY_SCHEMA = {"agency": "string", "window_start": "bigint", "utc_date": "date"}
_COUNT_COLUMNS = ["messages", "untrackable", "stale", "ahead"]
_SUMS_SCHEMA = dict.fromkeys([*_COUNT_COLUMNS, "timely", "timely_lag"], "bigint")


@dataclass(frozen=True, kw_only=True)
class FeedLagMonitor(LogStreamJob):
    """Counts messages in tumbling log-time windows to diagnose vehicles missing from the live map.

    A message is ``stale`` if its timestamp is more than ``tolerance_s`` before its log time, and
    ``ahead`` if it is more than that after; ``mean_lag`` excludes both. Windows never close, so a topic
    is counted no matter how far it lags behind the others.
    """

    window_s: int = 300
    tolerance_s: int = LIVE_RULES.lease_s

    @property
    def windows(self) -> MergeOnReadTable:
        """The output table of totals, partitioned by the UTC date of the window start."""
        return self.versioned_table(
            self.output,
            _WINDOW_KEY_SCHEMA | _SUMS_SCHEMA,
            list(_WINDOW_KEY_SCHEMA),
            ["utc_date"],
        )

    def result(self) -> DataFrame:
        mean_lag = try_divide("timely_lag", "timely").alias("mean_lag")
        return self.windows.read().select(
            "agency", "window_start", *_COUNT_COLUMNS, mean_lag
        )

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        self.windows.add(
            journal.stamp(journal.record(batch_df, self._sums_of_changed_windows)),
            journal,
        )

    def _sums_of_changed_windows(self, messages: DataFrame) -> DataFrame:
        log_time = unix_seconds("logged_at")
        window_start = floor_to(log_time, self.window_s)
        lag = log_time - col("timestamp")
        timely_lag = when(F.abs(lag) <= self.tolerance_s, lag)
        new_df = materialize(
            decode_pings(
                messages, self.agencies, ["vehicle_id", "timestamp", "lat", "lon"]
            )
            .groupBy(
                "agency",
                window_start.alias("window_start"),
                date_of(window_start).alias("utc_date"),
            )
            .agg(
                count("*").alias("messages"),
                count_if(~is_trackable()).alias("untrackable"),
                count_if(lag > self.tolerance_s).alias("stale"),
                count_if(lag < -self.tolerance_s).alias("ahead"),
                count(timely_lag).alias("timely"),
                F.sum(timely_lag).alias("timely_lag"),
            )
        )
        combined_df = new_df.unionByName(
            self.windows.read_matching(new_df.select(*_WINDOW_KEY_SCHEMA)).drop(
                "version"
            )
        )
        return combined_df.groupBy(*_WINDOW_KEY_SCHEMA).agg(
            *(F.sum(name).alias(name) for name in _SUMS_SCHEMA)
        )

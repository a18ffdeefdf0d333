"""Shared query inputs and default dates."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timepoint.operators.partitioning import PartitionedRows, spread
from timepoint.plans import delays, live, network, pings, tracking
from timepoint.schemas import MESSAGE_KEY
from timepoint.sources.dataset import Dataset
from timepoint.streaming.tracker import LiveTracker

# The defaults match the sample dataset, whose archive ends on 2024-03-09 and whose log ends two
# days later.
ROLLUP_TIME = datetime(2024, 3, 8, 9, tzinfo=UTC)
REPORT_TIME = datetime(2024, 3, 9, 9, tzinfo=UTC)
LOG_MIDDLE = datetime(2024, 3, 10, 14, tzinfo=UTC)
LOG_LAST_NIGHT = datetime(2024, 3, 11, 2, tzinfo=UTC)
LOG_END = datetime(2024, 3, 11, 14, tzinfo=UTC)
MONTH_START = date(2024, 3, 1)
WEEK_START = date(2024, 3, 2)
WEEK_END = date(2024, 3, 8)


class QueryInputs(Dataset):
    """A dataset's tables and the cleaned DataFrames shared across queries."""

    def messages(self) -> DataFrame:
        """Return the position log, partitioned for parallel parsing."""
        return spread(self["position_log"], *MESSAGE_KEY)

    def reports(self, columns: Sequence[str]) -> DataFrame:
        """Return pings deduplicated by vehicle and second, with the additional ping ``columns``."""
        return pings.deduplicate_pings(
            pings.get_identified_pings(self.messages(), self["agencies"], columns)
        )

    def tracking_pings(
        self, extras: Sequence[str] = tracking.EXTRA_COLUMNS
    ) -> DataFrame:
        """Return all pings with the columns required by the movement filter, plus any ``extras``."""
        return tracking.tracking_pings(self.messages(), self["agencies"], extras)

    def vehicles(
        self, as_of: datetime, tracker: LiveTracker | None = None
    ) -> DataFrame:
        """Return each vehicle's state and trail at ``as_of``, from ``tracker`` or by replaying the log."""
        if tracker is not None:
            return tracker.vehicles(as_of)
        logged_pings = self.tracking_pings().filter(col("logged_at") <= as_of)
        return live.vehicles_as_of(tracking.build_track_points(logged_pings), as_of)

    def logged_facts(self) -> DataFrame:
        """Build one delay fact per arrival in the log."""
        return delays.build_delay_facts(
            self.messages(), self["agencies"], self["stop_times"]
        )

    @cached_property
    def _archive(self) -> PartitionedRows:
        return delays.repartition_facts(self["delay_archive"])

    @property
    def archive_tasks(self) -> int:
        """The number of tasks used to sort the fact archive."""
        return self._archive.tasks

    @property
    def run_tasks(self) -> int | None:
        """The number of tasks used to sort trip runs, or ``None`` if each trip is already in one partition."""
        return self._archive.tasks if self._archive.split else None

    def archived_facts(self) -> DataFrame:
        """Return the fact archive, including duplicates, in bounded partitions that colocate each arrival's rows."""
        return self._archive.rows

    def arrivals(self, time_texts: bool = False) -> DataFrame:
        """Return the fact archive deduplicated by arrival, dropping time string columns unless ``time_texts`` is set."""
        facts = self.archived_facts()
        return delays.deduplicate_arrivals(
            facts if time_texts else facts.drop(*delays.TIME_STRING_COLUMNS)
        )

    def release_files(self) -> DataFrame:
        """Return the raw timetable files, partitioned for parallel parsing."""
        return spread(self["schedule_files"], "file_id")

    def snapshots(self) -> DataFrame:
        """Return the raw feed snapshots, partitioned for parallel decoding."""
        return spread(self["feed_snapshots"], "snapshot_id")

    def labelled_trips(self) -> DataFrame:
        """Return trips on known routes with their labels."""
        return network.labelled_trips(self["trips"], self["routes"])

"""Pipeline orchestration under one root directory, where each job reads the output of its upstream job."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from timepoint.functions.clock import HOUR, epoch_seconds
from timepoint.jobs import delays, exports, ingest, summaries, timetable
from timepoint.plans import live, network, reports
from timepoint.plans.delays import deduplicate_arrivals, repartition_facts
from timepoint.queries.catalog import QUERIES
from timepoint.schemas import FACTS, to_ddl
from timepoint.sources.dataset import Dataset
from timepoint.sources.gtfs import RELEASE_COLUMNS, parse_release_files
from timepoint.sources.log import PositionLog
from timepoint.sources.network_store import NetworkStore
from timepoint.sources.summaries import (
    AGENCY_LEVEL,
    ROUTE_LEVEL,
    STOP_LEVEL,
    SummaryStore,
)
from timepoint.streaming.activity import RouteActivityStream
from timepoint.streaming.dedup import PingDeduplicator
from timepoint.streaming.delays import (
    AgencySummaryStream,
    RouteDelayStream,
    DelayFactStream,
    TimetableStreamJob,
)
from timepoint.streaming.lag import FeedLagMonitor
from timepoint.streaming.publisher import FeedPublisher
from timepoint.streaming.runner import StreamJob
from timepoint.streaming.sessions import VehicleSessionStream
from timepoint.streaming.stalls import StallAlertStream
from timepoint.streaming.tracker import LiveTracker
from timepoint.workspace import scratch_scope

STREAM_JOBS = {
    "tracker": LiveTracker,
    "reports": PingDeduplicator,
    "delay-facts": DelayFactStream,
    "delay-board": RouteDelayStream,
    "route-activity": RouteActivityStream,
    "sessions": VehicleSessionStream,
    "stalls": StallAlertStream,
    "feed-lag": FeedLagMonitor,
    "agency-summary": AgencySummaryStream,
}


@dataclass(frozen=True)
class Warehouse:
    """A deployment with input tables in ``data``, a position log, a summary store and other data under ``root``.

    If the dataset includes an offset ledger and a delay archive, processing resumes from them.
    """

    data: Dataset
    root: str
    log: PositionLog
    store: SummaryStore

    @property
    def network(self) -> NetworkStore:
        """The active static tables, which default to the dataset's until a release is loaded."""
        return NetworkStore(self.data, f"{self.root}/network")

    def publish_feeds(self, interval: str | None = None) -> None:
        """Decode the dataset's new feed snapshots and publish them to the log, once or at an interval."""
        publisher = FeedPublisher(
            self.data.spark,
            snapshots=self.data.path("feed_snapshots"),
            agencies=self.data["agencies"],
            output=self.log,
            undecodable=f"{self.root}/undecodable_snapshots",
            checkpoint=f"{self.root}/checkpoints/publisher",
        )
        publisher.start(interval).awaitTermination()

    def quarantine(self) -> None:
        """Split the log into clean pings and quarantined invalid messages."""
        output_paths = f"{self.root}/clean_pings", f"{self.root}/quarantine"
        ingest.quarantine_messages(
            self.log.read(), self.data["agencies"], *output_paths
        )

    @scratch_scope()
    def load_gtfs(self, folder: str, of_agency: str, now: datetime) -> None:
        """Deploy an extracted GTFS feed as an agency's release at the given time."""
        folder_name = folder.rstrip("/").rpartition("/")[2]
        release_rows = [(of_agency, epoch_seconds(now), now, folder_name)]
        releases = self.data.spark.createDataFrame(
            release_rows, f"{to_ddl(RELEASE_COLUMNS)}, folder string"
        )
        timetable.deploy_release_folders(releases, folder, self.network)

    @scratch_scope()
    def merge_releases(self) -> None:
        """Deploy the dataset's timetable releases."""
        timetable.deploy_releases(
            partial(parse_release_files, self.data["schedule_files"]), self.network
        )

    def hourly_delays(self, now: datetime) -> None:
        """Compute delay facts from unprocessed messages, using the epoch hour as the run ID."""
        job = self._hourly_job()
        ledger = delays.offsets_table(self.data.spark, job.ledger)
        if not ledger.exists() and self.data.has("offset_ledger"):
            ledger.append(self.data["offset_ledger"])
        job.run(epoch_seconds(now) // HOUR, now)

    def daily_rollup(self, now: datetime, lag_days: int = 1) -> None:
        """Compute summaries for each agency's previous local day, or an earlier day."""
        summaries.roll_up_day(
            self._facts(), self.data["agencies"], self.store, now, lag_days
        )

    def backfill_summaries(self) -> None:
        """Compute summaries for every stored day that does not have one yet."""
        summaries.backfill_summaries(repartition_facts(self._facts()).rows, self.store)

    @scratch_scope()
    def refresh_summaries(self, since: date) -> None:
        """Recompute summaries from the given date onward to include late-arriving or rebuilt facts."""
        facts = repartition_facts(self._facts().filter(col("day") >= since)).rows
        self.store.replace_days(summaries.compute_summaries(facts))

    def backfill_delays(self) -> None:
        """Rebuild delay facts from the entire retained log. Subsequent summaries and exports include them."""
        stop_times = self.network.current()["stop_times"]
        delays.backfill_delays(
            self.log.read(),
            self.data["agencies"],
            stop_times,
            f"{self.root}/backfilled",
        )

    def compact_facts(self) -> None:
        """Deduplicate all facts to one row per arrival and write them to the ``compacted`` directory."""
        delays.compact_archive(
            repartition_facts(self._facts()).rows, f"{self.root}/compacted"
        )

    @scratch_scope()
    def restate_delays(self) -> None:
        """Restate summaries using the dataset's releases and write the facts to the ``restated`` directory."""
        release_stop_times = parse_release_files(
            self.data["schedule_files"], "stop_times"
        )
        facts = repartition_facts(self._facts()).rows
        output_path = f"{self.root}/restated"
        summaries.restate_archive(
            facts, release_stop_times, self.data["agencies"], output_path, self.store
        )

    def export_arrivals(self, file_format: str = "parquet") -> None:
        """Export all stored arrivals with human-readable labels."""
        static_tables = self.network.current()
        dimensions = (static_tables[name] for name in ("stops", "routes", "trips"))
        labelled = exports.label_arrivals(
            deduplicate_arrivals(repartition_facts(self._facts()).rows), *dimensions
        )
        exports.export_arrivals(labelled, f"{self.root}/export", file_format)

    def stream_job(self, name: str) -> StreamJob:
        """Create the named job from ``STREAM_JOBS``, with its output and checkpoint under ``root``."""
        job_cls = STREAM_JOBS[name]
        job_kwargs = {
            "output": f"{self.root}/streams/{name}",
            "checkpoint": f"{self.root}/checkpoints/{name}",
        }
        if job_cls is AgencySummaryStream:
            return job_cls(
                self.data.spark, archive=self._hourly_job().output, **job_kwargs
            )
        if job_cls is LiveTracker:
            job_kwargs["tracks"] = f"{self.root}/streams/tracks"
        if issubclass(job_cls, TimetableStreamJob):
            job_kwargs["timetable"] = self.network
        return job_cls(
            self.data.spark, log=self.log, agencies=self.data["agencies"], **job_kwargs
        )

    def stream(self, name: str, interval: str | None = None) -> None:
        """Run a streaming job until all available data is processed, or indefinitely if an interval is given."""
        self.stream_job(name).start(interval).awaitTermination()

    def positions(self, now: datetime, city: str | None = None) -> DataFrame:
        """Return a live map snapshot built from the tracker stream's output."""
        vehicles = self.stream_job("tracker").vehicles(now)
        trips = _get_labelled_trips(self.network.current())
        return live.build_live_snapshot(vehicles, self.data["agencies"], trips, city)

    def stop_heatmap(self, end_date: date, city: str | None = None) -> DataFrame:
        """Return each stop's delay for the week, mapped to a colour scale."""
        return reports.stop_heatmap(self._typical_stops(end_date, city))

    def stop_ranking(self, end_date: date, city: str | None = None) -> DataFrame:
        """Return the stops with the highest and lowest delays for the week."""
        return reports.stop_ranking(self._typical_stops(end_date, city))

    def route_ranking(self, end_date: date, city: str | None = None) -> DataFrame:
        """Return the routes with the highest and lowest delays for the week."""
        daily_stats = self.store.read(ROUTE_LEVEL)
        static_tables = self.network.current()
        trips = _get_labelled_trips(static_tables)
        return reports.route_ranking(
            daily_stats,
            self.data["agencies"],
            trips,
            static_tables["shapes"],
            end_date,
            city,
        )

    def agency_history(self, end_date: date, agency: str | None = None) -> DataFrame:
        """Return daily on-time performance for the week."""
        return reports.agency_history(self.store.read(AGENCY_LEVEL), end_date, agency)

    def available_dates(self, now: datetime) -> DataFrame:
        """Return the dates for which reports are available."""
        return reports.available_dates(
            self.store.read(AGENCY_LEVEL), self.data["agencies"], now
        )

    def query(self, query: str) -> DataFrame:
        """Run a named catalog query against the dataset, using its default dates."""
        return QUERIES[query](self.data.spark, self.data.folder)

    def _hourly_job(self) -> delays.HourlyDelayJob:
        return delays.HourlyDelayJob(
            self.data.spark,
            log=self.log,
            agencies=self.data.path("agencies"),
            timetable=self.network,
            ledger=f"{self.root}/offset_ledger",
            output=f"{self.root}/facts",
        )

    def _facts(self) -> DataFrame:
        backfill_table = delays.fact_table(self.data.spark, f"{self.root}/backfilled")
        facts = (
            self._hourly_job()
            .facts.read()
            .select(*FACTS)
            .unionByName(backfill_table.read())
        )
        return (
            facts.unionByName(self.data["delay_archive"])
            if self.data.has("delay_archive")
            else facts
        )

    def _typical_stops(self, end_date: date, city: str | None) -> DataFrame:
        daily_stats = self.store.read(STOP_LEVEL)
        stops = self.network.current()["stops"]
        return reports.get_non_outlier_stops(
            daily_stats, self.data["agencies"], stops, end_date, city
        )


def _get_labelled_trips(static_tables: Dataset) -> DataFrame:
    return network.labelled_trips(static_tables["trips"], static_tables["routes"])

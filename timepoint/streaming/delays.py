"""Streaming jobs for delay facts, the live delay board and the daily agency summary."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    var_pop,
)

from timepoint.functions.clock import date_of, floor_to, local_date
from timepoint.jobs.delays import AGENCY_DAY_COLUMNS, fact_table
from timepoint.operators.partitioning import prune_scan, spread
from timepoint.plans import delays
from timepoint.plans.delays import FACT_DEDUP_ORDER, TIME_STRING_COLUMNS
from timepoint.plans.trends import LATE_THRESHOLD_S, filter_measured_route_arrivals
from timepoint.schemas import ARRIVAL_KEY, FACTS, ROUTE_WINDOW_KEY, TRIP_KEY
from timepoint.sources.dataset import stream_parquet
from timepoint.sources.network_store import NetworkStore, read_timetable
from timepoint.sources.summaries import AGENCY_LEVEL
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.runner import (
    BatchJournal,
    LogStreamJob,
    MergeOnReadTable,
    StreamJob,
)
from timepoint.workspace import materialize

DELAY_WINDOWS_SCHEMA = {
    "agency": "string",
    "route_id": "string",
    "window_start": "bigint",
    "arrivals": "bigint",
    "mean_delay": "double",
    "max_delay": "double",
    "late": "bigint",
    "utc_date": "date",
}
AGENCY_DAILY_SCHEMA = {
    **AGENCY_LEVEL.key,
    "arrivals": "bigint",
    **AGENCY_LEVEL.measures,
}

_COUNTED_FACTS_SCHEMA = {
    name: dtype for name, dtype in FACTS.items() if name not in TIME_STRING_COLUMNS
}
_TRIP_DAY_KEY_SCHEMA = {"agency": "string", "day": "date", "trip_id": "string"}
_MOMENTS_SCHEMA = {
    "arrivals": "bigint",
    "measured": "bigint",
    "mean": "double",
    "variance": "double",
}


@dataclass(frozen=True, kw_only=True)
class TimetableStreamJob(LogStreamJob):
    """Base class for jobs that join pings to the stop times in ``timetable``.

    Stop times are reloaded for each micro-batch, so a new release takes effect without a restart.
    """

    timetable: str | NetworkStore

    def facts_of(self, messages: DataFrame) -> DataFrame:
        """Compute one delay fact per arrival, pruning the timetable scan to the arrivals' trips."""
        arrivals = materialize(
            delays.get_first_arrivals(delays.get_stopped_pings(messages, self.agencies))
        )
        stop_times = prune_scan(
            read_timetable(self.spark, self.timetable), arrivals.select(TRIP_KEY)
        )
        return delays.compute_arrival_delays(arrivals, stop_times)

    def earliest_facts(self, path: str) -> MergeOnReadTable:
        """Return a merge-on-read fact table that keeps the earliest record per arrival."""
        return MergeOnReadTable(
            fact_table(self.spark, path), FACT_DEDUP_ORDER, self.compact_every
        )


@dataclass(frozen=True, kw_only=True)
class DelayFactStream(TimetableStreamJob):
    """Maintains one fact per arrival, correcting it when an earlier ping arrives out of order.

    Keeping the earliest record makes merging a micro-batch idempotent.
    """

    def result(self) -> DataFrame:
        return self.earliest_facts(self.output).read()

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        self.earliest_facts(self.output).add(self.facts_of(batch_df), journal)


@dataclass(frozen=True, kw_only=True)
class RouteDelayStream(TimetableStreamJob):
    """Aggregates the delays of deduplicated arrivals per route over sliding windows.

    A correction can move an arrival to other windows, and a streaming aggregation cannot retract it.
    The windows of both the old and the new record are therefore recomputed from the stored facts.
    """

    window_s: int = 900
    slide_s: int = 300

    @property
    def windows(self) -> MergeOnReadTable:
        """The output table, partitioned by UTC window start date. Fully retracted windows have 0 arrivals."""
        return self.versioned_table(
            self.output, DELAY_WINDOWS_SCHEMA, ROUTE_WINDOW_KEY, ["utc_date"]
        )

    @property
    def facts(self) -> MergeOnReadTable:
        """The state table of arrivals processed so far."""
        return self.earliest_facts(self.state_path("facts"))

    def result(self) -> DataFrame:
        return self.windows.read().filter("arrivals > 0").drop("utc_date", "version")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        facts = journal.record(batch_df, self._new_and_rival_facts)
        self.facts.add(facts.filter("is_new"), journal)
        changed_df = materialize(
            self._into_windows(facts).select(*ROUTE_WINDOW_KEY, "utc_date").distinct()
        )
        window_stats = (
            changed_df.join(
                self._into_windows(self._facts_around(changed_df)),
                changed_df.columns,
                "left",
            )
            .groupBy(changed_df.columns)
            .agg(
                count("delay_seconds").alias("arrivals"),
                avg("delay_seconds").alias("mean_delay"),
                F.max("delay_seconds").alias("max_delay"),
                count_if(col("delay_seconds") > LATE_THRESHOLD_S).alias("late"),
            )
        )
        self.windows.add(journal.stamp(window_stats), journal)

    def _new_and_rival_facts(self, messages: DataFrame) -> DataFrame:
        new_df = materialize(self.facts_of(messages).withColumn("is_new", lit(True)))
        return new_df.unionByName(
            self.facts.read_matching(new_df.select(ARRIVAL_KEY)),
            allowMissingColumns=True,
        )

    def _facts_around(self, windows: DataFrame) -> DataFrame:
        """Read the arrivals with any record in ``windows``, without shuffling entire day partitions."""
        records = self.facts.records.read_partitions_of(self._local_days(windows))
        window_facts = prune_scan(
            self._into_windows(records), windows.select(ROUTE_WINDOW_KEY)
        )
        return self.facts.read_matching(
            materialize(window_facts.select(ARRIVAL_KEY).distinct())
        )

    def _into_windows(self, facts: DataFrame) -> DataFrame:
        timestamp = col("timestamp")
        first_start = floor_to(timestamp - self.window_s, self.slide_s) + self.slide_s
        return (
            filter_measured_route_arrivals(facts)
            .withColumn(
                "window_start",
                explode(sequence(first_start, timestamp, lit(self.slide_s))),
            )
            .withColumn("utc_date", date_of(col("window_start")))
        )

    def _local_days(self, windows: DataFrame) -> DataFrame:
        window_bounds = array("window_start", col("window_start") + (self.window_s - 1))
        return (
            windows.join(self.agencies, "agency")
            .withColumn("end", explode(window_bounds))
            .select("agency", local_date(col("end"), col("timezone")).alias("day"))
        )


@dataclass(frozen=True, kw_only=True)
class AgencySummaryStream(StreamJob):
    """Updates the daily agency summary as files land in the fact table at ``archive``.

    Only the trips affected by a file are recomputed. Daily statistics are then pooled from per-trip aggregates.
    """

    archive: str
    files_per_batch: int | None = None

    @property
    def summary(self) -> MergeOnReadTable:
        """The output table, with one row per agency and date."""
        return self.versioned_table(
            self.output, AGENCY_DAILY_SCHEMA, list(AGENCY_LEVEL.key), ["agency"]
        )

    @property
    def arrivals(self) -> MergeOnReadTable:
        """The state table of arrivals processed so far."""
        table = ParquetTable(
            self.spark,
            self.state_path("arrivals"),
            _COUNTED_FACTS_SCHEMA,
            ARRIVAL_KEY,
            ["day"],
        )
        precedence = [
            name for name in FACT_DEDUP_ORDER if name in _COUNTED_FACTS_SCHEMA
        ]
        return MergeOnReadTable(table, precedence, self.compact_every)

    @property
    def trips(self) -> MergeOnReadTable:
        """The state table of delay count, mean and variance per trip and day."""
        return self.versioned_table(
            self.state_path("trips"),
            _TRIP_DAY_KEY_SCHEMA | _MOMENTS_SCHEMA,
            list(_TRIP_DAY_KEY_SCHEMA),
            ["day"],
        )

    def source(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.archive, _COUNTED_FACTS_SCHEMA, self.files_per_batch
        )

    def result(self) -> DataFrame:
        return self.summary.read().drop("version")

    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        new_df = delays.filter_dated_facts(batch_df)
        self.arrivals.add(self.arrivals.settle(spread(new_df, *ARRIVAL_KEY)), journal)
        trip_keys = materialize(new_df.select(*_TRIP_DAY_KEY_SCHEMA).distinct())
        trip_stats = (
            self.arrivals.read_matching(trip_keys)
            .groupBy(*_TRIP_DAY_KEY_SCHEMA)
            .agg(
                count("*"),
                count("delay_seconds"),
                avg("delay_seconds"),
                var_pop("delay_seconds"),
            )
        )
        self.trips.add(
            journal.stamp(trip_stats.toDF(*_TRIP_DAY_KEY_SCHEMA, *_MOMENTS_SCHEMA)),
            journal,
        )
        daily_stats = _pool_daily_stats(
            materialize(self.trips.read_matching(trip_keys.select(AGENCY_DAY_COLUMNS)))
        )
        self.summary.add(journal.stamp(daily_stats), journal)


def _pool_daily_stats(trip_stats: DataFrame) -> DataFrame:
    """Aggregate trip statistics by agency and day, combining within-trip and between-trip variance."""
    mean_delay = expr("try_divide(sum(measured * mean), sum(measured)) AS mean_delay")
    sum_of_squares = "sum(measured * (variance + pow(mean - mean_delay, 2)))"
    return (
        trip_stats.join(
            materialize(trip_stats.groupBy(AGENCY_DAY_COLUMNS).agg(mean_delay)),
            AGENCY_DAY_COLUMNS,
        )
        .groupBy("agency", col("day").alias("date"), "mean_delay")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            count("*").alias("total_trips"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(measured) - 1)) AS std_delay"),
        )
    )

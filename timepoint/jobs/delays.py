"""The hourly delay job and maintenance jobs for its fact table."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, lit

from timepoint import schemas
from timepoint.plans import offsets
from timepoint.plans.delays import (
    PING_DEDUP_ORDER,
    build_delay_facts,
    deduplicate_arrivals_with_counts,
)
from timepoint.schemas import ARRIVAL_KEY, FACTS
from timepoint.sources.dataset import read_parquet
from timepoint.sources.log import PositionLog, open_log
from timepoint.sources.network_store import NetworkStore, read_timetable
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import run_concurrently, materialize_and_count, scratch_scope

logger = logging.getLogger(__name__)

AGENCY_DAY_COLUMNS = ["agency", "day"]


def fact_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the fact table at ``path``, with one row per arrival."""
    return ParquetTable(spark, path, FACTS, ARRIVAL_KEY, AGENCY_DAY_COLUMNS)


def offsets_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the offset ledger, partitioned by job type so commits from different jobs never conflict."""
    return ParquetTable(
        spark, path, schemas.OFFSET_LEDGER, offsets.LEDGER_KEY, ["job_type"]
    )


def commit_offsets(
    ledger: ParquetTable,
    offset_ranges: DataFrame,
    now: datetime,
    job_type: str = offsets.HOURLY_JOB,
) -> None:
    """Commit the offset ranges a job has consumed. Skip the write if they contain no messages."""
    updates = offsets.build_ledger_updates(offset_ranges, now, job_type)
    if not updates.isEmpty():
        ledger.upsert(updates)


@dataclass(frozen=True)
class HourlyDelayJob:
    """Incremental job that builds delay facts from messages logged since the last run.

    All fields except ``spark`` are storage locations. Facts with a null delay stay in ``output`` and
    are also written to ``<output>_null_delays``.

    Offsets are committed only after the facts are written, so a failure loses no data. Each fact stores
    its run number, so retrying a failed run with the same number inserts only the missing rows.
    """

    spark: SparkSession
    log: str | PositionLog
    agencies: str
    timetable: str | NetworkStore
    ledger: str
    output: str

    @property
    def facts(self) -> ParquetTable:
        """The table of facts from all runs."""
        return self._run_table(self.output, AGENCY_DAY_COLUMNS)

    @property
    def null_delays(self) -> ParquetTable:
        """The table of facts with a null delay."""
        return self._run_table(f"{self.output.rstrip('/')}_null_delays", ["run"])

    @scratch_scope()
    def run(
        self, run_number: int, now: datetime, logged_before: datetime | None = None
    ) -> None:
        """Process unread messages, with ``logged_before`` as an optional cutoff, and commit the offsets."""
        offset_ranges = self.write_facts(run_number, logged_before)
        commit_offsets(offsets_table(self.spark, self.ledger), offset_ranges, now)

    def write_facts(
        self, run_number: int, logged_before: datetime | None = None
    ) -> DataFrame:
        """Write a run's facts without committing offsets, and return the offset ranges processed."""
        log = open_log(self.spark, self.log)
        agencies = read_parquet(self.spark, self.agencies, schemas.AGENCIES)
        stop_times = read_timetable(self.spark, self.timetable)
        committed = offsets_table(self.spark, self.ledger).read()
        unread = log.read_from(
            offsets.saved_offsets(committed).withColumnRenamed(
                "next_offset", "start_offset"
            )
        )
        # Materialize the ranges to pin their end offsets; later messages are left for the next run.
        offset_ranges, pending_range_count = materialize_and_count(
            offsets.get_unread_ranges(
                unread, committed, agencies, logged_before=logged_before
            ),
            col("pending") > 0,
        )
        if not pending_range_count:
            logger.info("run %d found no new messages", run_number)
            return offset_ranges

        messages = log.read_ranges(offset_ranges.filter("pending > 0"))
        facts = build_delay_facts(messages, agencies, stop_times, one_per_arrival=False)
        has_null_delay = isnull("delay_seconds")
        facts, null_count = materialize_and_count(
            facts.withColumn("run", lit(run_number)), has_null_delay
        )
        # The run number is part of the key, so only an earlier attempt at this run can have written these facts.
        run_filter = col("run") == run_number
        write_tasks = [partial(self._store_facts, facts, run_filter)]
        if null_count:
            logger.warning(
                "%d facts have no delay; they are listed in %s",
                null_count,
                self.null_delays.path,
            )
            existing_nulls = self.null_delays.read().filter(run_filter)
            write_tasks.append(
                partial(
                    self.null_delays.insert_missing,
                    facts.filter(has_null_delay),
                    existing_nulls,
                )
            )
        run_concurrently(self.spark, *write_tasks)
        return offset_ranges

    def _store_facts(self, facts: DataFrame, run_filter: Column) -> None:
        """Insert missing facts. A first attempt has no existing rows, so it needs no join."""
        existing = self.facts.read_partitions_of(facts).filter(run_filter)
        self.facts.insert_missing(
            facts, existing if existing.limit(1).count() else existing.limit(0)
        )

    def _run_table(self, path: str, partition_by: list[str]) -> ParquetTable:
        key_columns = [*ARRIVAL_KEY, *PING_DEDUP_ORDER, "arrival_time", "run"]
        return ParquetTable(
            self.spark, path, {**FACTS, "run": "int"}, key_columns, partition_by
        )


def deduplicate_arrivals_across_runs(facts: DataFrame) -> DataFrame:
    """Return the earliest record per arrival in the hourly job's table, with its first run and run count."""
    earliest_delay = (
        "min_by(delay_seconds, struct(timestamp, delay_seconds IS NULL, delay_seconds))"
    )
    return facts.groupBy(ARRIVAL_KEY).agg(
        F.min("timestamp").alias("timestamp"),
        expr(earliest_delay).alias("delay_seconds"),
        F.min("run").alias("first_run"),
        count_distinct("run").cast("int").alias("runs"),
    )


def backfill_delays(
    messages: DataFrame, agencies: DataFrame, stop_times: DataFrame, output: str
) -> ParquetTable:
    """Rebuild the (agency, day) fact partitions covered by the messages, leaving other partitions unchanged."""
    table = fact_table(messages.sparkSession, output)
    table.overwrite_partitions(build_delay_facts(messages, agencies, stop_times))
    return table


def compact_archive(facts: DataFrame, output: str) -> ParquetTable:
    """Deduplicate arrivals, add a ``copies`` count and overwrite their (agency, day) partitions in ``output``.

    ``output`` may be the table that ``facts`` reads from.
    """
    schema = {**FACTS, "copies": "bigint"}
    table = ParquetTable(
        facts.sparkSession, output, schema, ARRIVAL_KEY, AGENCY_DAY_COLUMNS
    )
    table.overwrite_partitions(deduplicate_arrivals_with_counts(facts))
    return table

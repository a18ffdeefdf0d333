"""Queries that compute, repair and publish delay facts.

Written data is temporary and lasts until the process exits, unless an ``output`` path is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.functions.clock import epoch_seconds
from timepoint.jobs import delays as jobs
from timepoint.jobs import exports
from timepoint.jobs.summaries import restate_archive
from timepoint.plans import delays
from timepoint.plans.timetable import interpolate_call_times, has_call_key
from timepoint.queries.inputs import LOG_END, LOG_LAST_NIGHT, LOG_MIDDLE, QueryInputs
from timepoint.schemas import ARRIVAL_KEY
from timepoint.sources.gtfs import parse_release_files
from timepoint.sources.summaries import ParquetSummaryStore
from timepoint.workspace import allocate_temp_path


def hourly_delay_job(
    spark: SparkSession, data_dir: str, now: datetime = LOG_END
) -> DataFrame:
    """Run the hourly job from the committed offsets and return the facts it wrote."""
    job = _create_job_with_ledger_copy(QueryInputs(spark, data_dir))
    job.run(1, now)
    return job.facts.read().drop("run")


def delay_job_restart(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, datetime, datetime] = (
        LOG_MIDDLE,
        LOG_LAST_NIGHT,
        LOG_END,
    ),
    output: str | None = None,
) -> DataFrame:
    """Simulate failure recovery over three runs; the second stops before committing offsets and is retried.

    All runs commit with the last of ``run_times``, so the final ledger under ``output`` matches a single run's.
    """
    job = _create_job_with_ledger_copy(QueryInputs(spark, data_dir), output)
    first_cutoff, second_cutoff, commit_time = run_times
    job.run(1, commit_time, logged_before=first_cutoff)
    job.write_facts(2, logged_before=second_cutoff)
    job.run(2, commit_time, logged_before=second_cutoff)
    job.run(3, commit_time)
    return jobs.deduplicate_arrivals_across_runs(job.facts.read())


def delay_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill one fact per arrival from the entire retained log."""
    data = QueryInputs(spark, data_dir)
    output_dir = output or allocate_temp_path(spark, "facts")
    return jobs.backfill_delays(
        data.messages(), data["agencies"], data["stop_times"], output_dir
    ).read()


def delay_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute archived delays against the timetable release in effect at the time and write the corrections."""
    data = QueryInputs(spark, data_dir)
    output_dir = output or allocate_temp_path(spark, "restated")
    release_stop_times = parse_release_files(data.release_files(), "stop_times")
    store = ParquetSummaryStore(spark, f"{output_dir}/summaries")
    return restate_archive(
        data.archived_facts(),
        release_stop_times,
        data["agencies"],
        f"{output_dir}/facts",
        store,
    )


def first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's first observed arrival at each stop, including unscheduled trips."""
    data = QueryInputs(spark, data_dir)
    stopped_pings = delays.get_stopped_pings(data.messages(), data["agencies"]).filter(
        has_call_key()
    )
    return delays.get_first_arrivals(stopped_pings).select(
        *ARRIVAL_KEY, *delays.PING_DEDUP_ORDER
    )


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive, keeping the earliest record per arrival."""
    facts = QueryInputs(spark, data_dir).archived_facts()
    return jobs.compact_archive(
        facts, output or allocate_temp_path(spark, "compacted")
    ).read()


def null_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived facts with a null delay and the reason for each."""
    return delays.null_delays(QueryInputs(spark, data_dir)["delay_archive"])


def unmatched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stopped pings with no scheduled time, which indicate a stale timetable or a faulty feed."""
    data = QueryInputs(spark, data_dir)
    stopped_pings = delays.get_stopped_pings(data.messages(), data["agencies"])
    return delays.find_unmatched_pings(stopped_pings, data["stop_times"])


def inferred_stop_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate times and delays at stops that vehicles passed without sending a stopped ping."""
    data = QueryInputs(spark, data_dir)
    reports = data.reports(["trip_id", "current_stop_sequence", "current_status"])
    stopped_pings = delays.get_stopped_pings(data.messages(), data["agencies"])
    return delays.infer_passed_stop_delays(
        reports, stopped_pings, interpolate_call_times(data["stop_times"])
    )


def downstream_arrival_estimates(
    spark: SparkSession, data_dir: str, as_of: datetime = LOG_END
) -> DataFrame:
    """Estimate arrival times at each active trip's remaining stops, assuming a constant delay."""
    data = QueryInputs(spark, data_dir)
    calls = interpolate_call_times(data["stop_times"])
    return delays.estimate_downstream_arrivals(
        data.logged_facts(), calls, epoch_seconds(as_of)
    )


def arrival_dataset_export(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Export every arrival with readable labels, and return the rows read back from the files."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "export")
    arrivals = data.arrivals(time_texts=True)
    labelled_arrivals = exports.label_arrivals(
        arrivals, data["stops"], data["routes"], data["trips"]
    )
    exports.export_arrivals(labelled_arrivals, output_dir, file_format)
    return exports.read_exported_arrivals(spark, output_dir, file_format)


def _create_job_with_ledger_copy(
    data: QueryInputs, output: str | None = None
) -> jobs.HourlyDelayJob:
    output_dir = output or allocate_temp_path(data.spark, "hourly")
    jobs.offsets_table(data.spark, f"{output_dir}/ledger").overwrite(
        data["offset_ledger"]
    )
    return jobs.HourlyDelayJob(
        data.spark,
        log=data.path("position_log"),
        agencies=data.path("agencies"),
        timetable=data.path("stop_times"),
        ledger=f"{output_dir}/ledger",
        output=f"{output_dir}/facts",
    )

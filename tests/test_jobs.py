"""Tests for batch job output, including failure recovery and idempotent reruns."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    AGENCY,
    DAY,
    MORNING_EPOCH_S,
    make_fact,
    make_df,
    make_log_rows,
    utc_datetime,
    stopped_ping_json,
    write_dataset,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, written_plans
from timepoint import schemas
from timepoint.jobs import delays, exports, ingest, timetable
from timepoint.plans.tracking import pair_coordinates
from timepoint.queries.delays import arrival_dataset_export, delay_job_restart
from timepoint.queries.inputs import LOG_END, LOG_MIDDLE
from timepoint.sources.dataset import Dataset
from timepoint.sources.network_store import IncompleteTimetableError
from timepoint.sources.tables import ParquetTable

STOP_TIMES = [
    ("A", "t", "s1", 1, "08:00:00"),
    ("A", "t", "s2", 2, "bad"),
    ("A", "t", "s3", 3, "08:10:00"),
]
NOW = utc_datetime(MORNING_EPOCH_S + 3_600)


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


class TestHourlyJob:
    @pytest.fixture
    def job(self, spark, tmp_path):
        data = Dataset(spark, write_dataset(tmp_path / "data", stop_times=STOP_TIMES))
        log, ledger, output = (
            str(tmp_path / name) for name in ("log", "ledger", "facts")
        )
        agencies = data.path("agencies")
        stop_times = data.path("stop_times")
        job = delays.HourlyDelayJob(spark, log, agencies, stop_times, ledger, output)
        first_stop_pings = stopped_ping_json(MORNING_EPOCH_S + 90), stopped_ping_json(
            MORNING_EPOCH_S + 30
        )
        self.append(
            job, 0, *first_stop_pings, stopped_ping_json(MORNING_EPOCH_S, "s2", 2)
        )
        return job

    def append(self, job, first_offset, *values):
        messages = make_df(
            job.spark, schemas.POSITION_LOG, make_log_rows(values, first_offset)
        )
        messages.write.parquet(job.log, "append")

    def saved_offsets(self, job):
        return [
            row.next_offset
            for row in delays.offsets_table(job.spark, job.ledger).read().collect()
        ]

    def test_run_without_new_messages_is_a_noop(self, job, tmp_path):
        job.run(1, NOW)
        assert_rows_equal(
            job.facts.read().select("stop_id", "delay_seconds"),
            [("s1", 30.0), ("s2", None)],
        )
        assert_rows_equal(job.null_delays.read().select("stop_id"), [("s2",)])
        assert (tmp_path / "facts" / "agency=A" / f"day={DAY}").is_dir()
        files_before = list_files(tmp_path)
        job.run(2, NOW)
        assert list_files(tmp_path) == files_before and self.saved_offsets(job) == [3]

    def test_messages_arriving_mid_run_are_deferred_to_next_run(self, job):
        offset_ranges = job.write_facts(1)
        self.append(
            job, 3, stopped_ping_json(MORNING_EPOCH_S + 600, "s3", 3), b"unreadable"
        )
        delays.commit_offsets(
            delays.offsets_table(job.spark, job.ledger), offset_ranges, NOW
        )
        assert self.saved_offsets(job) == [3]
        job.run(2, NOW)
        assert_rows_equal(
            job.facts.read().select("stop_id", "run"), [("s1", 1), ("s2", 1), ("s3", 2)]
        )
        assert self.saved_offsets(job) == [5]

    def test_retry_of_uncommitted_run_writes_no_duplicates(self, job):
        job.write_facts(1)
        assert self.saved_offsets(job) == []
        job.run(1, NOW)
        assert (job.facts.read().count(), job.null_delays.read().count()) == (2, 1)

    def test_retry_writes_late_arriving_ping_with_earlier_timestamp(self, job):
        job.write_facts(1)
        self.append(job, 3, stopped_ping_json(MORNING_EPOCH_S + 5))
        job.run(1, NOW)
        arrivals = delays.deduplicate_arrivals_across_runs(job.facts.read())
        assert_rows_equal(
            arrivals.select("stop_id", "delay_seconds"), [("s1", 5.0), ("s2", None)]
        )

    def test_new_run_skips_anti_join_against_earlier_runs(self, job):
        job.run(1, NOW)
        self.append(job, 3, stopped_ping_json(MORNING_EPOCH_S + 600, "s3", 3))
        with written_plans() as plans:
            job.write_facts(2)
        assert not any("LeftAnti" in plan for plan in plans)
        assert_rows_equal(
            job.facts.read().select("stop_id", "run"), [("s1", 1), ("s2", 1), ("s3", 2)]
        )

    def test_retry_of_later_run_deduplicates_facts_with_null_and_empty_ids(self, job):
        # All of these messages are synthetic, including the invalid ones.
        ping_without_ids = stopped_ping_json(
            MORNING_EPOCH_S + 600, "s3", 3, vehicle=None, route="", direction=None
        )
        messages = [
            ping_without_ids,
            ping_without_ids,
            stopped_ping_json(MORNING_EPOCH_S, "s2", 2),
            stopped_ping_json(MORNING_EPOCH_S, None),
            None,
        ]
        self.append(job, 3, *messages)
        job.run(1, NOW)
        self.append(job, 8, *messages)
        job.write_facts(2)
        job.run(2, NOW)
        expected = [("s1", 1), ("s2", 1), ("s3", 1), ("s2", 2), ("s3", 2)]
        assert_rows_equal(job.facts.read().select("stop_id", "run"), expected)
        assert_rows_equal(
            job.null_delays.read().select("stop_id", "run"), [("s2", 1), ("s2", 2)]
        )

    def test_incomplete_timetable_fails_run_before_offset_commit(self, job, tmp_path):
        (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
        with pytest.raises(IncompleteTimetableError):
            replace(job, timetable=str(tmp_path / "unfinished")).run(1, NOW)
        assert self.saved_offsets(job) == []

    def test_offsets_are_not_committed_when_write_fails(self, job, monkeypatch):
        def fail(*_):
            raise OSError("storage is down")

        monkeypatch.setattr(ParquetTable, "insert_missing", fail)
        with pytest.raises(OSError, match="storage is down"):
            job.run(1, NOW)
        assert self.saved_offsets(job) == []


def test_incremental_runs_commit_same_offsets_as_full_run(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    offsets_table = delays.offsets_table(spark, str(tmp_path / "ledger"))
    offsets_table.append(data["offset_ledger"])
    input_paths = (
        data.path(name) for name in ("position_log", "agencies", "stop_times")
    )
    job = delays.HourlyDelayJob(
        spark, *input_paths, offsets_table.path, str(tmp_path / "facts")
    )
    job.run(1, LOG_MIDDLE, logged_before=LOG_MIDDLE)
    job.run(2, LOG_END)
    assert_matches_sql(offsets_table.read(), "offset_commit", awkward_dir)


def test_restarted_job_commits_same_offsets_as_single_run(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        position_log=make_log_rows([stopped_ping_json(MORNING_EPOCH_S)]),
    )
    delay_job_restart(spark, data_dir, output=str(tmp_path))
    offsets_df = delays.offsets_table(spark, str(tmp_path / "ledger")).read()
    assert_rows_equal(offsets_df, [("a", "batch_job", 0, 1, LOG_END)])


def test_backfill_overwrites_only_rebuilt_day_partitions(spark, tmp_path):
    output = str(tmp_path / "facts")
    previous_day = DAY - timedelta(1)
    old_facts = make_df(
        spark, schemas.FACTS, [make_fact(day=previous_day), make_fact(stop="stale")]
    )
    delays.fact_table(spark, output).append(old_facts)
    messages = make_df(
        spark,
        schemas.POSITION_LOG,
        make_log_rows([stopped_ping_json(MORNING_EPOCH_S + 30)]),
    )
    static_dfs = make_df(spark, schemas.AGENCIES, [AGENCY]), make_df(
        spark, schemas.STOP_TIMES, STOP_TIMES
    )
    expected = [(previous_day, "s1", 0.0), (DAY, "s1", 30.0)]
    for _ in range(2):
        facts_df = delays.backfill_delays(messages, *static_dfs, output).read()
        assert_rows_equal(facts_df.select("day", "stop_id", "delay_seconds"), expected)


def test_recompaction_neither_duplicates_nor_drops_rows(spark, awkward_dir, tmp_path):
    archive = Dataset(spark, awkward_dir)["delay_archive"]
    output = str(tmp_path / "compacted")
    delays.compact_archive(archive, output)
    compacted_df = delays.compact_archive(archive, output).read()
    expected = compacted_df.withColumn("copies", lit(1)).collect()
    assert_rows_equal(delays.compact_archive(compacted_df, output).read(), expected)


def test_every_message_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    clean_path = str(tmp_path / "clean")
    log = data["position_log"]
    quarantined_df = ingest.quarantine_messages(
        log, data["agencies"], clean_path, str(tmp_path / "bad")
    ).read()
    expected = log.join(
        spark.read.parquet(clean_path), schemas.MESSAGE_KEY, "left_anti"
    )
    assert_rows_equal(quarantined_df.select(log.columns), expected.select(log.columns))


def test_merge_releases_is_idempotent(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    keyless_path = str(tmp_path / "keyless")
    merged = ParquetTable(
        spark, str(tmp_path / "merged"), schemas.STOP_TIMES, partition_by=["agency"]
    )
    timetable.merge_releases(
        data["stop_times"], data["schedule_files"], merged.path, keyless_path
    )
    merged_rows = merged.read().collect()
    keyless_rows = spark.read.parquet(keyless_path).collect()
    assert {row.origin for row in keyless_rows} == {"release", "timetable"}

    changes = timetable.merge_releases(
        merged.read(), data["schedule_files"], merged.path, keyless_path
    )
    assert {row.change for row in changes.collect()} == {"same"}
    assert_rows_equal(merged.read(), merged_rows)
    assert_rows_equal(spark.read.parquet(keyless_path), keyless_rows)


def test_csv_export_preserves_quotes_whitespace_and_empty_strings(spark, awkward_dir):
    exported_df = arrival_dataset_export(spark, awkward_dir, "csv")
    assert_matches_sql(exported_df, "arrival_dataset_export", awkward_dir)


def test_export_overwrites_previous_export(spark, tmp_path):
    for agency in ("A", "B"):
        exports.export_arrivals(
            make_df(spark, exports.ARRIVAL_EXPORT_SCHEMA, [make_fact(agency=agency)]),
            str(tmp_path),
        )
    assert_rows_equal(
        exports.read_exported_arrivals(spark, str(tmp_path)).select("agency"), [("B",)]
    )


def test_unpaired_sample_yields_null_coordinate(spark):
    samples = [
        ("A", "v", "lat", 1, 3.0),
        ("A", "v", "lon", 1, 4.0),
        ("A", "v", "lat", 2, 5.0),
    ]
    schema = "agency string, vehicle_id string, metric string, timestamp bigint, value double"
    points = pair_coordinates(make_df(spark, schema, samples))
    assert_rows_equal(points, [("A", "v", 1, 3.0, 4.0), ("A", "v", 2, 5.0, None)])

"""Tests that streaming jobs match their batch results across micro-batches, restarts and failures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    AGENCY,
    MORNING_EPOCH_S,
    make_arrow_table,
    make_fact,
    make_df,
    make_log_rows,
    ping_json,
    make_poll,
    stopped_ping_json,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, written_plans
from timepoint import schemas
from timepoint.queries.catalog import QUERIES
from timepoint.queries.inputs import LOG_END, QueryInputs
from timepoint.sources.dataset import Dataset
from timepoint.sources.log import ParquetLog
from timepoint.sources.messages import parse_messages
from timepoint.sources.tables import ParquetTable
from timepoint.streaming.activity import RouteActivityStream
from timepoint.streaming.dedup import PingDeduplicator
from timepoint.streaming.delays import (
    AgencySummaryStream,
    RouteDelayStream,
    DelayFactStream,
)
from timepoint.streaming.expiry import ExpiringTrackStore
from timepoint.streaming.lag import FeedLagMonitor
from timepoint.streaming.publisher import FeedPublisher
from timepoint.streaming.runner import BatchJournal, MergeOnReadTable, StreamJob
from timepoint.streaming.sessions import VehicleSessionStream
from timepoint.streaming.stalls import StallAlertStream
from timepoint.streaming.tracker import LiveTracker

LOG_JOBS = {
    "live_tracker_stream": LiveTracker,
    "ping_dedup_stream": PingDeduplicator,
    "delay_facts_stream": DelayFactStream,
    "route_delay_windows_stream": RouteDelayStream,
    "route_activity_stream": RouteActivityStream,
    "vehicle_sessions_stream": VehicleSessionStream,
    "stalled_vehicle_alerts_stream": StallAlertStream,
    "feed_lag_stream": FeedLagMonitor,
    "live_store_expiry_stream": ExpiringTrackStore,
}


class StreamFixture:
    """An input directory that receives files in order, plus the output and checkpoint paths of the job reading it."""

    def __init__(self, root: Path):
        self.folder = root / "inbox"
        self.folder.mkdir()
        self.locations = {
            "output": str(root / "output"),
            "checkpoint": str(root / "checkpoint"),
        }

    def land(self, table: pa.Table) -> None:
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder.with_name("draft")
        pq.write_table(table, staging_path)
        os.utime(
            staging_path, (MORNING_EPOCH_S + file_index, MORNING_EPOCH_S + file_index)
        )
        staging_path.rename(self.folder / f"{file_index}.parquet")

    def land_messages(self, first_offset: int, *payloads: bytes) -> None:
        self.land(
            make_arrow_table(
                schemas.POSITION_LOG, make_log_rows(payloads, first_offset)
            )
        )

    def job(self, kind, spark, **kwargs):
        log = ParquetLog(spark, str(self.folder), files_per_batch=1)
        kwargs.setdefault("agencies", make_df(spark, schemas.AGENCIES, [AGENCY]))
        return kind(spark, log=log, **self.locations, **kwargs)


@pytest.fixture
def inbox(tmp_path):
    return StreamFixture(tmp_path)


def run_with_failure_after(target, method_name: str, job: StreamJob) -> None:
    """Run the job and inject a failure right after the first call to the given method completes."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("lost the machine")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            job.catch_up()


def run_in_three_batches(job: StreamJob, inbox: StreamFixture, table: pa.Table):
    """Process the table in three micro-batches, replaying the second after an injected failure."""
    first_split = int(len(table) * 0.33)
    second_split = int(len(table) * 0.74)
    inbox.land(table[:first_split])
    job.catch_up()
    inbox.land(table[first_split:second_split])
    run_with_failure_after(StreamJob, "deliver", job)
    inbox.land(table[second_split:])
    return job.catch_up()


@pytest.fixture(scope="module")
def awkward_log(awkward_dir):
    log = pq.read_table(Path(awkward_dir, "position_log.parquet"))
    return log.sort_by([(column, "ascending") for column in schemas.LOG_ORDER])


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_jobs_are_idempotent_on_micro_batch_replay(
    spark, awkward_dir, awkward_log, inbox, name
):
    dataset = Dataset(spark, awkward_dir)
    job_class = LOG_JOBS[name]
    job_kwargs = (
        {"timetable": dataset.path("stop_times")}
        if job_class in (DelayFactStream, RouteDelayStream)
        else {}
    )
    job = inbox.job(
        job_class, spark, agencies=dataset["agencies"], compact_every=3, **job_kwargs
    )
    assert (
        assert_matches_sql(
            run_in_three_batches(job, inbox, awkward_log), name, awkward_dir
        )
        > 0
    )


def test_tracker_resumes_skewed_vehicles_and_stores_each_point_once(
    spark, awkward_dir, awkward_log, inbox, tmp_path
):
    agencies = Dataset(spark, awkward_dir)["agencies"]
    job = inbox.job(
        LiveTracker, spark, agencies=agencies, tracks=str(tmp_path / "tracks")
    )
    assert_matches_sql(
        run_in_three_batches(job, inbox, awkward_log),
        "live_tracker_stream",
        awkward_dir,
    )
    history = job.history.read().drop("logged_at", "track_hour")
    assert_matches_sql(history, "live_tracker_restart", awkward_dir)


def test_live_map_from_stored_state_matches_replay(
    spark, sample_dir, inbox, tmp_path, plan_of
):
    inputs = QueryInputs(spark, sample_dir)
    inbox.land(
        pq.read_table(
            inputs.path("position_log"), filters=[("logged_at", "<=", LOG_END)]
        )
    )
    tracker = inbox.job(
        LiveTracker, spark, agencies=inputs["agencies"], tracks=str(tmp_path / "tracks")
    )
    tracker.catch_up()
    for name in (
        "live_vehicle_snapshot",
        "live_trail_layer",
        "active_vehicles",
        "tracked_vehicle_count",
    ):
        result_df = QUERIES[name](spark, sample_dir, tracker=tracker)
        assert not any(
            keyword in plan_of(result_df)
            for keyword in ("inbox", "position_log", "Arrow", "Python")
        )
        assert assert_matches_sql(result_df, name, sample_dir) > 0


def test_agency_summary_does_not_double_count_files(spark, awkward_dir, inbox):
    job = AgencySummaryStream(
        spark, archive=str(inbox.folder), files_per_batch=1, **inbox.locations
    )
    archive = pq.read_table(Dataset(spark, awkward_dir).path("delay_archive"))
    assert_matches_sql(
        run_in_three_batches(job, inbox, archive), "agency_summary_stream", awkward_dir
    )


def test_failure_between_table_writes_does_not_double_count(spark, inbox):
    job = inbox.job(RouteActivityStream, spark)
    inbox.land_messages(
        0,
        stopped_ping_json(MORNING_EPOCH_S),
        stopped_ping_json(MORNING_EPOCH_S + 1, vehicle="w"),
    )
    run_with_failure_after(ParquetTable, "append", job)
    assert job.result().isEmpty() and not job.tallies.read().isEmpty()
    assert_rows_equal(job.catch_up(), [("A", "r", MORNING_EPOCH_S, 2, 2, 2)])


def test_restart_reads_only_new_messages(spark, inbox):
    job = inbox.job(LiveTracker, spark)
    inbox.land_messages(
        0,
        ping_json(MORNING_EPOCH_S, trip="t", speed=3),
        ping_json(MORNING_EPOCH_S, None),
    )
    inbox.land_messages(2, b"nothing usable in this batch")
    job.catch_up()
    inbox.land_messages(3, ping_json(MORNING_EPOCH_S + 10, lat=33.401, trip=""))
    query = job.start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    assert_rows_equal(
        job.result(),
        [
            (
                "A",
                "v",
                MORNING_EPOCH_S,
                2,
                MORNING_EPOCH_S + 10,
                33.401,
                -112.0,
                3.0,
                None,
                "t",
                None,
            )
        ],
    )


def test_restart_looks_up_vehicle_state_in_one_scan(spark, inbox, monkeypatch):
    job = inbox.job(LiveTracker, spark)
    inbox.land_messages(0, ping_json(MORNING_EPOCH_S))
    job.catch_up()
    scanned_row_counts = []
    original_read_matching = MergeOnReadTable.read_matching

    def read_matching_spy(table, keys_df):
        scanned_row_counts.append(spark.read.parquet(*keys_df.inputFiles()).count())
        return original_read_matching(table, keys_df)

    monkeypatch.setattr(MergeOnReadTable, "read_matching", read_matching_spy)
    inbox.land_messages(
        1,
        *(
            ping_json(MORNING_EPOCH_S + n, vehicle)
            for n in range(1, 20)
            for vehicle in "vw"
        ),
    )
    with written_plans() as plans:
        job.catch_up()
    assert scanned_row_counts == [2]
    assert (
        sum(plan.count(f"InMemoryFileIndex [file:{job.output}]") for plan in plans) == 1
    )


def test_restart_resumes_tracks_despite_duplicates_missing_ids_and_empty_messages(
    spark, inbox, tmp_path
):
    job = inbox.job(LiveTracker, spark, tracks=str(tmp_path / "tracks"))
    # All messages are synthetic, including the invalid ones.
    initial_pings = [
        ping_json(MORNING_EPOCH_S, vehicle) for vehicle in ("v", "", None, "silent")
    ]
    later_pings = [
        ping_json(MORNING_EPOCH_S + 9, vehicle, lat=33.401)
        for vehicle in ("v", "", None, "new")
    ]
    inbox.land_messages(0, *initial_pings)
    job.catch_up()
    inbox.land_messages(4, None, b"", ping_json(MORNING_EPOCH_S + 5, lat=None))
    inbox.land_messages(7, *initial_pings[:3], *later_pings, *later_pings)
    assert_rows_equal(
        job.catch_up().select("vehicle_id", "points"),
        [("v", 2), ("", 2), ("silent", 1), ("new", 1)],
    )
    history = job.history.read().selectExpr("vehicle_id", "timestamp - track_start")
    assert_rows_equal(
        history, [("v", 0), ("v", 9), ("", 0), ("", 9), ("silent", 0), ("new", 0)]
    )


def test_state_lost_during_overwrite_is_recovered_from_checkpoint(spark, inbox):
    job = inbox.job(LiveTracker, spark, compact_every=2)
    inbox.land_messages(
        0, ping_json(MORNING_EPOCH_S, "moving"), ping_json(MORNING_EPOCH_S, "silent")
    )
    job.catch_up()
    inbox.land_messages(2, ping_json(MORNING_EPOCH_S + 10, "moving", lat=33.401))
    run_with_failure_after(ParquetTable, "overwrite_partitions", job)
    job.states.records.overwrite(job.states.read().limit(0))
    assert_rows_equal(
        job.catch_up().select("vehicle_id", "points"), [("moving", 2), ("silent", 1)]
    )


def test_late_ping_merges_sessions_across_midnight(spark, inbox):
    midnight = 1_704_931_200
    job = inbox.job(VehicleSessionStream, spark)
    inbox.land_messages(
        0, ping_json(midnight - 600, speed=2), ping_json(midnight + 600)
    )
    assert job.catch_up().count() == 2
    inbox.land_messages(2, ping_json(midnight))
    assert_rows_equal(
        job.catch_up(), [("A", "v", midnight - 600, midnight + 600, 3, 2.0)]
    )


def write_timetable(folder: Path, arrival_time: str) -> str:
    pq.write_table(
        make_arrow_table(schemas.STOP_TIMES, [("A", "t", "s1", 1, arrival_time)]),
        folder / "timetable.parquet",
    )
    return str(folder / "timetable.parquet")


def test_running_stream_reloads_updated_timetable(spark, inbox, tmp_path):
    job = inbox.job(
        DelayFactStream, spark, timetable=write_timetable(tmp_path, "08:00:00")
    )
    inbox.land_messages(0, stopped_ping_json(MORNING_EPOCH_S + 60))
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        write_timetable(tmp_path, "08:01:00")
        inbox.land_messages(1, stopped_ping_json(MORNING_EPOCH_S + 86_400 + 60))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("arrival_time", "delay_seconds"),
        [("08:00:00", 60.0), ("08:01:00", 0.0)],
    )


def test_corrected_arrival_is_retracted_from_previous_windows(spark, inbox, tmp_path):
    job = inbox.job(
        RouteDelayStream, spark, timetable=write_timetable(tmp_path, "08:00:00")
    )
    inbox.land_messages(0, stopped_ping_json(MORNING_EPOCH_S + 36_000))
    assert job.catch_up().count() == 3
    inbox.land_messages(1, stopped_ping_json(MORNING_EPOCH_S + 30, route="other"))
    assert_rows_equal(
        job.catch_up(),
        [
            ("A", "other", MORNING_EPOCH_S - offset_s, 1, 30.0, 30.0, 0)
            for offset_s in (0, 300, 600)
        ],
    )


def test_stall_alert_extends_while_vehicle_is_stationary(spark, inbox):
    job = inbox.job(StallAlertStream, spark)
    inbox.land_messages(
        0,
        ping_json(MORNING_EPOCH_S, trip="t"),
        ping_json(MORNING_EPOCH_S + 120),
        ping_json(MORNING_EPOCH_S + 240),
    )
    assert job.catch_up().isEmpty()
    inbox.land_messages(
        3,
        ping_json(MORNING_EPOCH_S + 200, lat=35.0),
        ping_json(MORNING_EPOCH_S + 300, lat=33.4002),
    )
    inbox.land_messages(
        5,
        ping_json(MORNING_EPOCH_S + 400),
        ping_json(MORNING_EPOCH_S + 410, lat=33.4004),
    )
    assert_rows_equal(
        job.catch_up(),
        [("A", "v", MORNING_EPOCH_S, MORNING_EPOCH_S + 400, 33.4, -112.0, "t", 5)],
    )


@pytest.mark.parametrize(
    "kind", [LiveTracker, DelayFactStream, RouteDelayStream, AgencySummaryStream]
)
def test_small_batch_does_not_rewrite_existing_files(spark, inbox, tmp_path, kind):
    def list_data_files():
        return {
            path
            for path in tmp_path.rglob("part-*.parquet")
            if "journal" not in path.parts
        }

    if kind is AgencySummaryStream:
        job = kind(spark, archive=str(inbox.folder), **inbox.locations)
        batches = [
            make_arrow_table(schemas.FACTS, [make_fact(trip)]) for trip in ("t", "u")
        ]
    else:
        job_kwargs = (
            {}
            if kind is LiveTracker
            else {"timetable": write_timetable(tmp_path, "08:00:00")}
        )
        job = inbox.job(kind, spark, **job_kwargs)
        messages = make_log_rows(
            [
                stopped_ping_json(MORNING_EPOCH_S + 9),
                stopped_ping_json(MORNING_EPOCH_S, vehicle="w"),
            ]
        )
        batches = [
            make_arrow_table(schemas.POSITION_LOG, [message]) for message in messages
        ]
    existing_files = set()
    for batch in batches:
        inbox.land(batch)
        job.catch_up()
        assert existing_files < (existing_files := list_data_files())


def test_topic_lagging_by_hours_is_still_monitored(spark, inbox):
    agencies = make_df(
        spark, schemas.AGENCIES, [AGENCY, {**AGENCY, "agency": "B", "topic": "b"}]
    )
    for offset in (7_200, 7_201):
        inbox.land_messages(offset, ping_json(MORNING_EPOCH_S + 7_190))
    inbox.land(
        make_arrow_table(
            schemas.POSITION_LOG,
            make_log_rows([ping_json(MORNING_EPOCH_S - 301)], topic="b"),
        )
    )
    expected = [
        ("A", MORNING_EPOCH_S + 7_200, 2, 0, 0, 0, 10.5),
        ("B", MORNING_EPOCH_S, 1, 0, 1, 0, None),
    ]
    assert_rows_equal(
        inbox.job(FeedLagMonitor, spark, agencies=agencies).catch_up(), expected
    )


@pytest.mark.parametrize(
    "last_step",
    [(BatchJournal, "record"), (StreamJob, "deliver")],
    ids=["early", "late"],
)
def test_redelivered_polls_are_published_exactly_once(
    spark, inbox, tmp_path, last_step
):
    job_kwargs = {
        "snapshots": str(inbox.folder),
        "undecodable": str(tmp_path / "bad"),
        **inbox.locations,
    }
    job = FeedPublisher(
        spark, agencies=make_df(spark, schemas.AGENCIES, [AGENCY]), **job_kwargs
    )
    inbox.land(
        make_arrow_table(
            schemas.FEED_SNAPSHOTS, [make_poll(1, "s1", 1, MORNING_EPOCH_S, 33.5)]
        )
    )
    job.catch_up()
    inbox.land(
        make_arrow_table(
            schemas.FEED_SNAPSHOTS, [make_poll(2, "s2", 2, MORNING_EPOCH_S + 60, 33.5)]
        )
    )
    run_with_failure_after(*last_step, job)
    assert_rows_equal(
        parse_messages(job.catch_up()).select("stop_id"), [("s1",), ("s2",)]
    )


def test_tracks_expire_based_on_log_time(spark, inbox):
    job = inbox.job(ExpiringTrackStore, spark)

    def run_and_get_retained_points():
        return job.catch_up().selectExpr(
            "vehicle_id", "timestamp", f"expires_at - {MORNING_EPOCH_S}"
        )

    inbox.land_messages(
        0, ping_json(5, "silent"), ping_json(0, "reset"), ping_json(70, "repeats")
    )
    inbox.land_messages(
        298, ping_json(60_001, "reset", lat=40.0), ping_json(80, "repeats", lat=33.401)
    )
    assert_rows_equal(
        run_and_get_retained_points(),
        [
            ("silent", 5, 300),
            ("reset", 60_001, 598),
            ("repeats", 70, 302),
            ("repeats", 80, 302),
        ],
    )
    inbox.land_messages(302, ping_json(70, "repeats"))
    assert_rows_equal(
        run_and_get_retained_points(), [("reset", 60_001, 598), ("repeats", 70, 602)]
    )
    inbox.land(
        make_arrow_table(
            schemas.POSITION_LOG, make_log_rows([None], 602, topic="unregistered")
        )
    )
    run_with_failure_after(StreamJob, "deliver", job)
    assert_rows_equal(run_and_get_retained_points(), [])


def test_tracker_evicts_inactive_vehicles_after_retention_period(
    spark, inbox, tmp_path
):
    job = inbox.job(
        LiveTracker,
        spark,
        tracks=str(tmp_path / "tracks"),
        retention_s=600,
        compact_every=2,
    )
    inbox.land_messages(
        0, ping_json(MORNING_EPOCH_S, "silent"), ping_json(MORNING_EPOCH_S, "busy")
    )
    inbox.land_messages(600, ping_json(MORNING_EPOCH_S + 600, "busy"))
    assert_rows_equal(job.catch_up().select("vehicle_id"), [("busy",)])
    assert_rows_equal(job.history.read().select("vehicle_id"), [("busy",), ("busy",)])

"""End-to-end CLI tests for the warehouse pipeline, from feed polls to reports."""

import json

import pytest

from tests.builders import DAY, MORNING_EPOCH_S, utc_datetime, make_poll, write_dataset
from timepoint import cli


@pytest.fixture
def listed_trips():
    return [("A", "r", "t", "Downtown", "0", None)]


@pytest.fixture
def run(spark, tmp_path, monkeypatch, listed_trips):
    stop_times_csv = (
        "trip_id,stop_id,stop_sequence,arrival_time\nt,s1,1,08:00:00\nt,s2,2,08:01:00\n"
    )
    data_dir = write_dataset(
        tmp_path / "data",
        feed_snapshots=[
            make_poll(1, "s1", 1, MORNING_EPOCH_S + 30, 33.5),
            make_poll(2, "s2", 2, MORNING_EPOCH_S + 150, 33.505),
        ],
        stop_times=[("A", "t", "s1", 1, "07:00:00")],
        schedule_files=[
            (1, "A", 1, utc_datetime(MORNING_EPOCH_S), "stop_times.txt", stop_times_csv)
        ],
        trips=listed_trips,
        routes=[("A", "r", "R", None, None, 3, "0A80FF")],
    )
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*command: str) -> list[dict]:
        report_dir = tmp_path / "reports" / command[0]
        paths = {
            "data": data_dir,
            "root": tmp_path / "root",
            "log": tmp_path / "log",
            "json": report_dir,
        }
        cli.main([*(f"--{name}={path}" for name, path in paths.items()), *command])
        return [
            json.loads(line)
            for part_file in report_dir.glob("*.json")
            for line in part_file.read_text().splitlines()
        ]

    return run_command


def test_pipeline_from_polls_to_reports(run, spark, tmp_path):
    after_last_poll = utc_datetime(MORNING_EPOCH_S + 200).isoformat()
    tomorrow = "2024-01-11T12:00:00"
    run("publish-feeds")
    run("publish-feeds")
    run("merge-releases")
    run("hourly-delays", "--now", after_last_poll)
    run("daily-rollup", "--now", tomorrow)
    run("backfill-summaries")

    assert {
        row["stop_id"]: row["scaled_delay"] for row in run("stop-heatmap", str(DAY))
    } == pytest.approx({"s1": 2 / 3, "s2": 1})
    assert len(run("stop-ranking", str(DAY), "--city", "Alton")) == 4
    assert [row["mean_delay"] for row in run("route-ranking", str(DAY))] == [60, 60]
    assert [
        row["day_label"] for row in run("agency-history", str(DAY), "--agency", "A")
    ] == ["10 Jan"]
    assert run("available-dates", "--now", tomorrow) == [
        {"agency": "A", "oldest_date": str(DAY), "days": 1, "newest_date": str(DAY)}
    ]

    run("stream", "tracker")
    (vehicle,) = run("positions", "--now", after_last_poll)
    assert (vehicle["trip_headsign"], vehicle["last_timestamp"]) == (
        "Downtown",
        "8:02 AM",
    )
    assert len(vehicle["trail"]) == 2

    run("stream", "agency-summary")
    run("export-arrivals")
    run("quarantine")
    run("backfill-delays")
    run("compact-facts")
    run("restate-delays")
    expected_counts = {"streams/agency-summary": 1}
    expected_counts |= dict.fromkeys(
        ["export", "clean_pings", "backfilled", "compacted", "restated"], 2
    )
    assert {
        name: spark.read.parquet(str(tmp_path / "root" / name)).count()
        for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize("listed_trips", [[]])
def test_trip_loaded_from_gtfs_files_appears_in_positions_and_reports(run, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "trips.txt").write_text("trip_id,route_id,trip_headsign\nt,r,Airport\n")
    (feed_dir / "stop_times.txt").write_text(
        "trip_id,arrival_time,stop_id,stop_sequence\nt,8:00:10,s1,1\n"
    )
    run("load-gtfs", str(feed_dir), "A")
    run("publish-feeds")
    run("stream", "tracker")
    (vehicle,) = run(
        "positions", "--now", utc_datetime(MORNING_EPOCH_S + 200).isoformat()
    )
    assert (vehicle["trip_headsign"], vehicle["route_color"]) == ("Airport", "#0A80FF")

    run("backfill-delays")
    run("refresh-summaries", str(DAY))
    assert [row["mean_delay"] for row in run("agency-history", str(DAY))] == [20]


def test_runs_query_by_name(run):
    assert [row["polls"] for row in run("query", "feed_health_report")] == [2]

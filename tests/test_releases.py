"""Tests for atomic release deployment, delay restatement and live map enrichment. All inputs are synthetic."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tests.builders import (
    DAY,
    MORNING_EPOCH_S,
    make_fact,
    make_df,
    make_log_rows,
    utc_datetime,
    ping_json,
    make_poll,
    write_dataset,
)
from tests.comparison import assert_rows_equal, run_sql
from timepoint import schemas
from timepoint.jobs import summaries, timetable
from timepoint.plans.feeds import build_position_messages
from timepoint.plans.releases import apply_releases
from timepoint.queries.delays import delay_restatement
from timepoint.queries.streams import feed_to_live_map
from timepoint.queries.vehicles import live_vehicle_snapshot
from timepoint.sources.dataset import Dataset
from timepoint.sources.feed import decode_snapshots
from timepoint.sources.gtfs import FILE_COLUMNS, RELEASE_COLUMNS, parse_release_files
from timepoint.sources.network_store import NetworkStore
from timepoint.sources.summaries import AGENCY_LEVEL, ParquetSummaryStore


def make_release_rows(
    number: int, published_epoch_s: float, **files: str
) -> list[tuple]:
    return [
        (
            hash((number, name)),
            "A",
            number,
            utc_datetime(published_epoch_s),
            f"{name}.txt",
            files[name],
        )
        for name in files
    ]


def deploy_release_files(store: NetworkStore, files: list[tuple]) -> dict:
    files_df = make_df(store.initial.spark, schemas.SCHEDULE_FILES, files)
    return timetable.deploy_releases(partial(parse_release_files, files_df), store)


def test_release_folders_are_listed_once_with_default_parallelism(
    spark, tmp_path, monkeypatch
):
    for name in ("stop", "route"):
        (tmp_path / "feeds" / "one").mkdir(parents=True, exist_ok=True)
        (tmp_path / "feeds" / "one" / f"{name}s.txt").write_text(
            f"stop_id,route_id\n{name},{name}\n"
        )
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    parallelism_per_read = []
    original_parallelism = spark.conf.get(conf_key)
    original_text = DataFrameReader.text

    def text_spy(*args, **kwargs):
        parallelism_per_read.append(int(spark.conf.get(conf_key)))
        return original_text(*args, **kwargs)

    monkeypatch.setattr(DataFrameReader, "text", text_spy)
    releases = make_df(
        spark,
        {**RELEASE_COLUMNS, "folder": "string"},
        [("A", 1, utc_datetime(MORNING_EPOCH_S), "one")],
    )
    store = NetworkStore(
        Dataset(spark, write_dataset(tmp_path / "data")), str(tmp_path / "network")
    )
    tables = timetable.deploy_release_folders(releases, str(tmp_path / "feeds"), store)
    assert (
        parallelism_per_read == [spark.sparkContext.defaultParallelism]
        and spark.conf.get(conf_key) == original_parallelism
    )
    for name in ("stop", "route"):
        assert_rows_equal(tables[f"{name}s"].select(f"{name}_id"), [(name,)])


def test_latest_release_per_key_is_used_regardless_of_load_order(
    spark, tmp_path, monkeypatch
):
    trips = [("A", "r", trip, "Old", "0", "p") for trip in ("kept", "replaced")]
    shapes = [("A", "p", n, 1.0, 1.0) for n in range(3)]
    initial = Dataset(
        spark, write_dataset(tmp_path / "data", trips=trips, shapes=shapes)
    )
    store = NetworkStore(initial, str(tmp_path / "network"))
    shapes_csv = (
        "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon\np,1,2,2\np,2,,3\n"
    )
    merged = deploy_release_files(
        store,
        make_release_rows(
            1,
            MORNING_EPOCH_S,
            trips="trip_id,trip_headsign\nreplaced,\nnew,B\nnew,A",
            shapes=shapes_csv,
        ),
    )
    expected = [
        ("kept", "Old", "kept"),
        ("replaced", None, "replaced"),
        ("new", "A", "added"),
    ]
    assert_rows_equal(
        merged["trips"].select("trip_id", "trip_headsign", "action"), expected
    )
    assert_rows_equal(store.current()["shapes"], [("A", "p", 1, 2.0, 2.0)])

    first_version = store.current()
    deploy_release_files(
        store,
        make_release_rows(
            2, MORNING_EPOCH_S - 1, trips="trip_id,trip_headsign\nnew,Older\n"
        ),
    )
    second_version = store.current()
    assert second_version != first_version
    assert_rows_equal(second_version["trips"], first_version["trips"])

    monkeypatch.setattr(timetable, "build_trip_dimension", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deploy_release_files(
            store,
            make_release_rows(
                3, MORNING_EPOCH_S + 1, trips="trip_id,trip_headsign\nnew,Failed\n"
            ),
        )
    assert store.current() == second_version


def test_deployment_stores_merged_timetable_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    store = NetworkStore(dataset, str(tmp_path))
    versions = []
    for _ in range(2):
        timetable.deploy_releases(
            partial(parse_release_files, dataset["schedule_files"]), store
        )
        versions.append(store.current())
    for table in FILE_COLUMNS:
        assert_rows_equal(versions[1][table], versions[0][table])
    changes = run_sql(
        "timetable_release_merge",
        awkward_dir,
        [*schemas.CALL_KEY, "new_time", "change"],
    )
    assert_rows_equal(
        versions[0]["stop_times"], [row[:-1] for row in changes if row[-1] != "removed"]
    )


def test_restatement_uses_release_in_effect_at_arrival_time(spark, tmp_path):
    header = "trip_id,stop_id,stop_sequence,arrival_time\n"
    files = make_release_rows(
        9,
        MORNING_EPOCH_S,
        stop_times=f"{header}t,s1,1,07:58:00\nt,s1,1,31:57:00\nt,s2,1,bad\n",
    )
    files += make_release_rows(
        1, MORNING_EPOCH_S + 0.5, stop_times=f"{header}t,s1,1,\n"
    )
    facts = [
        make_fact(
            day=DAY + timedelta(days),
            timestamp=MORNING_EPOCH_S + days * 86_400,
            delay=7.0,
        )
        for days in (-1, 0, 1)
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "data",
            delay_archive=[*facts, make_fact(stop="s2")],
            schedule_files=files,
        ),
    )
    store = ParquetSummaryStore(spark, str(tmp_path / "summaries"))
    summaries.backfill_summaries(dataset["delay_archive"], store)
    expected = [
        (None, "kept", 7.0),
        (9, "restated", 180.0),
        (9, "restated", None),
        (1, "withdrawn", None),
    ]
    for _ in range(2):
        restated_df = delay_restatement(spark, dataset.folder, str(tmp_path))
        assert_rows_equal(
            restated_df.select("release_id", "action", "delay_seconds"), expected
        )
        assert_rows_equal(
            store.read(AGENCY_LEVEL).select("date", "mean_delay"),
            [(DAY - timedelta(1), 7.0), (DAY, 180.0)],
        )
        assert spark.read.parquet(str(tmp_path / "facts")).count() == 3


def test_new_polls_extend_logged_tracks_with_trip_details_from_release(spark, tmp_path):
    release_files = {
        "trips": "trip_id,route_id,trip_headsign\nnew,r,Airport\n",
        "routes": "route_id\nr\n",
    }
    data_dir = write_dataset(
        tmp_path,
        position_log=make_log_rows(
            [
                ping_json(MORNING_EPOCH_S, lat=33.499),
                ping_json(MORNING_EPOCH_S - 238, "expired", trip="new"),
            ]
        ),
        feed_snapshots=[
            make_poll(number, "s1", 1, MORNING_EPOCH_S + 60, lat, "new")
            for number, lat in ((2, 33.501), (1, 33.5))
        ],
        routes=[("A", "r", "R", None, None, 3, "0A80FF")],
        schedule_files=make_release_rows(1, MORNING_EPOCH_S, **release_files),
    )
    live_map_df = feed_to_live_map(spark, data_dir).select(
        "vehicle_id", "trail", "trip_headsign", "route_color"
    )
    assert_rows_equal(
        live_map_df, [("v", [[33.5, -112.0], [33.499, -112.0]], "Airport", None)]
    )


def test_live_pipeline_matches_replay_of_combined_log(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    combined_dataset = Dataset(spark, str(tmp_path))
    offset_col = row_number().over(
        Window.partitionBy("topic").orderBy("logged_at", "snapshot_id", "entity_no")
    )
    polled_df = build_position_messages(
        decode_snapshots(dataset["feed_snapshots"]), dataset["agencies"]
    ).select("topic", lit(99), offset_col, "logged_at", col("value").cast("binary"))
    tables = {
        "agencies": dataset["agencies"],
        "position_log": dataset["position_log"].union(polled_df),
    }
    for name in ("trips", "routes"):
        tables[name] = apply_releases(
            dataset[name], parse_release_files(dataset["schedule_files"], name), name
        )
    for name, df in tables.items():
        df.write.parquet(combined_dataset.path(name))
    (last_poll_epoch_s,) = (
        dataset["feed_snapshots"].agg(F.max(col("fetched_at").cast("double"))).first()
    )
    expected = live_vehicle_snapshot(
        spark, combined_dataset.folder, utc_datetime(last_poll_epoch_s)
    ).collect()
    assert expected
    assert_rows_equal(feed_to_live_map(spark, sample_dir), expected)

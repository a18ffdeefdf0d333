"""Tests for message parsing, GTFS file readers, the position log and Parquet tables."""

import json
from datetime import date

import pytest

from tests.builders import (
    AGENCY,
    MORNING_EPOCH_S,
    make_df,
    make_log_rows,
    utc_datetime,
    stopped_ping_json,
)
from tests.comparison import assert_rows_equal
from timepoint import schemas
from timepoint.plans import offsets
from timepoint.plans.delays import get_stopped_pings
from timepoint.sources import gtfs
from timepoint.sources.log import ParquetLog, build_kafka_range_options
from timepoint.sources.messages import parse_messages
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import materialize

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_type_mismatch_nulls_one_column_and_malformed_json_nulls_all(spark):
    # These messages are synthetic, and most are intentionally malformed.
    cases = {
        '{"vehicle": {"position": {"latitude": 1}, "timestamp": 5}, "id": 7}': (
            "7",
            1.0,
            5,
        ),
        ' {"id": "\\u00e9", "x": [1], "vehicle": {"timestamp": "0000000012"}}\n': (
            "é",
            None,
            12,
        ),
        '{"id": "e", "vehicle": {"position": {"latitude": "1.5"}, "timestamp": "5"}}': (
            "e",
            None,
            5,
        ),
        '{"id": "e", "vehicle": {"position": {"latitude": "NaN"}, "timestamp": -5}}': (
            "e",
            None,
            None,
        ),
        '{"id": "e", "vehicle": {"position": 3, "timestamp": "1710028800000"}}': (
            "e",
            None,
            None,
        ),
        '{"id": "e", "vehicle": {"position": {"latitude": NaN}}}': (None, None, None),
        '{"id": "e", "vehicle": {"position": {"latitude": 1,}}}': (None, None, None),
        '{"id": "e"}{"id": "f"}': (None, None, None),
        '{"id": "e"}}': (None, None, None),
        '[{"id": "e"}]': (None, None, None),
        '{"id": "e"},"x":1': (None, None, None),
        '{"id": "e"},{"id": "f"}': (None, None, None),
        '{"id": "e"}],"x":[1': (None, None, None),
        '{"id": "e"},"whole":true} garbage': (None, None, None),
        '{"id": "e", "x": 1, "x": 2, "vehicle": {"position": 3, "timestamp": 5}}': (
            "e",
            None,
            5,
        ),
    }
    messages = make_df(spark, "value binary", [(text.encode(),) for text in cases])
    parsed = parse_messages(messages, ["entity_id", "lat", "timestamp"]).collect()
    assert {bytes(row.value).decode(): row[1:] for row in parsed} == cases


def test_prefilter_keeps_every_encoding_of_stopped_status(spark):
    base_payload = stopped_ping_json(MORNING_EPOCH_S)
    stopped = [
        b'"currentStatus"\n :\t"1"',
        b'"currentStatus":"STOPPED_\\u0041T"',
        b'"current\\u0053tatus":1',
    ]
    not_stopped = [
        b'"currentStatus": 10',
        b'"currentStatus": "stopped_at"',
        b'"currentStatus": null',
    ]
    payloads = [
        base_payload.replace(b'"currentStatus": 1', variant)
        for variant in stopped + not_stopped
    ]
    messages = make_df(spark, schemas.POSITION_LOG, make_log_rows(payloads))
    agencies = make_df(spark, schemas.AGENCIES, [AGENCY])
    assert_rows_equal(
        get_stopped_pings(messages, agencies).select("offset"), [(0,), (1,), (2,)]
    )


def test_both_gtfs_readers_resolve_columns_by_header_name(spark, tmp_path):
    stops_csv = (
        '﻿"stop_lon",zone,stop_id,"stop_name"\r\n'
        ' -1.5 ,z,0072,"Bay ""D"", west"\r\n'
        '12a,z,001E50, padded ,surplus\r\n\r\nInfinity,z,""\r\n'
    )
    expected = [
        ("0072", 'Bay "D", west', None, -1.5),
        ("001E50", " padded ", None, None),
        (None,) * 4,
    ]
    (folder := tmp_path / "spring + é 100%").mkdir()
    (folder / "stops.txt").write_bytes(stops_csv.encode())
    files_df = make_df(
        spark,
        schemas.SCHEDULE_FILES,
        [(1, "A", 1, utc_datetime(MORNING_EPOCH_S), "stops.txt", stops_csv)],
    )
    columns = list(gtfs.FILE_COLUMNS["stops"])
    assert_rows_equal(
        gtfs.parse_release_files(files_df, "stops").select(columns), expected
    )
    releases = make_df(
        spark,
        {**gtfs.RELEASE_COLUMNS, "folder": "string"},
        [("A", 1, utc_datetime(MORNING_EPOCH_S), folder.name)],
    )
    assert_rows_equal(
        gtfs.read_release_folders(releases, str(tmp_path), "stops").select(columns),
        expected,
    )
    assert gtfs.read_release_folders(releases, str(tmp_path), "shapes").isEmpty()


def test_starting_offsets_and_ranges_use_kafka_option_format(spark):
    messages = (
        make_log_rows([b""] * 3, 40)
        + make_log_rows([b""], partition=1)
        + make_log_rows([b""], topic="b")
    )
    messages += make_log_rows([b""], topic="unregistered")
    plan = offsets.build_resume_plan(
        make_df(spark, schemas.POSITION_LOG, messages),
        make_df(
            spark,
            schemas.OFFSET_LEDGER,
            [("a", "batch_job", 0, 42, utc_datetime(MORNING_EPOCH_S))],
        ),
        make_df(
            spark, schemas.AGENCIES, [AGENCY, {**AGENCY, "agency": "B", "topic": "b"}]
        ),
    )
    assert json.loads(offsets.get_topic_starting_offsets(plan, "a")) == {
        "a": {"0": 42, "1": -2}
    }
    assert offsets.get_topic_starting_offsets(plan, "b") == "earliest"
    with pytest.raises(offsets.UnknownTopicError):
        offsets.get_topic_starting_offsets(plan, "unregistered")

    assert {
        name: json.loads(value)
        for name, value in build_kafka_range_options(plan).items()
    } == {
        "assign": {"a": [0, 1], "b": [0]},
        "startingOffsets": {"a": {"0": 42, "1": -2}, "b": {"0": -2}},
        "endingOffsets": {"a": {"0": 43, "1": 1}, "b": {"0": 1}},
    }


def test_resume_offsets_support_large_partition_counts(spark):
    plan = spark.range(120_000).selectExpr(
        "'a' AS topic",
        "id AS partition",
        "'saved' AS mode",
        "id AS start_offset",
        "id AS end_offset",
    )
    assert (
        len(json.loads(offsets.get_topic_starting_offsets(plan, "a"))["a"]) == 120_000
    )
    assert len(json.loads(build_kafka_range_options(plan)["assign"])["a"]) == 120_000


def test_publish_uses_saved_end_offsets_without_scanning_log(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path / "log"), partitions_per_topic=1)
    message = make_df(spark, schemas.POSITION_LOG, make_log_rows([b"{}"])).select(
        "topic", "logged_at", "value"
    )
    log.publish(materialize(log.address(message, ["value"])))
    # Corrupt the file so that any scan that opens it fails.
    next(tmp_path.glob("log/log=a/*.parquet")).write_bytes(b"not Parquet")
    log.publish(materialize(log.address(message, ["value"])))
    assert log.address(message, ["value"]).first().offset == 2


class TestParquetTable:
    COLUMNS = {"id": "string", "day": "date", "value": "int"}
    STORED = [("a", MONDAY, 1), ("b", MONDAY, 2), ("a", TUESDAY, 3)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = ParquetTable(
            spark, str(tmp_path / "table"), self.COLUMNS, ["id", "day"], ["day"]
        )
        assert table.read().isEmpty() and not table.exists()
        table.append(make_df(spark, self.COLUMNS, self.STORED))
        return table

    @pytest.fixture
    def update(self, spark):
        return make_df(spark, self.COLUMNS, [("a", MONDAY, 9), ("c", MONDAY, 9)])

    def test_insert_missing_preserves_existing_rows(self, table, update):
        table.insert_missing(update)
        table.insert_missing(update)
        assert_rows_equal(table.read(), [*self.STORED, ("c", MONDAY, 9)])

    def test_upsert_rewrites_only_affected_partitions(self, table, update, tmp_path):
        unaffected_files = set((tmp_path / "table" / f"day={TUESDAY}").iterdir())
        table.upsert(update)
        assert_rows_equal(table.read(), [*self.STORED[1:], *update.collect()])
        assert (
            set((tmp_path / "table" / f"day={TUESDAY}").iterdir()) == unaffected_files
        )

    def test_replace_can_empty_a_partition(self, spark, table, update):
        scope = make_df(
            spark, "id string, day date", [("a", MONDAY), ("c", MONDAY), ("a", TUESDAY)]
        )
        table.replace(scope, update)
        assert_rows_equal(table.read(), [("b", MONDAY, 2), *update.collect()])

    def test_overwrite_drops_other_partitions(self, table, update):
        table.overwrite(update)
        assert_rows_equal(table.read(), update)

    def test_string_partition_values_round_trip(self, spark, tmp_path):
        rows = [(name, MONDAY, 1) for name in ("007", "7", "", "a/b=c 100%", "é")]
        table = ParquetTable(
            spark, str(tmp_path / "table"), self.COLUMNS, ["id"], ["id"]
        )
        table.append(make_df(spark, self.COLUMNS, rows))
        table.insert_missing(make_df(spark, self.COLUMNS, rows))
        assert_rows_equal(table.read(), rows)

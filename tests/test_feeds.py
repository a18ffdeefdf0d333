"""Tests for feed decoding, publishing and health reporting. All payloads are synthetic."""

import json
import struct

import pytest
from pyspark.sql.functions import col, collect_list, sort_array, unix_seconds, when

from tests.builders import (
    AGENCY,
    MORNING_EPOCH_S,
    make_df,
    utc_datetime,
    encode_protobuf,
    write_dataset,
)
from tests.comparison import assert_rows_equal
from timepoint import schemas
from timepoint.jobs.ingest import publish_feeds
from timepoint.plans.pings import decode_pings
from timepoint.queries import ingest
from timepoint.sources.dataset import Dataset
from timepoint.sources.feed import decode_snapshots, read_snapshot_files
from timepoint.sources.log import ParquetLog
from timepoint.sources.messages import PING_COLUMNS

HEADER = (1, encode_protobuf((1, "2.0")))
ODOMETER = bytes([4 << 3 | 1]) + struct.pack("<d", 1234.5)
FULL_REPORT = encode_protobuf(
    (1, encode_protobuf((1, "007"), (5, "3x"), (6, 0))),
    (2, encode_protobuf((1, 33.4), (2, -112.0), (3, 0.0), (5, 2.5)) + ODOMETER),
    (3, 0),
    (4, 7),
    (5, MORNING_EPOCH_S),
    (7, ""),
    (8, encode_protobuf((1, "v1"), (2, 'Bus "é"'))),
    (99, "unknown field"),
)


def entity(report: bytes, entity_id: str = "e") -> tuple:
    return 2, encode_protobuf((1, entity_id), (4, report))


def make_vehicle_entity(vehicle_id: str, timestamp: int) -> tuple:
    return entity(
        encode_protobuf((5, timestamp), (8, encode_protobuf((1, vehicle_id))))
    )


def polls(*payloads, agency="A", feed="main", first_id=0, every_s=10) -> list[tuple]:
    return [
        (
            first_id + i,
            agency,
            feed,
            utc_datetime(MORNING_EPOCH_S + i * every_s + 0.9),
            payload,
        )
        for i, payload in enumerate(payloads)
    ]


def test_positions_are_decoded_without_defaults(spark, tmp_path):
    alert = (2, encode_protobuf((1, "alert"), (5, encode_protobuf((1, 1)))))
    overflow_entity = entity(encode_protobuf((3, 2**32 - 1), (5, 2**64 - 1)), "big")
    payload = encode_protobuf(
        HEADER,
        alert,
        entity(FULL_REPORT),
        (2, encode_protobuf((4, b""))),
        overflow_entity,
    )
    snapshots = polls(payload, None, b"", payload[:-3], b"<html>")
    snapshots += polls(payload, agency="Other", first_id=9)
    positions_df = ingest.feed_to_position_log(
        spark, write_dataset(tmp_path, feed_snapshots=snapshots)
    )
    full_row, empty_row, overflow_row = sorted(positions_df.collect())

    (lat,) = struct.unpack("<f", struct.pack("<f", 33.4))
    assert full_row[:7] == (0, 2, "a", "e", "007", "3x", "0")
    assert full_row[7:-1] == (
        lat,
        -112.0,
        0.0,
        1234.5,
        2.5,
        MORNING_EPOCH_S,
        "",
        "7",
        0,
        "v1",
        'Bus "é"',
    )
    assert empty_row[:-1] == (0, 3, "a", *[None] * 15)
    assert (overflow_row.timestamp, overflow_row.current_stop_sequence) == (None, None)

    published = json.loads(full_row.value)["vehicle"]
    assert (published["timestamp"], published["currentStatus"]) == (
        str(MORNING_EPOCH_S),
        7,
    )
    assert published["trip"] == {"tripId": "007", "routeId": "3x", "directionId": 0}
    assert json.loads(empty_row.value)["vehicle"]["vehicle"] == {
        "id": None,
        "label": None,
    }
    assert json.loads(overflow_row.value)["vehicle"]["timestamp"] == str(2**64 - 1)


def test_published_pings_round_trip(spark, sample_dir, tmp_path):
    dataset = Dataset(spark, sample_dir)
    log = ParquetLog(spark, str(tmp_path / "log"))
    messages = publish_feeds(
        dataset["feed_snapshots"], dataset["agencies"], log, str(tmp_path / "bad")
    )
    columns = ["topic", *PING_COLUMNS]
    # Millisecond timestamps are published unchanged, but the reader decodes them as null.
    is_epoch_seconds = col("timestamp") < 10**10
    expected = messages.withColumn(
        "timestamp", when(is_epoch_seconds, col("timestamp"))
    )
    assert_rows_equal(
        decode_pings(log.read(), dataset["agencies"]).select(columns),
        expected.select(columns),
    )
    assert not messages.where(~is_epoch_seconds).isEmpty()


def test_publishing_keeps_offsets_contiguous_and_records_failed_polls(spark, tmp_path):
    log = ParquetLog(spark, str(tmp_path / "log"))
    failed_polls_path = str(tmp_path / "bad")
    payload = encode_protobuf(
        HEADER, *(make_vehicle_entity(f"v{i}", MORNING_EPOCH_S) for i in range(10))
    )
    for first_id in (0, 10):
        snapshots = make_df(
            spark,
            schemas.FEED_SNAPSHOTS,
            polls(payload, None, payload, first_id=first_id),
        )
        publish_feeds(
            snapshots,
            make_df(spark, schemas.AGENCIES, [AGENCY]),
            log,
            failed_polls_path,
        )

    partitions = (
        log.read()
        .groupBy("partition")
        .agg(sort_array(collect_list("offset")))
        .collect()
    )
    assert all(offsets == list(range(len(offsets))) for _, offsets in partitions)
    assert len(partitions) == 3 and sum(len(offsets) for _, offsets in partitions) == 40
    assert (tmp_path / "log" / "log=a").is_dir()
    assert_rows_equal(
        spark.read.parquet(failed_polls_path).select("snapshot_id"), [(1,), (11,)]
    )


def test_feed_health(spark, tmp_path):
    first = encode_protobuf(
        HEADER,
        make_vehicle_entity("v1", MORNING_EPOCH_S - 10),
        make_vehicle_entity("v1", MORNING_EPOCH_S - 20),
        entity(b""),
    )
    second = encode_protobuf(HEADER, make_vehicle_entity("v2", MORNING_EPOCH_S * 1000))
    snapshots = [
        *polls(first, first, None, first, second, b"<html>", b"<html>", every_s=5_000),
        *polls(b"", b"", None, feed="quiet", first_id=100),
    ]
    report = ingest.feed_health_report(
        spark, write_dataset(tmp_path, feed_snapshots=snapshots)
    )
    assert_rows_equal(
        report,
        [("A", "main", 7, 3, 1, 10, 2, 5_010.0), ("A", "quiet", 3, 1, 1, 0, 0, None)],
    )


def test_feed_health_matches_pandas_on_sample_data(spark, sample_dir):
    snapshots = Dataset(spark, sample_dir)["feed_snapshots"].withColumn(
        "raw", col("payload")
    )
    decoded = decode_snapshots(
        snapshots.withColumn("fetched", unix_seconds("fetched_at"))
    )
    decoded = decoded.toArrow().to_pandas().sort_values(["fetched_at", "snapshot_id"])
    report = ingest.feed_health_report(spark, sample_dir).collect()
    assert len(report) == decoded.groupby(["agency", "feed"]).ngroups
    for row in report:
        feed_polls = decoded[
            (decoded.agency == row.agency) & (decoded.feed == row.feed)
        ]
        vehicle_reports = feed_polls.explode("positions").dropna(subset="positions")
        ages = vehicle_reports.fetched - vehicle_reports.positions.str.get(
            "timestamp"
        ).astype(float)
        assert (row.polls, row.positions) == (len(feed_polls), len(vehicle_reports))
        assert row.failed == feed_polls.positions.isna().sum()
        assert (
            row.frozen
            == (
                feed_polls.positions.notna()
                & (feed_polls.raw == feed_polls.raw.shift())
            ).sum()
        )
        assert row.vehicles == vehicle_reports.positions.str.get("vehicle_id").nunique()
        assert row.median_age_seconds == pytest.approx(ages.median())


def test_reads_polls_from_files(spark, tmp_path):
    (tmp_path / "poll.pb").write_bytes(
        encode_protobuf(HEADER, make_vehicle_entity("v1", MORNING_EPOCH_S))
    )
    (poll,) = decode_snapshots(
        read_snapshot_files(spark, str(tmp_path), "A", "main")
    ).collect()
    assert (poll.agency, [position.vehicle_id for position in poll.positions]) == (
        "A",
        ["v1"],
    )

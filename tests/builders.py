"""Builders for small test inputs. All agencies, vehicles and messages are synthetic."""

import json
import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas
from timepoint.sources.dataset import TABLE_SCHEMAS

# 2024-01-10 08:00 in Phoenix, the default agency's time zone.
MORNING_EPOCH_S = 1_704_898_800
DAY = date(2024, 1, 10)
AGENCY = {"agency": "A", "city": "Alton", "timezone": "America/Phoenix", "topic": "a"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_datetime(epoch_s: float) -> datetime:
    return datetime.fromtimestamp(epoch_s, UTC)


def make_arrow_table(
    columns: schemas.Columns | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, columns: schemas.Columns | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_dataset(folder: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for one default agency."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"agencies": [AGENCY], **tables}
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def ping_json(
    timestamp=MORNING_EPOCH_S, vehicle="v", lat=33.4, lon=-112.0, **fields
) -> bytes:
    """Build a JSON ping. Optional fields: trip, route, direction, stop, sequence, status, speed, bearing."""
    get = fields.get
    vehicle_position = {
        "trip": {
            "tripId": get("trip"),
            "routeId": get("route"),
            "directionId": get("direction"),
        },
        "position": {
            "latitude": lat,
            "longitude": lon,
            "bearing": get("bearing"),
            "speed": get("speed"),
        },
        "currentStopSequence": get("sequence"),
        "currentStatus": get("status"),
        "timestamp": None if timestamp is None else str(timestamp),
        "stopId": get("stop"),
        "vehicle": {"id": vehicle, "label": None},
    }
    return json.dumps({"id": "e", "vehicle": vehicle_position}).encode()


def stopped_ping_json(timestamp, stop="s1", sequence=1, **fields) -> bytes:
    defaults = {"trip": "t", "route": "r", "direction": 0, "status": 1}
    return ping_json(timestamp, stop=stop, sequence=sequence, **{**defaults, **fields})


def make_log_rows(
    values: Iterable[bytes | None],
    first_offset: int = 0,
    topic: str = "a",
    partition: int = 0,
):
    """Build log rows with consecutive offsets and timestamps one second apart."""
    messages = enumerate(values, first_offset)
    return [
        (topic, partition, offset, utc_datetime(MORNING_EPOCH_S + offset), value)
        for offset, value in messages
    ]


def make_fact(trip="t", stop="s1", delay=0.0, **overrides) -> dict:
    defaults = {
        "agency": "A",
        "day": DAY,
        "route_id": "r",
        "direction_id": "0",
        "stop_sequence": 1,
    }
    row = {
        "trip_id": trip,
        "stop_id": stop,
        "delay_seconds": delay,
        "timestamp": MORNING_EPOCH_S,
    }
    return {**defaults, **row, **overrides}


def encode_protobuf(*fields: tuple[int, object]) -> bytes:
    """Encode protobuf fields: ints as varints, floats as fixed32, strings and bytes as length-delimited."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def make_poll(
    snapshot_id: int,
    stop: str,
    sequence: int,
    timestamp: int,
    lat: float,
    trip_id: str = "t",
) -> tuple:
    """Build a synthetic feed snapshot row with one vehicle stopped at a stop."""
    trip = encode_protobuf((1, trip_id), (5, "r"))
    position = encode_protobuf((1, lat), (2, -112.0))
    vehicle = encode_protobuf((1, "v"))
    vehicle_position = encode_protobuf(
        (1, trip),
        (2, position),
        (3, sequence),
        (4, 1),
        (5, timestamp),
        (7, stop),
        (8, vehicle),
    )
    return (
        snapshot_id,
        "A",
        "main",
        utc_datetime(timestamp + 2),
        encode_protobuf((2, encode_protobuf((1, "e"), (4, vehicle_position)))),
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )

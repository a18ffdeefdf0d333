"""GTFS-Realtime feed snapshots, decoded on the executors with the ``protobuf`` package."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from timepoint.schemas import to_ddl

# The subset of the GTFS-Realtime specification that is decoded, as (name, number, type) per field.
# No field is required here, and the status enum is declared as an integer to preserve unknown values.
FEED_PROTO_SCHEMA = {
    "FeedMessage": [("header", 1, "FeedHeader"), ("entity", 2, "repeated FeedEntity")],
    "FeedHeader": [],
    "FeedEntity": [("id", 1, "bytes"), ("vehicle", 4, "VehiclePosition")],
    "VehiclePosition": [
        ("trip", 1, "TripDescriptor"),
        ("position", 2, "Position"),
        ("current_stop_sequence", 3, "uint32"),
        ("current_status", 4, "int32"),
        ("timestamp", 5, "uint64"),
        ("stop_id", 7, "bytes"),
        ("vehicle", 8, "VehicleDescriptor"),
    ],
    "TripDescriptor": [
        ("trip_id", 1, "bytes"),
        ("route_id", 5, "bytes"),
        ("direction_id", 6, "uint32"),
    ],
    "Position": [
        ("latitude", 1, "float"),
        ("longitude", 2, "float"),
        ("bearing", 3, "float"),
        ("odometer", 4, "double"),
        ("speed", 5, "float"),
    ],
    "VehicleDescriptor": [("id", 1, "bytes"), ("label", 2, "bytes")],
}

# Schema of a decoded position. Types match the published message: numbers stay numeric, the timestamp is a string.
POSITION_SCHEMA = {
    "entity_no": "int",
    "entity_id": "string",
    "trip_id": "string",
    "route_id": "string",
    "direction_id": "bigint",
    "lat": "double",
    "lon": "double",
    "bearing": "double",
    "odometer": "double",
    "speed": "double",
    "timestamp": "string",
    "stop_id": "string",
    "current_status": "int",
    "current_stop_sequence": "bigint",
    "vehicle_id": "string",
    "label": "string",
}

# Limit the bytes decoded at once, since a payload takes many times its size in memory as Python objects.
_SLICE_BYTES = 1 << 17


def read_snapshot_files(
    spark: SparkSession, path: str, agency: str, feed: str
) -> DataFrame:
    """Read a directory with one file per feed snapshot, using the modification time as ``fetched_at``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("snapshot_id"),
            lit(agency).alias("agency"),
            lit(feed).alias("feed"),
            col("modificationTime").alias("fetched_at"),
            col("content").alias("payload"),
        )
    )


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``positions``, an array of its decoded vehicle position entities.

    Unset fields are null rather than protobuf defaults. ``positions`` is null if the payload is null
    or any part of it fails to decode, so a corrupt snapshot never fails the job.
    """
    positions_type = ArrayType(StructType.fromDDL(to_ddl(POSITION_SCHEMA)))
    arrow_type = to_arrow_type(positions_type)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = _make_feed_parser()
        for batch in batches:
            for chunk in _split_batch(batch):
                decoded = pa.array(
                    [parse(payload) for payload in chunk["payload"].to_pylist()],
                    arrow_type,
                )
                yield chunk.drop_columns("payload").append_column("positions", decoded)
        # The Python worker is reused across tasks, and Arrow would otherwise retain its largest buffers.
        pa.default_memory_pool().release_unused()

    fields = [
        *snapshots.drop("payload").schema.fields,
        StructField("positions", positions_type),
    ]
    return snapshots.mapInArrow(decode_batches, StructType(fields))


def build_feed_message_class() -> type:
    """Build the protobuf ``FeedMessage`` class from ``FEED_PROTO_SCHEMA``, without generated code."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "decoding feeds needs the protobuf package on every executor"
        ) from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", syntax="proto2")
    for message_name, fields in FEED_PROTO_SCHEMA.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, declared_type in fields:
            *repeated, type_name = declared_type.split()
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=number, label=label)
            if type_name in FEED_PROTO_SCHEMA:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("FeedMessage"))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total payload size exceeds ``_SLICE_BYTES`` by at most one snapshot."""
    start = slice_bytes = 0
    for end, size in enumerate(
        pc.binary_length(batch["payload"]).fill_null(0).to_pylist(), start=1
    ):
        slice_bytes += size
        if slice_bytes >= _SLICE_BYTES or end == len(batch):
            yield batch[start:end]
            start, slice_bytes = end, 0


def _make_feed_parser():
    message_class = build_feed_message_class()
    from google.protobuf.message import DecodeError

    def parse(payload: bytes | None) -> list[tuple] | None:
        if payload is None:
            return None
        try:
            entities = enumerate(message_class.FromString(payload).entity, start=1)
            return [
                _extract_position(number, entity)
                for number, entity in entities
                if entity.HasField("vehicle")
            ]
        except (DecodeError, UnicodeDecodeError):
            return None

    return parse


def _extract_position(entity_no: int, entity) -> tuple:
    report = entity.vehicle
    return (
        entity_no,
        *_get_field_values(entity, "id"),
        *_get_field_values(report.trip, "trip_id", "route_id", "direction_id"),
        *_get_field_values(
            report.position, "latitude", "longitude", "bearing", "odometer", "speed"
        ),
        str(report.timestamp) if report.HasField("timestamp") else None,
        *_get_field_values(
            report, "stop_id", "current_status", "current_stop_sequence"
        ),
        *_get_field_values(report.vehicle, "id", "label"),
    )


def _get_field_values(message, *names: str) -> Iterator:
    for name in names:
        value = getattr(message, name) if message.HasField(name) else None
        yield value.decode() if isinstance(value, bytes) else value

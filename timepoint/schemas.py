"""Schemas and keys of the tables that the library reads and writes."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Ids are not unique across agencies, so every key starts with the agency.
VEHICLE_KEY = ["agency", "vehicle_id"]
TRIP_KEY = ["agency", "trip_id"]
ROUTE_KEY = ["agency", "route_id"]
STOP_KEY = ["agency", "stop_id"]
SHAPE_KEY = ["agency", "shape_id"]
REPORT_KEY = ["agency", "vehicle_id", "timestamp"]
CALL_KEY = ["agency", "trip_id", "stop_id", "stop_sequence"]
ARRIVAL_KEY = ["agency", "day", "trip_id", "stop_id", "stop_sequence"]
ROUTE_WINDOW_KEY = ["agency", "route_id", "window_start"]

LOG_PARTITION_KEY = ["topic", "partition"]
MESSAGE_KEY = ["topic", "partition", "offset"]
LOG_ORDER = ["logged_at", "partition", "offset"]
EVENT_ORDER = ["timestamp", "partition", "offset"]

AGENCIES = {
    "agency": "string",
    "city": "string",
    "timezone": "string",
    "topic": "string",
    "center_lat": "double",
    "center_lon": "double",
}

POSITION_LOG = {
    "topic": "string",
    "partition": "bigint",
    "offset": "bigint",
    "logged_at": "timestamp",
    "value": "binary",
}

FEED_SNAPSHOTS = {
    "snapshot_id": "bigint",
    "agency": "string",
    "feed": "string",
    "fetched_at": "timestamp",
    "payload": "binary",
}

OFFSET_LEDGER = {
    "topic": "string",
    "job_type": "string",
    "partition": "bigint",
    "next_offset": "bigint",
    "updated_at": "timestamp",
}

FACTS = {
    "agency": "string",
    "day": "date",
    "trip_id": "string",
    "stop_id": "string",
    "route_id": "string",
    "direction_id": "string",
    "stop_sequence": "int",
    "vehicle_id": "string",
    "timestamp": "bigint",
    "timestamp_ts": "string",
    "arrival_time": "string",
    "delay_seconds": "double",
}

STOP_TIMES = {
    "agency": "string",
    "trip_id": "string",
    "stop_id": "string",
    "stop_sequence": "int",
    "arrival_time": "string",
}

TRIPS = {
    "agency": "string",
    "route_id": "string",
    "trip_id": "string",
    "trip_headsign": "string",
    "direction_id": "string",
    "shape_id": "string",
}

ROUTES = {
    "agency": "string",
    "route_id": "string",
    "route_short_name": "string",
    "route_long_name": "string",
    "route_desc": "string",
    "route_type": "int",
    "route_color": "string",
}

STOPS = {
    "agency": "string",
    "stop_id": "string",
    "stop_name": "string",
    "stop_lat": "double",
    "stop_lon": "double",
}

SHAPES = {
    "agency": "string",
    "shape_id": "string",
    "shape_pt_sequence": "int",
    "shape_pt_lat": "double",
    "shape_pt_lon": "double",
}

SCHEDULE_FILES = {
    "file_id": "bigint",
    "agency": "string",
    "release_id": "bigint",
    "published_at": "timestamp",
    "file_name": "string",
    "content": "string",
}

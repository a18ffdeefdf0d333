"""Decode log messages into pings. A ping is a single report of a vehicle's position and status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, unix_seconds, when

from timepoint.functions.clock import floor_to
from timepoint.operators.partitioning import broadcast_if_small
from timepoint.operators.ranking import first_per_key
from timepoint.operators.sequences import with_preceding_max
from timepoint.schemas import LOG_ORDER, MESSAGE_KEY, REPORT_KEY, VEHICLE_KEY
from timepoint.sources.messages import PING_COLUMNS, parse_messages
from timepoint.workspace import materialize

# Feeds encode the stopped status as either the enum name or its numeric value.
STOPPED_STATUSES = ("STOPPED_AT", "1")

_LOG_BLOCK_S = 900


def is_stopped() -> Column:
    """Return whether a ping reports its vehicle as stopped at a stop; false for a null status."""
    return col("current_status").isin(*STOPPED_STATUSES).eqNullSafe(True)


def decode_pings(
    messages: DataFrame, agencies: DataFrame, columns: Sequence[str] = PING_COLUMNS
) -> DataFrame:
    """Parse messages from registered topics into ping columns, adding the agency and its time zone."""
    registered_messages = messages.join(
        broadcast_if_small(agencies.select("topic", "agency", "timezone")), "topic"
    )
    return parse_messages(registered_messages, columns).drop("value")


def get_identified_pings(
    messages: DataFrame, agencies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the pings with a non-null vehicle id and timestamp, including any ``extra_columns``."""
    pings = decode_pings(
        messages, agencies, ["vehicle_id", "timestamp", *extra_columns]
    )
    return pings.filter("vehicle_id IS NOT NULL AND timestamp IS NOT NULL")


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Keep the first ping in log order for each vehicle and second.

    Feeds repeat a report until the vehicle sends a new one. After deduplication, even an id shared
    by many vehicles has at most 86,400 rows a day.
    """
    return first_per_key(pings, REPORT_KEY, LOG_ORDER)


def validate_messages(messages: DataFrame, agencies: DataFrame) -> DataFrame:
    """Decode every message and add a rejection ``reason``, which is null if it is valid for tracking."""
    topics = broadcast_if_small(agencies.select("topic", "agency"))
    parsed = parse_messages(messages.join(topics, "topic", "left"))
    all_null = " AND ".join(f"{column} IS NULL" for column in PING_COLUMNS)
    reason = (
        when(isnull("agency"), "unknown_topic")
        .when(expr(all_null), "unreadable")
        .when(isnull("vehicle_id"), "no_vehicle")
        .when(isnull("timestamp"), "no_timestamp")
        .when(isnull("lat") | isnull("lon"), "no_position")
    )
    return parsed.withColumn("reason", reason)


def find_out_of_order_pings(pings: DataFrame) -> DataFrame:
    """Find the identified pings that were logged after a newer ping from the same vehicle.

    ``behind_seconds`` is the difference from the latest event time logged before the ping, and
    ``lag_seconds`` is the ingestion lag: log time minus event time.
    """
    pings = materialize(pings.select(*MESSAGE_KEY, *REPORT_KEY, "logged_at"))
    log_time = unix_seconds("logged_at")
    event_time = col("timestamp")
    block = floor_to(log_time, _LOG_BLOCK_S)
    return (
        with_preceding_max(pings, VEHICLE_KEY, block, LOG_ORDER, event_time, "newest")
        .filter("timestamp < newest")
        .select(
            *MESSAGE_KEY,
            *REPORT_KEY,
            (col("newest") - event_time).alias("behind_seconds"),
            (log_time - event_time).alias("lag_seconds"),
        )
    )

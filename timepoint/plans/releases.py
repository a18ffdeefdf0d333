"""Upsert timetable releases into the static tables and restate arrivals recorded after publication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_entries,
    struct,
    trim,
    try_element_at,
    unix_seconds,
    when,
)

from timepoint.functions import clock
from timepoint.functions.labels import null_if_empty
from timepoint.operators.partitioning import (
    broadcast_if_small,
    prepare_skew_join_lookup,
)
from timepoint.operators.ranking import first_per_key
from timepoint.plans.timetable import has_call_key
from timepoint.schemas import CALL_KEY, ROUTE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY
from timepoint.sources.dataset import TABLE_SCHEMAS
from timepoint.workspace import materialize

# Merge key for each table. A release replaces all rows that share a key.
TABLE_KEYS = {
    "stop_times": TRIP_KEY,
    "trips": TRIP_KEY,
    "routes": ROUTE_KEY,
    "stops": STOP_KEY,
    "shapes": SHAPE_KEY,
}

# When deduplicating ids within a release, sort by these rider-facing columns first.
_DISPLAY_COLUMNS = {
    "trips": ["route_id", "trip_headsign", "shape_id"],
    "routes": ["route_short_name", "route_color"],
}


def apply_releases(
    stored_rows: DataFrame, release_rows: DataFrame, table: str
) -> DataFrame:
    """Upsert each key's rows from its latest release into a static table. Scans both inputs twice.

    Rows get their source ``release_id`` and ``published_at``, and an ``action``: ``added``, ``replaced`` or
    ``kept``. Stored rows tagged with a release are only replaced by the same release or a newer one. Rows
    with an incomplete key are dropped, and all tables except ``shapes`` are deduplicated.
    """
    merge_key = TABLE_KEYS[table]
    columns = list(TABLE_SCHEMAS[table])
    required_columns = {"stop_times": CALL_KEY, "shapes": columns}.get(table, merge_key)
    all_rows = (
        stored_rows.withColumn("incoming", lit(False))
        .unionByName(
            release_rows.withColumn("incoming", lit(True)), allowMissingColumns=True
        )
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
    )
    latest_versions = all_rows.groupBy(merge_key).agg(
        F.max(struct("published_at", "release_id", "incoming")).alias("newest"),
        F.min("incoming").alias("unknown"),
    )
    action = (
        when(col("unknown"), "added")
        .when(col("incoming"), "replaced")
        .otherwise("kept")
    )
    merged = (
        all_rows.join(prepare_skew_join_lookup(latest_versions), merge_key)
        .filter("release_id <=> newest.release_id AND incoming = newest.incoming")
        .select(*columns, "release_id", "published_at", action.alias("action"))
    )
    if table == "shapes":
        return merged
    if table == "stop_times":
        trimmed = merged.withColumn("arrival_time", null_if_empty(trim("arrival_time")))
        return first_per_key(trimmed, CALL_KEY, ["arrival_time"])
    display_order = [
        expr(f"if(action = 'kept', NULL, {name})").asc_nulls_last()
        for name in _DISPLAY_COLUMNS.get(table, [])
    ]
    return first_per_key(merged, merge_key, [*display_order, *columns])


def restate_arrivals(
    arrivals: DataFrame, release_rows: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Recompute delays for registered agencies against each trip's latest release as of the arrival.

    An arrival with no such release is ``kept``. It is ``restated`` with a new delay if the release has a time
    for its call, and ``withdrawn`` otherwise. The stored delay is preserved as ``old_delay``.
    """
    release_rows = materialize(release_rows.filter(has_call_key()))
    arrival_time = col("arrival_time")
    release_window = Window.partitionBy(TRIP_KEY).orderBy("published_at", "release_id")
    valid_from = unix_seconds(expr("published_at + INTERVAL 0.999999 SECOND"))
    validity_periods = (
        release_rows.select(*TRIP_KEY, "published_at", "release_id")
        .distinct()
        .withColumns(
            {
                "from_second": valid_from,
                "until_second": lead(valid_from).over(release_window),
            }
        )
    )
    call_key = struct("stop_sequence", "stop_id")
    times = (
        release_rows.filter(~clock.is_blank(arrival_time))
        .groupBy(*CALL_KEY, "release_id")
        .agg(F.min(clock.schedule_seconds(arrival_time) % clock.DAY).alias("scheduled"))
        .groupBy(*TRIP_KEY, "release_id")
        .agg(
            map_from_entries(collect_list(struct(call_key, struct("scheduled")))).alias(
                "times"
            )
        )
    )
    # Each validity period holds a map of its trip's call times, so arrivals need only one join, keyed by trip.
    timetables = prepare_skew_join_lookup(
        validity_periods.join(times, [*TRIP_KEY, "release_id"], "left")
    ).hint("merge")
    as_of_condition = expr(
        "seen.agency = period.agency AND seen.trip_id = period.trip_id"
        " AND timestamp >= from_second AND (until_second IS NULL OR timestamp < until_second)"
    )
    joined = arrivals.alias("seen").join(
        timetables.alias("period"), as_of_condition, "left"
    )

    has_no_release = isnull("release_id")
    scheduled_s = col("listed.scheduled")
    event_time = col("timestamp")
    timezone = col("timezone")
    delay = clock.arrival_delay(
        event_time, clock.local_date(event_time, timezone), scheduled_s, timezone
    )
    restated_columns = {
        "action": when(has_no_release, "kept")
        .when(isnotnull("listed"), "restated")
        .otherwise("withdrawn"),
        "old_delay": col("delay_seconds"),
        "arrival_time": when(has_no_release, arrival_time).otherwise(
            clock.time_text(scheduled_s)
        ),
        "delay_seconds": when(has_no_release, col("delay_seconds")).otherwise(delay),
    }
    return (
        joined.select(
            "seen.*", "release_id", try_element_at("times", call_key).alias("listed")
        )
        .join(broadcast_if_small(agencies.select("agency", "timezone")), "agency")
        .withColumns(restated_columns)
        .drop("listed")
    )

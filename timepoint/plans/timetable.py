"""Clean, update and validate the static timetable."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    struct,
    trim,
    when,
)

from timepoint.functions import clock
from timepoint.functions.geo import is_valid_position
from timepoint.functions.labels import null_if_empty
from timepoint.operators.ranking import first_per_key
from timepoint.schemas import CALL_KEY, TRIP_KEY


def has_call_key() -> Column:
    """Check that a timetable row has a non-null trip ID, stop ID and stop sequence."""
    return expr(
        "trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL"
    )


def build_trip_calls(stop_times: DataFrame) -> DataFrame:
    """Deduplicate stop times to one *call* (scheduled stop) per trip and sequence, keeping the earliest.

    ``arrival_seconds`` is measured from midnight of the service day and is null for untimed calls.
    """
    arrival_seconds = clock.schedule_seconds(col("arrival_time")).alias(
        "arrival_seconds"
    )
    calls = stop_times.filter(has_call_key()).select(*CALL_KEY, arrival_seconds)
    return first_per_key(
        calls, [*TRIP_KEY, "stop_sequence"], ["arrival_seconds", "stop_id"]
    )


def interpolate_call_times(stop_times: DataFrame) -> DataFrame:
    """Number the calls from ``build_trip_calls`` and linearly interpolate missing arrival times.

    ``source`` is ``timed``, ``filled`` (interpolated) or ``open`` (no timed call on at least one side). The
    windows run after deduplication, so they stay small no matter how many duplicate rows a trip has.
    """
    asc_window = Window.partitionBy(TRIP_KEY).orderBy("stop_sequence")
    desc_window = Window.partitionBy(TRIP_KEY).orderBy(desc("stop_sequence"))
    timed_call = when(
        isnotnull("arrival_seconds"), struct("call_no", "arrival_seconds")
    )
    # Use expanding frames in both directions; an unboundedFollowing frame would be recomputed for every row.
    nearest_timed_calls = {
        side: last(timed_call, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        for side, window in {"before": asc_window, "after": desc_window}.items()
    }
    interpolated = expr(
        "before.arrival_seconds + floor(bigint(after.arrival_seconds - before.arrival_seconds)"
        " * (call_no - before.call_no) / nullifzero(after.call_no - before.call_no))"
    )
    source = when(isnotnull("arrival_seconds"), "timed").when(
        interpolated.isNotNull(), "filled"
    )
    return (
        build_trip_calls(stop_times)
        .withColumn("call_no", row_number().over(asc_window))
        .withColumns(nearest_timed_calls)
        .select(
            *TRIP_KEY,
            "stop_sequence",
            "call_no",
            "stop_id",
            coalesce("arrival_seconds", interpolated)
            .cast("int")
            .alias("arrival_seconds"),
            source.otherwise("open").alias("source"),
        )
    )


def diff_timetable_releases(stop_times: DataFrame, releases: DataFrame) -> DataFrame:
    """Diff the current timetable against the result of replacing each trip with its latest release.

    Returns every call in either version with its ``change``: added, removed, retimed or same.
    """
    releases = releases.filter(has_call_key())
    release_order = struct("published_at", "release_id")
    latest_releases = releases.groupBy(TRIP_KEY).agg(
        max_by("release_id", release_order).alias("release_id")
    )

    def get_call_times(df: DataFrame, version: str) -> DataFrame:
        arrival_time = F.min(null_if_empty(trim("arrival_time"))).alias(
            f"{version}_time"
        )
        return df.groupBy(CALL_KEY).agg(arrival_time, lit(True).alias(f"in_{version}"))

    old_times = get_call_times(stop_times.filter(has_call_key()), "old")
    new_times = get_call_times(
        releases.join(latest_releases, latest_releases.columns, "left_semi"), "new"
    )
    change_type = (
        when(isnull("release_id"), "same")
        .when(isnull("in_old"), "added")
        .when(isnull("in_new"), "removed")
        .when(expr("old_time <=> new_time"), "same")
        .otherwise("retimed")
    )
    return (
        old_times.join(new_times, CALL_KEY, "full")
        .join(latest_releases, TRIP_KEY, "left")
        .select(
            *CALL_KEY,
            "old_time",
            expr("if(release_id IS NULL, old_time, new_time) AS new_time"),
            change_type.alias("change"),
            "release_id",
        )
    )


def find_integrity_violations(
    stop_times: DataFrame,
    trips: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
    shapes: DataFrame,
) -> DataFrame:
    """Report duplicate IDs, orphaned keys, malformed times and invalid positions, with their row counts."""

    def count_by_id(df: DataFrame, id_column: str) -> DataFrame:
        ids = df.selectExpr("agency", f"{id_column} AS item_id").filter(
            "item_id IS NOT NULL"
        )
        return ids.groupBy("agency", "item_id").count()

    def find_duplicates(df: DataFrame, id_column: str) -> DataFrame:
        return count_by_id(df, id_column).filter("count > 1")

    def find_orphans(
        df: DataFrame, id_column: str, reference_df: DataFrame
    ) -> DataFrame:
        reference_ids = count_by_id(reference_df, id_column)
        return count_by_id(df, id_column).join(
            reference_ids, ["agency", "item_id"], "left_anti"
        )

    violations = {
        "repeated_trip": find_duplicates(trips, "trip_id"),
        "repeated_route": find_duplicates(routes, "route_id"),
        "repeated_stop": find_duplicates(stops, "stop_id"),
        "unknown_route": find_orphans(trips, "route_id", routes),
        "unknown_shape": find_orphans(trips, "shape_id", shapes),
        "unknown_trip": find_orphans(stop_times, "trip_id", trips),
        "unknown_stop": find_orphans(stop_times, "stop_id", stops),
        "unserved_stop": find_orphans(stops, "stop_id", stop_times),
        "bad_time": count_by_id(
            stop_times.filter(clock.is_malformed(col("arrival_time"))), "trip_id"
        ),
        "bad_position": count_by_id(
            stops.filter(~is_valid_position("stop_lat", "stop_lon")), "stop_id"
        ),
    }
    labelled_violations = (
        df.selectExpr(
            "agency", f"'{violation_type}' AS problem", "item_id", "count AS row_count"
        )
        for violation_type, df in violations.items()
    )
    return reduce(DataFrame.unionByName, labelled_violations)

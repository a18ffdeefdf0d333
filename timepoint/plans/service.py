"""Service quality metrics derived from ordered arrivals: trip runs, segments, headways and transfers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from timepoint.functions.clock import HOUR, floor_to
from timepoint.operators.partitioning import salted_join, get_shuffle_partitions
from timepoint.operators.sequences import (
    collapse_consecutive_runs,
    with_preceding_max,
    with_previous,
)
from timepoint.schemas import ARRIVAL_KEY, ROUTE_KEY, STOP_KEY, TRIP_KEY, VEHICLE_KEY
from timepoint.workspace import materialize

# Trip IDs repeat daily, so a gap longer than this starts a new run of the trip.
RUN_BREAK_S = 6 * HOUR

# Longer gaps between vehicles are treated as service breaks, not headways.
SERVICE_BREAK_S = HOUR

PLATFORM_KEY = ["agency", "route_id", "direction_id", "stop_id"]

_RUN_ORDER = ["timestamp", "stop_sequence", "stop_id", "day"]
_FINE_BUCKET_S = 30
_COARSE_BUCKET_S = 900
_WAITS_PER_TIME_BLOCK = 12


def build_trip_runs(arrivals: DataFrame) -> DataFrame:
    """Sessionize each trip's arrivals with a known delay into runs, which may span midnight."""
    runs = collapse_consecutive_runs(
        arrivals.filter("delay_seconds IS NOT NULL"),
        TRIP_KEY,
        block=floor_to(col("timestamp"), RUN_BREAK_S),
        order=_RUN_ORDER,
        carry=["route_id", "vehicle_id", "delay_seconds"],
        continues=lambda prev, curr: curr["timestamp"] - prev["timestamp"]
        <= RUN_BREAK_S,
        totals={
            "arrivals": (F.sum, lit(1)),
            "max_delay": (F.max, col("delay_seconds")),
        },
    )
    return runs.selectExpr(
        *TRIP_KEY,
        "first.timestamp AS run_start",
        "last.timestamp AS run_end",
        "first.day",
        "first.route_id",
        "first.vehicle_id",
        "arrivals",
        "first.delay_seconds AS first_delay",
        "last.delay_seconds AS last_delay",
        "max_delay",
    )


def build_segment_traversals(
    arrivals: DataFrame, carry: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Return arrivals with a known delay that follow an earlier stop in their run, added as ``previous``.

    ``tasks`` sets the sort parallelism for arrivals that are not already partitioned by trip.
    """
    measured_arrivals = arrivals.filter("delay_seconds IS NOT NULL")
    lag_columns = ["stop_id", "stop_sequence", "delay_seconds", *carry]
    lagged = with_previous(
        measured_arrivals, TRIP_KEY, _RUN_ORDER, lag_columns, RUN_BREAK_S, tasks
    )
    return lagged.filter("stop_sequence > previous.stop_sequence")


def compute_segment_times(arrivals: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate travel time and delay gain between consecutive stops across all routes and days.

    See ``build_segment_traversals`` for ``tasks``.
    """
    travel_time_s = expr("timestamp - previous.timestamp")
    return (
        build_segment_traversals(arrivals, tasks=tasks)
        .groupBy(
            "agency",
            expr("previous.stop_id AS from_stop_id"),
            expr("stop_id AS to_stop_id"),
        )
        .agg(
            count("*").alias("traversals"),
            avg(travel_time_s).alias("mean_seconds"),
            # The exact median buffers one count per distinct value; whole seconds up to RUN_BREAK_S keep it small.
            median(travel_time_s).alias("median_seconds"),
            expr("avg(delay_seconds - previous.delay_seconds)").alias(
                "mean_delay_gain"
            ),
        )
    )


def fit_delay_propagation(runs: DataFrame, max_layover_s: int = 1_800) -> DataFrame:
    """Fit a per-route linear regression of a run's first delay on the last delay of the vehicle's previous run."""
    order = ["run_start", "trip_id"]
    runs = materialize(runs.filter("vehicle_id IS NOT NULL"))
    block = floor_to(col("run_start"), RUN_BREAK_S)
    run = struct(*order, "run_end", "last_delay")
    previous_delay = col("previous.last_delay")
    first_delay = col("first_delay")
    has_variance = F.min(previous_delay) < F.max(previous_delay)
    return (
        with_preceding_max(runs, VEHICLE_KEY, block, order, run, "previous")
        .filter(expr("run_start - previous.run_end").between(0, max_layover_s))
        .filter("route_id IS NOT NULL")
        .groupBy(ROUTE_KEY)
        .agg(
            count("*").alias("turns"),
            avg(previous_delay).alias("mean_inherited"),
            avg(first_delay).alias("mean_next"),
            when(has_variance, regr_slope(first_delay, previous_delay)).alias("slope"),
            when(has_variance, regr_intercept(first_delay, previous_delay)).alias(
                "intercept"
            ),
        )
    )


def compute_headways(
    arrivals: DataFrame, arrival_filter: Column | str = "true"
) -> DataFrame:
    """Compute headway statistics and a randomly arriving rider's expected wait per route, direction and stop.

    ``arrival_filter`` selects the arrivals whose gap to the previous arrival is included.
    """
    valid_arrivals = arrivals.filter(
        "route_id IS NOT NULL AND direction_id IS NOT NULL"
    )
    return (
        with_previous(valid_arrivals, PLATFORM_KEY, ["timestamp"], [], SERVICE_BREAK_S)
        .filter(arrival_filter)
        .selectExpr(*PLATFORM_KEY, "timestamp - previous.timestamp AS gap")
        .filter("gap IS NOT NULL")
        .groupBy(PLATFORM_KEY)
        .agg(
            count("*").alias("headways"),
            avg("gap").alias("mean_headway"),
            stddev_samp("gap").alias("std_headway"),
            expr("try_divide(sum(gap * gap), 2 * sum(gap))").alias("expected_wait"),
        )
    )


def find_bunched_arrivals(
    arrivals: DataFrame, max_gap_ratio: float = 0.25, tasks: int | None = None
) -> DataFrame:
    """Return arrivals that follow another trip by less than ``max_gap_ratio`` times the scheduled gap.

    ``tasks`` sets the parallelism of the per-stop sort and defaults to the session's shuffle partition count.
    """
    scheduled_arrivals = arrivals.filter(
        "route_id IS NOT NULL AND direction_id IS NOT NULL AND delay_seconds IS NOT NULL"
    ).selectExpr("*", "timestamp - delay_seconds AS due")
    order = ["timestamp", "trip_id", "stop_sequence", "day"]
    lookback_s = math.ceil(max_gap_ratio * SERVICE_BREAK_S)
    return (
        with_previous(
            scheduled_arrivals,
            PLATFORM_KEY,
            order,
            ["trip_id", "due"],
            lookback_s,
            tasks,
        )
        .selectExpr(
            *ARRIVAL_KEY,
            "route_id",
            "direction_id",
            "previous.trip_id AS leader_trip_id",
            "timestamp - previous.timestamp AS actual_gap",
            "abs(due - previous.due) AS scheduled_gap",
            "previous.due > due AS overtaken",
        )
        .filter("leader_trip_id <> trip_id")
        .filter(col("scheduled_gap") <= SERVICE_BREAK_S)
        .filter(col("actual_gap") < max_gap_ratio * col("scheduled_gap"))
    )


def compute_route_coverage(facts: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the fraction of each route's scheduled trips observed on each day with data.

    ``facts`` must have a ``day`` column and may contain duplicates. ``trips`` must have one row per trip.
    """
    scheduled_trips = trips.filter("route_id IS NOT NULL").select(*TRIP_KEY, "route_id")
    scheduled_counts = scheduled_trips.groupBy(ROUTE_KEY).agg(
        count("*").alias("scheduled")
    )
    observed_counts = (
        facts.select(*TRIP_KEY, "day")
        .distinct()
        .join(scheduled_trips, TRIP_KEY)
        .groupBy(*ROUTE_KEY, "day")
        .agg(count("*").alias("observed"))
    )
    return (
        scheduled_counts.join(facts.select("agency", "day").distinct(), "agency")
        .join(observed_counts, ["agency", "day", "route_id"], "left")
        .fillna({"observed": 0})
        .selectExpr("*", "observed / scheduled AS coverage")
    )


def compute_transfer_stats(
    arrivals: DataFrame,
    min_wait_s: int = 60,
    max_wait_s: int = 1_800,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the connection count and mean transfer wait for each ordered pair of routes at a stop.

    Each arrival is the next connection for riders who reach the stop during an interval before it. A route's
    intervals never overlap, so a range join on time buckets checks only a few candidates per rider. Frequent
    service has short intervals and uses finer buckets. Time blocks in which a stop has one route skip the join.

    ``tasks`` sets the parallelism of the per-stop sort and defaults to the session's shuffle partition count.
    """
    valid_arrivals = arrivals.filter("route_id IS NOT NULL")
    boarding_waits = materialize(
        _compute_boarding_waits(valid_arrivals, min_wait_s, max_wait_s, tasks)
    )
    incoming = boarding_waits.filter("own").withColumnRenamed(
        "route_id", "from_route_id"
    )
    buckets_sql = "sequence(floor((leaves - longest) / slot_s), floor((leaves - shortest) / slot_s))"
    intervals = (
        boarding_waits.filter("shared AND shortest <= longest")
        .selectExpr(
            *STOP_KEY,
            "route_id AS to_route_id",
            "timestamp AS leaves",
            "longest",
            "shortest",
            "slot_s",
        )
        .withColumn("slot", explode(expr(buckets_sql)))
    )
    transfer_key = [*STOP_KEY, "from_route_id", "to_route_id"]
    connection_stats = (
        incoming.filter("shared")
        .withColumn(
            "slot_s",
            expr(f"explode(array_distinct(array(finest_slot_s, {_COARSE_BUCKET_S})))"),
        )
        .select(*STOP_KEY, "from_route_id", "count", "slot_s", "timestamp")
        .withColumn("slot", expr("floor(timestamp / slot_s)"))
        .join(intervals, [*STOP_KEY, "slot_s", "slot"])
        .filter(
            "from_route_id <> to_route_id AND leaves - timestamp BETWEEN shortest AND longest"
        )
        .groupBy(transfer_key)
        .agg(
            F.sum("count").alias("connections"),
            expr("sum(count * (leaves - timestamp)) / sum(count)").alias("mean_wait"),
        )
    )
    arrival_counts = incoming.groupBy(*STOP_KEY, "from_route_id").agg(
        F.sum("count").alias("arrivals")
    )
    # Force a sort-merge join: these counts grow with the network but compress so well that Spark would broadcast them.
    arrival_counts = materialize(arrival_counts).hint("merge")
    return (
        salted_join(
            arrival_counts,
            arrival_counts.selectExpr(*STOP_KEY, "from_route_id AS to_route_id"),
            STOP_KEY,
        )
        .filter("from_route_id <> to_route_id")
        .join(connection_stats, transfer_key, "left")
        .fillna({"connections": 0})
    )


def _compute_boarding_waits(
    arrivals: DataFrame, min_wait_s: int, max_wait_s: int, tasks: int | None
) -> DataFrame:
    """Count arrivals by stop, route and second, and add the ``shortest`` and ``longest`` wait for each.

    All steps reuse one shuffle by stop and time block. Each block holds its ``own`` arrivals plus copies of
    later ones that its riders can catch, and the waits cover only those riders. ``shared`` flags blocks with
    multiple routes, and ``finest_slot_s`` is the smallest bucket size needed by any interval in the block.
    """
    timestamp = col("timestamp")
    block_s = _WAITS_PER_TIME_BLOCK * max_wait_s
    block_starts = sequence(
        floor_to(timestamp - max_wait_s, block_s),
        floor_to(timestamp, block_s),
        lit(block_s),
    )
    block_key = [*STOP_KEY, "stretch_start"]
    arrival_counts = (
        arrivals.withColumn("stretch_start", explode_outer(block_starts))
        # Arrivals with a null timestamp have no time block. They are counted but never form a connection.
        .fillna({"timestamp": 0})
        .repartition(tasks or get_shuffle_partitions(arrivals.sparkSession), *block_key)
        .groupBy(*block_key, "route_id", "timestamp")
        .count()
    )
    gap = expr("timestamp - previous.timestamp")
    elapsed = expr("timestamp - stretch_start")
    bucket_s = when(gap <= _FINE_BUCKET_S, _FINE_BUCKET_S).otherwise(_COARSE_BUCKET_S)
    block_window = Window.partitionBy(block_key)
    has_multiple_routes = F.min("route_id").over(block_window) != F.max(
        "route_id"
    ).over(block_window)
    return with_previous(
        arrival_counts, [*block_key, "route_id"], ["timestamp"], [], max_wait_s
    ).select(
        *STOP_KEY,
        "route_id",
        "timestamp",
        "count",
        greatest(lit(min_wait_s), elapsed - block_s + 1).alias("shortest"),
        least(lit(max_wait_s), gap + min_wait_s - 1, elapsed).alias("longest"),
        bucket_s.alias("slot_s"),
        (zeroifnull(elapsed) < block_s).alias("own"),
        (has_multiple_routes & isnotnull("stretch_start")).alias("shared"),
        F.min(bucket_s).over(block_window).alias("finest_slot_s"),
    )


def compute_hourly_peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent runs in each UTC hour and when it was first reached.

    Runs are clipped to hour boundaries and aggregated into per-second deltas, so each hour's running sum
    covers at most 3,601 rows regardless of the number of runs.
    """
    hour_key = ["agency", "hour_start"]
    first_hour = floor_to(col("run_start"), HOUR)
    last_hour = floor_to(col("run_end"), HOUR)
    clipped_start = "greatest(run_start, hour_start)"
    clipped_end = f"least(run_end + 1, hour_start + {HOUR})"
    return (
        runs.withColumn(
            "hour_start", explode(sequence(first_hour, last_hour, lit(HOUR)))
        )
        .selectExpr(
            *hour_key,
            f"stack(2, {clipped_start}, 1, {clipped_end}, -1) AS (second, change)",
        )
        .groupBy(*hour_key, "second")
        .agg(
            F.sum("change").alias("change"),
            expr("count_if(change > 0)").alias("started"),
        )
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(hour_key).orderBy("second")),
        )
        .groupBy(hour_key)
        .agg(
            F.sum("started").alias("runs"),
            F.max("under_way").alias("peak"),
            expr("min_by(second, struct(-under_way, second))").alias("peak_at"),
        )
    )

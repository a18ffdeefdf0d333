"""Service planning metrics that compare observed service with the timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, percentile, when

from timepoint.functions.clock import DAY
from timepoint.plans.service import (
    PLATFORM_KEY,
    SERVICE_BREAK_S,
    compute_headways,
    build_segment_traversals,
)
from timepoint.schemas import ROUTE_KEY, TRIP_KEY


def compute_excess_waits(
    arrivals: DataFrame, calls: DataFrame, trips: DataFrame
) -> DataFrame:
    """Compute excess wait time: actual minus scheduled wait for a rider who arrives at random.

    Expects calls with filled times and deduplicated trips. On frequent routes this is more informative than
    mean delay: a uniform delay adds no wait, while a cancelled trip adds a lot.
    """
    # Every trip runs daily, so include the previous day's last calls for headways that span midnight.
    scheduled_arrivals = (
        calls.join(trips, TRIP_KEY)
        .withColumn("shift", explode(lit([0, DAY])))
        .withColumn("timestamp", expr(f"bigint(arrival_seconds) % {DAY} - shift"))
        .filter(col("timestamp") >= -SERVICE_BREAK_S)
    )
    scheduled_waits = compute_headways(scheduled_arrivals, "shift = 0").selectExpr(
        *PLATFORM_KEY, "expected_wait AS scheduled_wait"
    )
    return (
        compute_headways(arrivals)
        .selectExpr(*PLATFORM_KEY, "expected_wait AS actual_wait")
        .join(scheduled_waits, PLATFORM_KEY)
        .withColumn("excess_wait", expr("actual_wait - scheduled_wait"))
        .filter("excess_wait IS NOT NULL")
    )


def evaluate_running_times(
    arrivals: DataFrame,
    reliability_quantile: float = 0.85,
    tolerance_s: int = 15,
    min_traversals: int = 10,
    tasks: int | None = None,
) -> DataFrame:
    """Compare each route segment's scheduled running time with its observed running times.

    ``reliable_seconds`` is the observed time at ``reliability_quantile``. ``advice`` is ``lengthen`` if the
    scheduled time is below the median, ``shorten`` if above the reliable time (both beyond ``tolerance_s``),
    otherwise ``keep``; below ``min_traversals`` it is ``unknown``. See ``build_segment_traversals`` for ``tasks``.
    """
    actual_s = expr("timestamp - previous.timestamp")
    scheduled_s = actual_s - expr("delay_seconds - previous.delay_seconds")
    advice = (
        when(col("traversals") < min_traversals, "unknown")
        .when(
            F.round(expr("median_seconds - scheduled_seconds"), 3) > tolerance_s,
            "lengthen",
        )
        .when(
            F.round(expr("scheduled_seconds - reliable_seconds"), 3) > tolerance_s,
            "shorten",
        )
        .otherwise("keep")
    )
    return (
        build_segment_traversals(arrivals, tasks=tasks)
        .filter("route_id IS NOT NULL")
        .groupBy(
            *ROUTE_KEY,
            expr("previous.stop_id AS from_stop_id"),
            expr("stop_id AS to_stop_id"),
        )
        .agg(
            count("*").alias("traversals"),
            avg(scheduled_s).alias("scheduled_seconds"),
            # The buffer is bounded: it counts distinct durations, whole seconds up to the gap that ends a run.
            percentile(actual_s, [0.5, reliability_quantile]).alias("took"),
        )
        .withColumns(
            {"median_seconds": col("took")[0], "reliable_seconds": col("took")[1]}
        )
        .drop("took")
        .withColumn("advice", advice)
    )

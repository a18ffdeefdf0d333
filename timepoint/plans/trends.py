"""Punctuality metrics beyond weekly means: on-time rates, percentiles, and trends.

Window functions here run over daily rows, so each window partition has at most one row per calendar day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    sequence,
    stddev_samp,
    unix_date,
    when,
    xxhash64,
)

from timepoint.functions import clock
from timepoint.operators.partitioning import broadcast_if_small
from timepoint.operators.ranking import exact_quantiles, with_rank
from timepoint.plans.delays import filter_dated_facts
from timepoint.plans.reports import WEEK_DAYS
from timepoint.schemas import ROUTE_KEY, STOP_KEY
from timepoint.workspace import materialize

# An arrival is on time from one minute early to five minutes late.
EARLY_THRESHOLD_S = -60
LATE_THRESHOLD_S = 300

SKETCH_COLUMNS = {"trips": "trip_id", "vehicles": "vehicle_id", "stops": "stop_id"}

# 2^14 buckets give a sketch of at most 16 KiB with a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_measured_route_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return arrivals with a non-null route and delay."""
    return arrivals.filter("route_id IS NOT NULL AND delay_seconds IS NOT NULL")


def compute_on_time_rates(arrivals: DataFrame) -> DataFrame:
    """Compute early/on-time/late counts and the on-time rate per route and day, with route and agency totals."""
    delay = col("delay_seconds")
    status_conditions = {
        "early": delay < EARLY_THRESHOLD_S,
        "on_time": delay.between(EARLY_THRESHOLD_S, LATE_THRESHOLD_S),
        "late": delay > LATE_THRESHOLD_S,
    }
    keys = [*ROUTE_KEY, "day"]
    daily_counts = (
        filter_measured_route_arrivals(arrivals)
        .groupBy(keys)
        .agg(
            *(
                count_if(condition).alias(status)
                for status, condition in status_conditions.items()
            )
        )
    )
    level = when(isnull("route_id"), "agency").when(isnull("day"), "route")
    return (
        daily_counts.groupingSets([keys, ROUTE_KEY, ["agency"]], *keys)
        .agg(*(F.sum(status).alias(status) for status in status_conditions))
        .select(level.otherwise("route_day").alias("level"), "*")
        .selectExpr("*", "on_time / (early + on_time + late) AS on_time_share")
    )


def compute_hourly_percentiles(arrivals: DataFrame, agencies: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p95 delays per route and local hour, split by weekday and weekend."""
    local_seconds = col("wall")
    delays = (
        filter_measured_route_arrivals(arrivals)
        .join(broadcast_if_small(agencies.select("agency", "timezone")), "agency")
        .withColumn(
            "wall", clock.epoch_to_local_seconds(col("timestamp"), col("timezone"))
        )
        .select(
            *ROUTE_KEY,
            clock.is_weekend(clock.date_of(local_seconds)).alias("weekend"),
            clock.hour_of(local_seconds).alias("local_hour"),
            "delay_seconds",
        )
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
    quantiles = exact_quantiles(
        delays, [*ROUTE_KEY, "weekend", "local_hour"], "delay_seconds", probabilities
    )
    return quantiles.withColumnRenamed("values", "arrivals")


def estimate_delay_quantiles(
    arrivals: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 delays per route in a single pass using mergeable sketches."""
    quantiles = percentile_approx(
        "delay_seconds", [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    return (
        filter_measured_route_arrivals(arrivals)
        .groupBy(ROUTE_KEY)
        .agg(count("*").alias("arrivals"), quantiles.alias("at"))
        .selectExpr(
            *ROUTE_KEY, "arrivals", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def compute_rolling_stop_delays(stop_days: DataFrame) -> DataFrame:
    """Compute each stop's rolling seven-day mean delay for every date on which its agency has data."""
    return (
        _explode_trailing_weeks(materialize(stop_days))
        .groupBy(*STOP_KEY, "end_date")
        .agg(
            count("*").cast("int").alias("days"),
            F.sum("total_trips").alias("total_trips"),
            avg("mean_delay").alias("mean_delay"),
        )
    )


def compare_week_over_week(route_days: DataFrame, end_date: date) -> DataFrame:
    """Compare each route's mean delay and rank in the week ending on ``end_date`` with the previous week."""
    start_date = end_date - timedelta(2 * WEEK_DAYS - 1)
    is_current_week = col("date") > end_date - timedelta(WEEK_DAYS)
    weekly_means = materialize(
        route_days.filter(
            col("date").between(start_date, end_date) & isnotnull("mean_delay")
        )
        .groupBy(
            *ROUTE_KEY,
            when(is_current_week, "this").otherwise("previous").alias("week"),
        )
        .agg(avg("mean_delay").alias("mean"))
    )
    pivot_columns = [
        F.max(when(col("week") == week, col(measure))).alias(f"{week}_{measure}")
        for week in ("this", "previous")
        for measure in ("mean", "rank")
    ]
    return (
        with_rank(weekly_means, ["agency", "week"], "mean", "route_id")
        .groupBy(ROUTE_KEY)
        .agg(*pivot_columns)
        .selectExpr(
            *ROUTE_KEY,
            "this_mean",
            "previous_mean",
            "this_mean - previous_mean AS change",
            "int(this_rank) AS this_rank",
            "int(previous_rank) AS previous_rank",
        )
    )


def detect_route_anomalies(
    route_days: DataFrame,
    lookback_days: int = 14,
    min_history: int = 5,
    threshold: float = 3,
) -> DataFrame:
    """Flag route days whose absolute z-score against the lookback window exceeds ``threshold``.

    ``z_score`` is null if the window has fewer than ``min_history`` days or near-zero variance.
    """
    lookback_window = (
        Window.partitionBy(ROUTE_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    stddev = stddev_samp("mean_delay").over(lookback_window)
    has_valid_baseline = (col("history_days") >= min_history) & (stddev >= 0.001)
    return (
        route_days.filter("mean_delay IS NOT NULL")
        .select(
            *ROUTE_KEY,
            "date",
            "mean_delay",
            count("*").over(lookback_window).cast("int").alias("history_days"),
            avg("mean_delay").over(lookback_window).alias("baseline"),
        )
        .withColumn(
            "z_score", when(has_valid_baseline, expr("mean_delay - baseline") / stddev)
        )
        .withColumn("anomaly", (F.abs("z_score") > threshold).eqNullSafe(True))
    )


def find_late_streaks(
    arrivals: DataFrame, late_s: float = 180, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive dates on which a stop's mean delay exceeded ``late_s``."""
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy(STOP_KEY).orderBy("day")
    )
    return (
        arrivals.groupBy(*STOP_KEY, "day")
        .agg(
            count("delay_seconds").alias("arrivals"), avg("delay_seconds").alias("mean")
        )
        .filter(col("mean") > late_s)
        .withColumn("streak", streak_id)
        .groupBy(*STOP_KEY, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("arrivals").alias("arrivals"),
            F.max("mean").alias("worst_mean"),
        )
        .filter(col("days") >= min_days)
        .drop("streak")
    )


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of trips, vehicles and stops per agency and day. Duplicates have no effect."""

    def build_sketch(column: str) -> Column:
        # Hash the values because sketches ignore empty strings, which are valid IDs here.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    return (
        filter_dated_facts(facts)
        .groupBy("agency", col("day").alias("date"))
        .agg(
            *(
                build_sketch(column).alias(name)
                for name, column in SKETCH_COLUMNS.items()
            )
        )
    )


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each agency's distinct trips, vehicles and stops over an inclusive date range."""
    return (
        sketches.filter(col("date").between(start_date, end_date))
        .groupBy("agency")
        .agg(*_distinct_count_aggregates())
    )


def estimate_distinct_per_week(sketches: DataFrame) -> DataFrame:
    """Estimate the same counts as ``estimate_distinct_between`` for every trailing week."""
    return (
        _explode_trailing_weeks(sketches)
        .groupBy("agency", "end_date")
        .agg(*_distinct_count_aggregates())
    )


def _distinct_count_aggregates() -> list[Column]:
    counts = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in SKETCH_COLUMNS
    )
    return [count("*").cast("int").alias("days"), *counts]


def _explode_trailing_weeks(daily_rows: DataFrame) -> DataFrame:
    """Explode each daily row into the trailing weeks that contain it and end on a date with data for its agency."""
    end_dates = daily_rows.selectExpr("agency", "date AS end_date").distinct()
    return (
        daily_rows.withColumn("ahead", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .withColumn("end_date", date_add("date", "ahead"))
        .join(end_dates, ["agency", "end_date"])
    )

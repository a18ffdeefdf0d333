"""Queries for delay distributions and trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.summaries import store_daily_sketches
from timepoint.plans import rollups, trends
from timepoint.queries.inputs import WEEK_END, QueryInputs
from timepoint.workspace import allocate_temp_path


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate early, on-time and late arrivals per route and day, with route and agency totals."""
    return trends.compute_on_time_rates(QueryInputs(spark, data_dir).arrivals())


def delay_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's delay percentiles by hour of day, for weekdays and weekends."""
    inputs = QueryInputs(spark, data_dir)
    return trends.compute_hourly_percentiles(inputs.arrivals(), inputs["agencies"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and tail delay quantiles over the whole archive."""
    return trends.estimate_delay_quantiles(QueryInputs(spark, data_dir).arrivals())


def rolling_week_stop_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's rolling seven-day delay for every end date available on the dashboard."""
    return trends.compute_rolling_stop_delays(
        rollups.stop_days(QueryInputs(spark, data_dir).arrivals())
    )


def route_week_over_week(
    spark: SparkSession, data_dir: str, end_date: date = WEEK_END
) -> DataFrame:
    """Compute each route's week-over-week change in delay, in seconds and in rank."""
    return trends.compare_week_over_week(
        rollups.route_days(QueryInputs(spark, data_dir).arrivals()), end_date
    )


def route_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a route's delay is an outlier against its own recent baseline."""
    return trends.detect_route_anomalies(
        rollups.route_days(QueryInputs(spark, data_dir).arrivals())
    )


def chronic_late_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops where service was late on at least three consecutive days."""
    return trends.find_late_streaks(QueryInputs(spark, data_dir).arrivals())


def approx_weekly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips, vehicles and stops per trailing week from stored daily sketches."""
    facts = QueryInputs(spark, data_dir)["delay_archive"]
    return trends.estimate_distinct_per_week(
        store_daily_sketches(facts, allocate_temp_path(spark, "sketches")).read()
    )

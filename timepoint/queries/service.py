"""Service quality queries based on the sequence of archived arrivals."""

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans import planning, service
from timepoint.plans.delays import filter_dated_facts
from timepoint.plans.network import deduplicate_trips
from timepoint.plans.timetable import interpolate_call_times
from timepoint.queries.inputs import QueryInputs


def trip_run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trip run and how its delay changed from start to finish."""
    return service.build_trip_runs(QueryInputs(spark, data_dir).arrivals())


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and added delay between consecutive stops to locate bottlenecks."""
    data = QueryInputs(spark, data_dir)
    return service.compute_segment_times(data.arrivals(), data.run_tasks)


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per route, how much of a vehicle's delay propagates to its next trip."""
    return service.fit_delay_propagation(trip_run_profiles(spark, data_dir))


def peak_trips_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per hour as a measure of the required fleet size."""
    return service.compute_hourly_peak_concurrency(trip_run_profiles(spark, data_dir))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and expected wait time per route and stop."""
    return service.compute_headways(QueryInputs(spark, data_dir).arrivals())


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess wait time from irregular headways and missing trips, per route, direction and stop."""
    data = QueryInputs(spark, data_dir)
    calls = interpolate_call_times(data["stop_times"])
    trips = deduplicate_trips(data["trips"])
    return planning.compute_excess_waits(data.arrivals(), calls, trips)


def running_time_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify route segments whose scheduled running time is too short or too long."""
    data = QueryInputs(spark, data_dir)
    return planning.evaluate_running_times(data.arrivals(), tasks=data.run_tasks)


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals with a much shorter headway than scheduled."""
    data = QueryInputs(spark, data_dir)
    return service.find_bunched_arrivals(data.arrivals(), tasks=data.archive_tasks)


def trip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled and observed trips per route and day to detect cancellations and gaps."""
    data = QueryInputs(spark, data_dir)
    return service.compute_route_coverage(
        filter_dated_facts(data["delay_archive"]), deduplicate_trips(data["trips"])
    )


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer availability and wait times for each pair of routes at a stop."""
    data = QueryInputs(spark, data_dir)
    return service.compute_transfer_stats(data.arrivals(), tasks=data.archive_tasks)

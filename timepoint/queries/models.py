"""Queries that fit a model and return its predictions or inferences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.models import clusters, delays
from timepoint.models.shape_inference import TRACE_COLUMNS, infer_paths
from timepoint.models.trip_matching import MATCHING_COLUMNS, match_trips
from timepoint.plans import network, rollups, service, timetable
from timepoint.queries.inputs import WEEK_START, QueryInputs
from timepoint.workspace import allocate_temp_path


def next_stop_delay_model(
    spark: SparkSession, data_dir: str, test_from: date = WEEK_START
) -> DataFrame:
    """Predict the delay at each run's next observed stop from ``test_from`` onward."""
    data = QueryInputs(spark, data_dir)
    model_path = allocate_temp_path(spark, "model")
    arrivals = data.arrivals(time_texts=True)
    return delays.predict_next_stop(
        arrivals, test_from, model_path, data.run_tasks
    ).predictions


def late_finish_classifier(
    spark: SparkSession, data_dir: str, test_from: date = WEEK_START
) -> DataFrame:
    """Predict, at the start of each run, the probability that it finishes more than five minutes late."""
    runs = service.build_trip_runs(QueryInputs(spark, data_dir).arrivals())
    return delays.predict_late_finish(
        runs, test_from, allocate_temp_path(spark, "model")
    ).predictions


def route_delay_forecast(
    spark: SparkSession, data_dir: str, test_from: date = WEEK_START
) -> DataFrame:
    """Forecast each route's daily mean delay for the week that starts on ``test_from``."""
    route_days = rollups.route_days(QueryInputs(spark, data_dir).arrivals())
    return delays.forecast_routes(
        route_days, test_from, allocate_temp_path(spark, "model")
    ).predictions


def stop_punctuality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops across all agencies into five clusters by punctuality profile."""
    return clusters.cluster_profiles(
        clusters.build_stop_profiles(QueryInputs(spark, data_dir).arrivals())
    ).stops


def unassigned_trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the scheduled trip and delay for reports with a missing or unknown trip ID."""
    data = QueryInputs(spark, data_dir)
    return match_trips(
        data.reports(MATCHING_COLUMNS),
        timetable.interpolate_call_times(data["stop_times"]),
        network.deduplicate_trips(data["trips"]),
        network.get_stop_locations(data["stops"]),
        data["shapes"],
    )


def shape_inference_from_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a path for each trip that has no shape, using its route's GPS traces."""
    data = QueryInputs(spark, data_dir)
    return infer_paths(
        data.reports(TRACE_COLUMNS),
        network.deduplicate_trips(data["trips"]),
        data["shapes"],
    )

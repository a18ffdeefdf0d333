"""Queries that load, validate and analyse the static timetable and the network it describes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from timepoint.jobs import timetable as jobs
from timepoint.plans import connectivity, network, spatial, timetable
from timepoint.queries.inputs import QueryInputs
from timepoint.schemas import SHAPE_KEY
from timepoint.workspace import allocate_temp_path

# Columns selected from each table for the union in ``network_file_load``.
_OUTPUT_COLUMNS_BY_TABLE = {
    "trips": ["trip_id", "route_id", "trip_headsign", "shape_id"],
    "routes": ["route_id", "route_short_name", "route_color"],
    "stops": [
        "stop_id",
        "stop_name",
        "int(NULL) AS shape_pt_sequence",
        "stop_lat AS lat",
        "stop_lon AS lon",
    ],
    "shapes": [
        "shape_id",
        "shape_pt_sequence",
        "shape_pt_lat AS lat",
        "shape_pt_lon AS lon",
    ],
}


def timetable_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stop-time files into a typed timetable."""
    files = QueryInputs(spark, data_dir).release_files()
    return (
        jobs.load_timetable(files, allocate_temp_path(spark, "timetable"))
        .read()
        .drop("published_at")
    )


def network_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip, route, stop and shape files into four tables and return their union."""
    tables = jobs.load_network(
        QueryInputs(spark, data_dir).release_files(),
        allocate_temp_path(spark, "network"),
    )
    projections = (
        table.read().selectExpr(
            "agency",
            "release_id",
            f"'{name}.txt' AS file_name",
            *_OUTPUT_COLUMNS_BY_TABLE[name],
        )
        for name, table in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), projections)


def timetable_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer releases into the timetable by trip and return the changes."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "merged")
    files = data.release_files()
    return jobs.merge_releases(
        data["stop_times"], files, f"{output_dir}/stop_times", f"{output_dir}/keyless"
    )


def timetable_time_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned call per trip and stop sequence, with missing times interpolated."""
    return timetable.interpolate_call_times(QueryInputs(spark, data_dir)["stop_times"])


def static_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, dangling references, and invalid times and coordinates in the static tables."""
    data = QueryInputs(spark, data_dir)
    tables = (
        data[name] for name in ("stop_times", "trips", "routes", "stops", "shapes")
    )
    return timetable.find_integrity_violations(*tables)


def trip_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip dimension table, with the route labels and paths used by the maps."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "trips")
    return jobs.build_trip_dimension(
        data["trips"], data["routes"], data["shapes"], output_dir
    ).read()


def trip_dimension_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in each column of the trip dimension, per agency."""
    data = QueryInputs(spark, data_dir)
    # A placeholder is enough to check for null paths and avoids building them.
    paths = (
        network.get_valid_shape_points(data["shapes"])
        .selectExpr(*SHAPE_KEY, "true AS route_path")
        .distinct()
    )
    return network.profile_nulls(network.trip_dimension(data.labelled_trips(), paths))


def representative_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one labelled trip and its path per route, for rendering the whole network."""
    data = QueryInputs(spark, data_dir)
    trips = network.select_representative_trips(data.labelled_trips())
    return network.trip_dimension(trips, network.build_route_paths(data["shapes"]))


def shape_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape as an ordered polyline in both lat/lon and lon/lat order, with its length."""
    path = col("route_path")
    return network.build_route_paths(
        QueryInputs(spark, data_dir)["shapes"]
    ).withColumns(
        {
            "route_path_lon_lat": network.swap_axes(path),
            "points": size(path),
            "length_m": network.path_length_m(path),
        }
    )


def shape_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify polylines with a ten-metre tolerance for faster rendering."""
    return spatial.simplify_paths(
        network.build_route_paths(QueryInputs(spark, data_dir)["shapes"])
    )


def walking_transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stops within 400 m of each other."""
    return spatial.find_walkable_pairs(
        network.get_stop_locations(QueryInputs(spark, data_dir)["stops"])
    )


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each agency's stop graph to detect isolated lines."""
    return connectivity.find_stop_components(QueryInputs(spark, data_dir)["stop_times"])


def fewest_rides_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides to each stop from one of its agency's busiest stops."""
    return connectivity.compute_min_rides(
        timetable.build_trip_calls(QueryInputs(spark, data_dir)["stop_times"])
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest scheduled arrival at each stop for a rider leaving a hub at 07:00."""
    return connectivity.compute_earliest_arrivals(timetable_time_fill(spark, data_dir))


def stop_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's centrality in the scheduled network to show where delays have the most impact."""
    return connectivity.compute_stop_importance(
        timetable.build_trip_calls(QueryInputs(spark, data_dir)["stop_times"])
    )

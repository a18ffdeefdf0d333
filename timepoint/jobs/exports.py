"""Exports for external consumers: the public arrivals dataset and vehicle time series."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from timepoint.functions.clock import utc_text
from timepoint.operators.partitioning import prepare_skew_join_lookup
from timepoint.plans import network
from timepoint.plans.tracking import unpivot_metrics, pair_coordinates
from timepoint.schemas import ROUTE_KEY, STOP_KEY, TRIP_KEY, to_ddl
from timepoint.sources.tables import (
    ParquetTable,
    create_partitioned_writer,
    overwrite_table,
    restore_empty_partition_values,
)

logger = logging.getLogger(__name__)

ARRIVAL_EXPORT_SCHEMA = {
    "agency": "string",
    "day": "date",
    "trip_id": "string",
    "stop_id": "string",
    "stop_sequence": "int",
    "route_id": "string",
    "vehicle_id": "string",
    "observed_utc": "string",
    "timestamp_ts": "string",
    "arrival_time": "string",
    "delay_seconds": "double",
    "stop_name": "string",
    "stop_lat": "double",
    "stop_lon": "double",
    "route_short_name": "string",
    "trip_headsign": "string",
}

# CSV preserves whitespace and line breaks, and writes empty strings as "" and null as \N, as databases do.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def label_arrivals(
    arrivals: DataFrame, stops: DataFrame, routes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Enrich arrivals with stop, route and trip labels. Labels are null for unmatched ids."""
    return (
        arrivals.join(
            prepare_skew_join_lookup(network.deduplicate_stops(stops)), STOP_KEY, "left"
        )
        .join(
            prepare_skew_join_lookup(network.deduplicate_routes(routes)),
            ROUTE_KEY,
            "left",
        )
        .join(
            prepare_skew_join_lookup(
                network.deduplicate_trips(trips).select(*TRIP_KEY, "trip_headsign")
            ),
            TRIP_KEY,
            "left",
        )
        .withColumn("observed_utc", utc_text(col("timestamp")))
        .selectExpr(*ARRIVAL_EXPORT_SCHEMA)
    )


def export_arrivals(
    labelled_arrivals: DataFrame, output: str, file_format: str = "parquet"
) -> None:
    """Write labelled arrivals partitioned by agency and day, overwriting the entire previous export."""
    writer = (
        create_partitioned_writer(labelled_arrivals, ["agency", "day"])
        .format(file_format)
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", **FORMAT_OPTIONS[file_format]).save(
        output
    )


def read_exported_arrivals(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read exported arrivals using the export schema."""
    reader = spark.read.format(file_format).schema(to_ddl(ARRIVAL_EXPORT_SCHEMA))
    arrivals = reader.options(**FORMAT_OPTIONS[file_format]).load(path)
    return restore_empty_partition_values(arrivals, ["agency"]).selectExpr(
        *ARRIVAL_EXPORT_SCHEMA
    )


def write_metric_series(points: DataFrame, output: str) -> ParquetTable:
    """Write track points as one time series per metric, and log the number of unpaired coordinates."""
    table = overwrite_table(unpivot_metrics(points), output, ["metric"])
    unpaired_count = (
        pair_coordinates(table.read()).filter("lat IS NULL OR lon IS NULL").count()
    )
    level = logging.WARNING if unpaired_count else logging.INFO
    logger.log(
        level, "%d coordinate samples in %s have no partner", unpaired_count, output
    )
    return table

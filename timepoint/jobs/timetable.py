"""Jobs that load timetable releases and build the trip lookup table used by maps."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from timepoint.plans import network
from timepoint.plans.releases import apply_releases
from timepoint.plans.timetable import has_call_key, diff_timetable_releases
from timepoint.schemas import CALL_KEY, STOP_TIMES
from timepoint.sources.dataset import TABLE_SCHEMAS, read_parquet
from timepoint.sources.gtfs import (
    FILE_COLUMNS,
    RELEASE_COLUMNS,
    parse_release_files,
    make_release_folder_reader,
)
from timepoint.sources.network_store import NetworkStore
from timepoint.sources.tables import ParquetTable, overwrite_table, infer_table
from timepoint.workspace import run_concurrently, materialize

NETWORK_TABLES = ("trips", "routes", "stops", "shapes")


def load_timetable(release_files: DataFrame, output: str) -> ParquetTable:
    """Parse all stop-time files and write the rows; ``usable`` flags those with a complete key."""
    stop_times = parse_release_files(release_files, "stop_times").withColumn(
        "usable", has_call_key()
    )
    return overwrite_table(stop_times, output, ["agency"])


def load_network(release_files: DataFrame, output: str) -> dict[str, ParquetTable]:
    """Parse the trip, route, stop and shape files and write them as four tables under ``output``."""

    def load_table(table_name: str) -> ParquetTable:
        return overwrite_table(
            parse_release_files(release_files, table_name), f"{output}/{table_name}"
        )

    load_tasks = (partial(load_table, table_name) for table_name in NETWORK_TABLES)
    return dict(
        zip(
            NETWORK_TABLES,
            run_concurrently(release_files.sparkSession, *load_tasks),
            strict=True,
        )
    )


def merge_releases(
    stop_times: DataFrame, release_files: DataFrame, output: str, quarantine_path: str
) -> DataFrame:
    """Apply releases to the timetable, write the result and return the diff.

    ``output`` is overwritten in place; to update a timetable that running jobs read, use ``deploy_releases``.
    Rows missing a trip, stop or sequence are written to ``quarantine_path``, partitioned by ``origin``.
    """
    released_stop_times = materialize(parse_release_files(release_files, "stop_times"))
    changes = materialize(diff_timetable_releases(stop_times, released_stop_times))
    invalid_rows = (
        released_stop_times.selectExpr(*STOP_TIMES, "release_id", "'release' AS origin")
        .union(stop_times.selectExpr(*STOP_TIMES, "NULL", "'timetable'"))
        .filter(~has_call_key())
    )
    infer_table(invalid_rows, quarantine_path, ["origin"]).overwrite_partitions(
        invalid_rows
    )
    merged = changes.filter("change <> 'removed'").selectExpr(
        *CALL_KEY, "new_time AS arrival_time"
    )
    overwrite_table(merged, output, ["agency"])
    return changes


def deploy_release_folders(
    releases: DataFrame, root: str, store: NetworkStore
) -> dict[str, DataFrame]:
    """Run ``deploy_releases`` on the extracted feeds under ``root`` named in ``releases.folder``."""
    return deploy_releases(make_release_folder_reader(releases, root), store)


def deploy_releases(
    read_release_table: Callable[[str], DataFrame], store: NetworkStore
) -> dict[str, DataFrame]:
    """Deploy releases as a new version of all five static tables and the trip lookup table.

    ``read_release_table`` loads a table's released rows. Returns the merged tables with each row's ``action``.
    Stored rows record their source release, so deployment is idempotent and independent of release order.
    """
    current_version = store.current()
    with store.new_version() as new_version:

        def merge_table(table: str) -> DataFrame:
            existing = read_parquet(
                current_version.spark,
                current_version.path(table),
                {**TABLE_SCHEMAS[table], **RELEASE_COLUMNS},
            )
            merged = materialize(
                apply_releases(existing, materialize(read_release_table(table)), table)
            )
            merged.drop("action").write.parquet(new_version.path(table))
            return merged

        merged_tables = run_concurrently(
            current_version.spark,
            *(partial(merge_table, table) for table in FILE_COLUMNS),
        )
        build_trip_dimension(
            new_version["trips"],
            new_version["routes"],
            new_version["shapes"],
            new_version.path("trip_lookup"),
        )
    return dict(zip(FILE_COLUMNS, merged_tables, strict=True))


def build_trip_dimension(
    trips: DataFrame, routes: DataFrame, shapes: DataFrame, output: str
) -> ParquetTable:
    """Overwrite the trip dimension table with trips joined to their route labels and paths."""
    dimension = network.trip_dimension(
        network.labelled_trips(trips, routes), network.build_route_paths(shapes)
    )
    return overwrite_table(dimension, output)

"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from timepoint import schemas
from timepoint.workspace import exists, is_file

TABLE_SCHEMAS = {
    "agencies": schemas.AGENCIES,
    "position_log": schemas.POSITION_LOG,
    "feed_snapshots": schemas.FEED_SNAPSHOTS,
    "offset_ledger": schemas.OFFSET_LEDGER,
    "delay_archive": schemas.FACTS,
    "stop_times": schemas.STOP_TIMES,
    "trips": schemas.TRIPS,
    "routes": schemas.ROUTES,
    "stops": schemas.STOPS,
    "shapes": schemas.SHAPES,
    "schedule_files": schemas.SCHEDULE_FILES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables by name with their declared schemas: ``Dataset(spark, folder)["trips"]``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the dataset."""
        return exists(self.spark, self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])


def read_parquet(spark: SparkSession, path: str, columns: schemas.Columns) -> DataFrame:
    """Read Parquet with an explicit schema, so a partition value such as ``agency=007`` stays a string."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, oldest first."""
    reader = spark.readStream.schema(schemas.to_ddl(columns)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source needs a directory or a glob, so pass a single file as a glob matching only itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)

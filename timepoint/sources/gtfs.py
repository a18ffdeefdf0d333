"""Readers for static GTFS files that resolve columns by header name and cast them to declared types.

Ids and colours stay strings, so ``0072`` and ``001E50`` are never parsed as numbers. Missing columns,
empty fields and invalid numbers become null, and the row is kept.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    url_decode,
    when,
)

from timepoint import schemas
from timepoint.functions.labels import null_if_empty
from timepoint.workspace import materialize

FILE_COLUMNS = {
    table: {name: dtype for name, dtype in columns.items() if name != "agency"}
    for table, columns in {
        "stop_times": schemas.STOP_TIMES,
        "trips": schemas.TRIPS,
        "routes": schemas.ROUTES,
        "stops": schemas.STOPS,
        "shapes": schemas.SHAPES,
    }.items()
}
RELEASE_COLUMNS = {
    "agency": "string",
    "release_id": "bigint",
    "published_at": "timestamp",
}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NUMBER_PATTERNS = {
    "int": r"\A *[0-9]{1,9} *\z",
    "double": r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z",
}


def read_release_folders(releases: DataFrame, root: str, table: str) -> DataFrame:
    """Read typed rows from ``<table>.txt`` in extracted feeds at or below ``root``. A feed may omit the file.

    ``releases`` maps each ``folder`` base name to its ``agency``, ``release_id`` and ``published_at``.
    Spark splits large files across tasks, so each line is joined to its file's header.
    """
    return make_release_folder_reader(releases, root)(table)


def make_release_folder_reader(
    releases: DataFrame, root: str
) -> Callable[[str], DataFrame]:
    """Return a reader like ``read_release_folders`` that takes a table name and reuses one file listing."""
    spark = releases.sparkSession
    table_names = ",".join(FILE_COLUMNS)
    reader = spark.read.options(
        pathGlobFilter=f"{{{table_names}}}.txt", recursiveFileLookup=True
    )
    # By default Spark runs one listing task per folder, and the task overhead outweighs listing a few files.
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_CONF)
    spark.conf.set(_LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)
    try:
        return partial(_read_table, releases, reader.text(root, lineSep="\n"))
    finally:
        spark.conf.set(_LISTING_PARALLELISM_CONF, original_parallelism)


def _read_table(releases: DataFrame, texts: DataFrame, table: str) -> DataFrame:
    """Read one table. The file name filter prunes the listing, so other tables' files are not opened."""
    lines = materialize(
        texts.filter(col("_metadata.file_name") == f"{table}.txt").select(
            col("_metadata.file_path").alias("file"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "no"
            ),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    escaped_folder = replace(
        regexp_extract("file", "([^/]*)/[^/]*$", 1), lit("+"), lit("%2B")
    )
    headers = materialize(
        lines.groupBy("file")
        .agg(F.min("no").alias("header_no"), min_by("line", "no").alias("content"))
        .withColumn("folder", url_decode(escaped_folder))
        .join(releases, "folder")
        .transform(_with_column_positions, table)
        .select("file", "header_no", *RELEASE_COLUMNS, "places")
    )
    return _parse_csv_rows(lines.join(headers, "file").filter("no > header_no"), table)


def parse_release_files(files: DataFrame, table: str) -> DataFrame:
    """Parse the ``content`` of every ``<table>.txt`` in ``files`` into typed rows."""
    lines = (
        _with_column_positions(files.filter(col("file_name") == f"{table}.txt"), table)
        .select(
            *RELEASE_COLUMNS,
            "places",
            posexplode(split("content", "\r?\n")).alias("no", "line"),
        )
        .filter("no > 0")
    )
    return _parse_csv_rows(lines, table)


def _with_column_positions(files: DataFrame, table: str) -> DataFrame:
    """Add ``places``, the 1-based positions of the table's columns in the header line of ``content``.

    Column order differs from file to file, and Spark's CSV reader binds a schema by position.
    """
    header = transform(
        _split_csv_line(regexp_extract("content", "\\A\ufeff?([^\r\n]*)", 1)), _unquote
    )
    positions = [
        nullifzero(array_position("header", name).cast("int"))
        for name in FILE_COLUMNS[table]
    ]
    return files.withColumn("header", header).withColumn("places", array(*positions))


def _parse_csv_rows(lines: DataFrame, table: str) -> DataFrame:
    columns = FILE_COLUMNS[table]
    positions = col("places")
    raw_fields = {
        name: _unquote(try_element_at("cells", positions[i]))
        for i, name in enumerate(columns)
    }
    return (
        lines.filter("line <> ''")
        .withColumn("cells", _split_csv_line(col("line")))
        .withColumns(raw_fields)
        .select(
            *RELEASE_COLUMNS,
            *(
                _cast_field(col(name), dtype).alias(name)
                for name, dtype in columns.items()
            ),
        )
    )


def _split_csv_line(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "string":
        return null_if_empty(text)
    number = text.try_cast(dtype)
    return when(
        text.rlike(_NUMBER_PATTERNS[dtype]) & (F.abs(number) < float("inf")), number
    )

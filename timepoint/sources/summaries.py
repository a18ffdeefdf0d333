"""Parquet and JDBC storage for the daily stop, route and agency summary tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from timepoint.operators.partitioning import prune_scan
from timepoint.schemas import Columns
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import run_concurrently


@dataclass(frozen=True)
class SummaryLevel:
    """The summary table definition for one aggregation level. ``item`` is the entity ID column."""

    name: str
    item: str
    measures: Columns

    @property
    def table(self) -> str:
        return f"{self.name}_mean_delay"

    @property
    def key(self) -> Columns:
        return {"agency": "string", self.item: "string", "date": "date"}

    @property
    def columns(self) -> Columns:
        return {**self.key, **self.measures}

    def pick(self, summaries: DataFrame) -> DataFrame:
        """Filter the combined summaries to this level and select its table's columns."""
        level_df = summaries.filter(col("level") == self.name)
        return level_df.withColumn(self.item, col("item_id")).select(*self.columns)

    def label(self, df: DataFrame) -> DataFrame:
        """Convert this level's rows to the schema shared by all levels."""
        std_expr = (
            "std_delay" if "std_delay" in self.measures else "double(NULL) AS std_delay"
        )
        key_exprs = [
            f"'{self.name}' AS level",
            "agency",
            f"{self.item} AS item_id",
            "date",
        ]
        return df.selectExpr(*key_exprs, "total_trips", "mean_delay", std_expr)


_MEASURES = {"total_trips": "bigint", "mean_delay": "double"}
STOP_LEVEL = SummaryLevel("stop", "stop_id", _MEASURES)
ROUTE_LEVEL = SummaryLevel("route", "route_id", _MEASURES)
AGENCY_LEVEL = SummaryLevel("agency", "agency", {**_MEASURES, "std_delay": "double"})
LEVELS = (STOP_LEVEL, ROUTE_LEVEL, AGENCY_LEVEL)


class SummaryStore(ABC):
    """Storage written by the daily job and read by reports. Materialize summaries before writing."""

    @abstractmethod
    def create(self) -> None:
        """Create the tables that do not exist yet."""

    @abstractmethod
    def add_missing(self, summaries: DataFrame) -> None:
        """Append rows whose key is not already stored."""

    @abstractmethod
    def replace(self, agency_days: DataFrame, summaries: DataFrame) -> None:
        """Overwrite each given ``agency`` and ``date``, deleting those with no new summaries."""

    @abstractmethod
    def scan(self, level: SummaryLevel) -> DataFrame:
        """Read one level's table with support for predicate pushdown."""

    def replace_days(self, summaries: DataFrame) -> None:
        """Overwrite only the agency days present in ``summaries``."""
        self.replace(AGENCY_LEVEL.pick(summaries).select("agency", "date"), summaries)

    def read(
        self,
        level: SummaryLevel,
        agency: str | None = None,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Read one level's table, optionally filtered by agency and inclusive date bounds."""
        df = self.scan(level)
        if agency is not None:
            df = df.filter(col("agency") == agency)
        if first is not None:
            df = df.filter(col("date") >= first)
        if last is not None:
            df = df.filter(col("date") <= last)
        return df

    def read_all(self) -> DataFrame:
        """Union all three tables, with a ``level`` column identifying the source."""
        return reduce(
            DataFrame.unionByName, (level.label(self.scan(level)) for level in LEVELS)
        )


@dataclass(frozen=True)
class ParquetSummaryStore(SummaryStore):
    """Stores summaries as Parquet tables under ``root``, partitioned by date."""

    spark: SparkSession
    root: str

    def table(self, level: SummaryLevel) -> ParquetTable:
        """Return the Parquet table for ``level``."""
        path = f"{self.root}/{level.table}"
        return ParquetTable(self.spark, path, level.columns, list(level.key), ["date"])

    def create(self) -> None:
        self._on_all_levels(lambda level: self.table(level).create())

    def add_missing(self, summaries: DataFrame) -> None:
        self._on_all_levels(
            lambda level: self.table(level).insert_missing(level.pick(summaries))
        )

    def replace(self, agency_days: DataFrame, summaries: DataFrame) -> None:
        self._on_all_levels(
            lambda level: self.table(level).replace(agency_days, level.pick(summaries))
        )

    def scan(self, level: SummaryLevel) -> DataFrame:
        return self.table(level).read()

    def _on_all_levels(self, action: Callable[[SummaryLevel], None]) -> None:
        run_concurrently(self.spark, *(partial(action, level) for level in LEVELS))


_SQL_TYPES = {
    "string": "VARCHAR(512)",
    "date": "DATE",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
}


@dataclass(frozen=True)
class JdbcSummaryStore(SummaryStore):
    """Stores summaries in database tables with primary keys, for dashboards to query directly.

    ``properties`` holds the credentials and any Spark JDBC options. Reads and writes use at most
    ``connections`` parallel tasks. Replacing a day is a non-atomic delete and insert; if it is
    interrupted, rerun the job to complete it.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(self) -> None:
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(None, None, "%", None)
            existing_tables = set()
            while result_set.next():
                existing_tables.add(result_set.getString("TABLE_NAME").lower())
            for level in LEVELS:
                if level.table not in existing_tables:
                    connection.createStatement().executeUpdate(
                        _build_create_table_sql(level)
                    )

    def add_missing(self, summaries: DataFrame) -> None:
        self.create()
        for level in LEVELS:
            level_df = level.pick(summaries)
            existing_df = prune_scan(self.scan(level), level_df.select("date"))
            missing_df = level_df.join(existing_df, list(level.key), "left_anti")
            missing_df.write.jdbc(self.url, level.table, "append", self._options())

    def replace(self, agency_days: DataFrame, summaries: DataFrame) -> None:
        self.create()
        with self._transaction() as connection:
            delete_statements = [
                connection.prepareStatement(
                    f'DELETE FROM {level.table} WHERE "agency" = ? AND "date" = ?'
                )
                for level in LEVELS
            ]
            for agency, day in agency_days.toLocalIterator():
                for statement in delete_statements:
                    statement.setString(1, agency)
                    statement.setDate(2, day)
                    statement.addBatch()
            for statement in delete_statements:
                statement.executeBatch()
        self.add_missing(summaries)

    def scan(self, level: SummaryLevel) -> DataFrame:
        bounds_query = f'(SELECT MIN("date") AS oldest, MAX("date") AS newest FROM {level.table}) dates'
        min_date, max_date = self.spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        partition_options = {
            "partitionColumn": "date",
            "lowerBound": str(min_date),
            "upperBound": str(max_date),
        }
        options = self._options() | (partition_options if min_date != max_date else {})
        return self.spark.read.jdbc(self.url, level.table, properties=options)

    def _options(self) -> dict[str, str]:
        return {"numPartitions": str(self.connections), **self.properties}

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a transactional connection for statements that Spark's JDBC writer cannot issue."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def open_summary_store(spark: SparkSession, store: str | SummaryStore) -> SummaryStore:
    """Open a JDBC store for a ``jdbc:`` URL, or a Parquet store for any other location."""
    if not isinstance(store, str):
        return store
    store_cls = JdbcSummaryStore if store.startswith("jdbc:") else ParquetSummaryStore
    return store_cls(spark, store)


def _build_create_table_sql(level: SummaryLevel) -> str:
    column_defs = [
        f'"{name}" {_SQL_TYPES[dtype]} NOT NULL' for name, dtype in level.key.items()
    ]
    column_defs += [
        f'"{name}" {_SQL_TYPES[dtype]}' for name, dtype in level.measures.items()
    ]
    primary_key = ", ".join(f'"{name}"' for name in level.key)
    return f"CREATE TABLE {level.table} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"

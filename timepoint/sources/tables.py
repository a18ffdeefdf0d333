"""Appends, replacements and upserts on partitioned Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from timepoint.operators.partitioning import prune_scan
from timepoint.schemas import Columns
from timepoint.sources.dataset import read_parquet
from timepoint.workspace import exists


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table with a declared schema, key and partition columns.

    Partition columns must be non-null, and a key must always map to the same partition. Methods that look
    up existing rows read only the partitions affected by their input. They evaluate the input more than
    once, so materialize it first if it is expensive to compute.
    """

    spark: SparkSession
    path: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(self._no_rows())

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not self.exists():
            return self._no_rows()
        df = read_parquet(self.spark, self.path, self.columns)
        return restore_empty_partition_values(df, self.partition_by).selectExpr(
            *self.columns
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions present in ``df``. Pruning is approximate and may include others."""
        if not self.exists():
            return self._no_rows()
        return prune_scan(self.read(), df.select(*self.partition_by))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._writer(df).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite"
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``.

        Spark commits them only after every task has succeeded, so ``df`` may read from this table.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite")

    def insert_missing(self, df: DataFrame, lookup_df: DataFrame | None = None) -> None:
        """Append rows whose key is not already stored.

        ``lookup_df`` must include every stored row whose key could match. Defaults to the affected partitions.
        """
        existing_df = self.read_partitions_of(df) if lookup_df is None else lookup_df
        self.append(_anti_join(df, existing_df, self.key))

    def upsert(self, df: DataFrame, key: Sequence[str] | None = None) -> None:
        """Insert or replace rows by ``key``, which defaults to the table's key."""
        unchanged_df = _anti_join(self.read_partitions_of(df), df, key or self.key)
        self.overwrite_partitions(unchanged_df.unionByName(self._conform(df)))

    def replace(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching ``scope_df``, even those without a replacement, and insert ``df``.

        ``scope_df`` must also cover the new rows and include the partition columns, which must
        be dates or numbers.
        """
        if not self.exists():
            self.overwrite_partitions(df)
            return
        existing_df = self.read_partitions_of(scope_df)
        merged_df = _anti_join(existing_df, scope_df, scope_df.columns).unionByName(
            self._conform(df)
        )
        # Dynamic overwrite skips partitions with no output rows, so collect them first to clear afterwards.
        empty_partitions = existing_df.select(*self.partition_by).subtract(
            merged_df.select(*self.partition_by)
        )
        partition_dirs = [
            "/".join(f"{name}={value}" for name, value in partition.asDict().items())
            for partition in empty_partitions.collect()
        ]
        self.overwrite_partitions(merged_df)
        for partition_dir in partition_dirs:
            empty_df = self._no_rows().drop(*self.partition_by)
            empty_df.write.parquet(f"{self.path}/{partition_dir}", "overwrite")

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_partitioned_writer(self._conform(df), self.partition_by)


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that writes one file per small partition and splits large ones across tasks."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def restore_empty_partition_values(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads back as null."""
    return df.fillna("", list(partition_by))


def infer_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Return a table definition with the schema of ``df``."""
    return ParquetTable(
        df.sparkSession, path, dict(df.dtypes), partition_by=partition_by
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Write ``df`` to ``path``, overwriting any existing table."""
    table = infer_table(df, path, partition_by)
    table.overwrite(df)
    return table


def _anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    join_condition = " AND ".join(f"own.{name} <=> other.{name}" for name in key)
    return left_df.alias("own").join(
        right_df.alias("other"), expr(join_condition), "left_anti"
    )

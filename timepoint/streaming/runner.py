"""Building blocks for streaming jobs with exactly-once table updates."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from timepoint.operators.partitioning import prune_scan, spread
from timepoint.operators.ranking import first_per_key
from timepoint.schemas import MESSAGE_KEY, Columns
from timepoint.sources.log import PositionLog, open_log
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import exists, scratch_scope


@dataclass(frozen=True)
class BatchJournal:
    """A write-ahead log of a micro-batch's changes, kept in the checkpoint until the next batch starts.

    Spark replays a micro-batch after a failure, when some tables may already contain part of
    it. Recomputing the changes from those tables would double-count that part. Changes are therefore
    journaled before any table is modified, and applied with idempotent writes.
    """

    folder: str
    batch_id: int

    def holds(self, spark: SparkSession, entry_name: str = "changes") -> bool:
        """Return whether a previous attempt at this micro-batch committed a non-empty entry."""
        entry_path = f"{self.folder}/{entry_name}"
        return exists(spark, f"{entry_path}/batch={self.batch_id}") and exists(
            spark, f"{entry_path}/_SUCCESS"
        )

    def record(
        self,
        df: DataFrame,
        compute_changes: Callable[[DataFrame], DataFrame],
        entry_name: str = "changes",
    ) -> DataFrame:
        """Journal and return ``compute_changes(df)``, reusing a previous attempt's entry if present."""
        spark = df.sparkSession
        entry_path = f"{self.folder}/{entry_name}"
        if self.holds(spark, entry_name):
            return spark.read.parquet(f"{entry_path}/batch={self.batch_id}")
        changes_df = compute_changes(df).withColumn("batch", lit(self.batch_id))
        writer = changes_df.write.partitionBy("batch").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(entry_path, "overwrite")
        return spark.read.schema(changes_df.schema).parquet(entry_path).drop("batch")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a ``version`` column set to the micro-batch ID."""
        return df.withColumn("version", lit(self.batch_id))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table updated by appending, so write cost scales with batch size and existing data is not lost.

    ``records`` may hold several rows per key, and reads keep the first by ``precedence``. Appending
    the same records again is therefore idempotent.
    """

    records: ParquetTable
    precedence: Sequence[str | Column]
    compact_every: int

    def read(self) -> DataFrame:
        """Return the highest-precedence record for each key."""
        return self.settle(self.records.read())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the deduplicated records matching ``keys_df``, which must include the partition columns."""
        if not self.records.exists():
            return self.records.read()
        existing_df = prune_scan(self.records.read_partitions_of(keys_df), keys_df)
        return self.settle(
            existing_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the first record in ``precedence`` order."""
        dedup_key = list(dict.fromkeys([*self.records.key, *self.records.partition_by]))
        return first_per_key(df, dedup_key, self.precedence)

    def compacts(self, journal: BatchJournal) -> bool:
        """Return whether compaction is due in this micro-batch."""
        return (journal.batch_id + 1) % self.compact_every == 0

    def add(self, df: DataFrame, journal: BatchJournal) -> None:
        """Append records, compacting the affected partitions every ``compact_every`` micro-batches.

        The compacted rows are journaled, so a failure during the partition overwrite is recoverable.
        """
        if not self.compacts(journal):
            self.records.append(df)
            return

        def compact_partitions(new_df: DataFrame) -> DataFrame:
            existing_df = self.records.read_partitions_of(new_df)
            return self.settle(
                existing_df.unionByName(new_df.select(existing_df.columns))
            )

        entry_name = f"compacted-{self.records.path.rstrip('/').rpartition('/')[2]}"
        self.records.overwrite_partitions(
            journal.record(df, compact_partitions, entry_name)
        )


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that maintain the table at ``output``, with progress and state in ``checkpoint``.

    Superseded rows may remain until compaction, every ``compact_every`` micro-batches; ``result`` excludes them.
    """

    spark: SparkSession
    _: KW_ONLY
    output: str
    checkpoint: str
    compact_every: int = 50

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def process(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. ``"10 seconds"``), or run until caught up if None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.source().writeStream.outputMode("update").foreachBatch(self.deliver)
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input since the last checkpoint and return the result."""
        self.start().awaitTermination()
        return self.result()

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch as the ``foreachBatch`` callback."""
        with scratch_scope():
            self.process(batch_df, BatchJournal(f"{self.checkpoint}/journal", batch_id))

    def state_path(self, table_name: str) -> str:
        """Return the path of a state table in the checkpoint directory."""
        return f"{self.checkpoint}/tables/{table_name}"

    def versioned_table(
        self,
        path: str,
        schema: Columns,
        key: Sequence[str],
        partition_by: Sequence[str],
    ) -> MergeOnReadTable:
        """Return a merge-on-read table that keeps the latest ``version`` of each key."""
        table = ParquetTable(
            self.spark, path, {**schema, "version": "bigint"}, key, partition_by
        )
        return MergeOnReadTable(table, [desc("version")], self.compact_every)


@dataclass(frozen=True, kw_only=True)
class LogStreamJob(StreamJob):
    """Base class for jobs that consume the position log topics of ``agencies``."""

    log: str | PositionLog
    agencies: DataFrame

    def source(self) -> DataFrame:
        return open_log(self.spark, self.log).read_stream()

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        super().deliver(spread(batch_df, *MESSAGE_KEY), batch_id)

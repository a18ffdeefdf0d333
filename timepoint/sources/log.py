"""The position log, backed by Parquet files or Kafka. Both backends return the ``POSITION_LOG`` schema."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc,
    expr,
    lit,
    map_from_entries,
    ntile,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from timepoint.functions.clock import floor_to
from timepoint.operators.partitioning import broadcast_if_small, spread
from timepoint.operators.sequences import with_preceding_sum
from timepoint.schemas import LOG_PARTITION_KEY, MESSAGE_KEY, POSITION_LOG
from timepoint.sources.dataset import read_parquet, stream_parquet
from timepoint.sources.tables import ParquetTable
from timepoint.workspace import exists, materialize, release

# Kafka's sentinel offsets for the oldest retained message and the end of a partition.
EARLIEST, LATEST = -2, -1

_END_OFFSETS_SCHEMA = {"topic": "string", "partition": "bigint", "end_offset": "bigint"}
_RANGES_PER_TOPIC = 16
_SKIPPED_RANGES = 256


@dataclass(frozen=True)
class ParquetLog:
    """A log backed by a Parquet file or directory. Streaming preserves log order only if files arrive in order."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    partitions_per_topic: int = 3

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return read_parquet(self.spark, self.path, POSITION_LOG).select(*POSITION_LOG)

    def read_from(self, starts: DataFrame) -> DataFrame:
        """Read from each partition's ``start_offset`` or earlier. Unlisted partitions are read in full."""
        return self.read().filter(_build_start_offset_filter(starts))

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read the retained messages in each partition's ``[start_offset, end_offset)`` range."""
        return (
            spread(self.read_from(ranges), *MESSAGE_KEY)
            .join(broadcast_if_small(ranges), LOG_PARTITION_KEY)
            .filter("offset >= start_offset AND offset < end_offset")
            .select(*POSITION_LOG)
        )

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from the oldest or resuming from a checkpoint."""
        return stream_parquet(
            self.spark, self.path, POSITION_LOG, self.files_per_batch
        ).select(*POSITION_LOG)

    def address(self, messages: DataFrame, order: Sequence[str]) -> DataFrame:
        """Assign a partition and offset to each (``topic``, ``logged_at``, ``value``) row for ``publish``.

        Messages have no key, so they are hash-partitioned on the ``order`` columns. Offsets continue
        from the stored end offsets, ordered by ``logged_at`` and then by ``order``.
        """
        partition = pmod(xxhash64(*order), lit(self.partitions_per_topic))
        minute = floor_to(unix_seconds("logged_at"), 60)
        numbered = with_preceding_sum(
            messages.withColumn("partition", partition),
            LOG_PARTITION_KEY,
            minute,
            ["logged_at", *order],
            lit(1),
            "earlier",
        )
        offset = zeroifnull("end_offset") + col("earlier")
        with_offsets = numbered.join(
            self._end_offsets(), LOG_PARTITION_KEY, "left"
        ).withColumn("offset", offset)
        return with_offsets.select(*POSITION_LOG)

    def publish(self, messages: DataFrame, is_retry: bool = False) -> None:
        """Append the materialized output of ``address``. If ``is_retry``, skip messages already in the log.

        The new end offsets are saved first, so a failure can leave a gap but never reuses an offset.
        """
        end_offsets = messages.selectExpr(
            *LOG_PARTITION_KEY, "offset + 1 AS end_offset"
        ).union(self._end_offsets())
        end_offsets = end_offsets.groupBy(LOG_PARTITION_KEY).agg(
            F.max("end_offset").alias("end_offset")
        )
        if self._table.exists():
            end_offsets = materialize(end_offsets)
        end_offsets.write.parquet(self._ends_path, "overwrite")
        release(end_offsets)
        if is_retry:
            starts = messages.groupBy(LOG_PARTITION_KEY).agg(
                F.min("offset").alias("start_offset")
            )
            messages = messages.join(self.read_from(starts), MESSAGE_KEY, "left_anti")
        self._table.append(messages.withColumn("log", col("topic")))

    @property
    def _table(self) -> ParquetTable:
        # Keep the topic as a data column too, so a filter on topic and offset can skip row groups.
        return ParquetTable(
            self.spark,
            self.path,
            {**POSITION_LOG, "log": "string"},
            MESSAGE_KEY,
            ["log"],
        )

    @property
    def _ends_path(self) -> str:
        return f"{self.path}/_meta/end_offsets"

    def _end_offsets(self) -> DataFrame:
        """Return the saved end offsets. Scan the log only if they were never saved or were lost in a failure."""
        if exists(self.spark, f"{self._ends_path}/_SUCCESS"):
            return read_parquet(self.spark, self._ends_path, _END_OFFSETS_SCHEMA)
        return (
            self._table.read()
            .groupBy(LOG_PARTITION_KEY)
            .agg((F.max("offset") + 1).alias("end_offset"))
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by Kafka topics. Requires Spark's ``spark-sql-kafka`` connector on the classpath."""

    spark: SparkSession
    servers: str
    topics: Sequence[str]
    stream_from: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return self._load(self.spark.read, {"subscribe": ",".join(self.topics)})

    def read_from(self, starts: DataFrame) -> DataFrame:
        """Read from each partition's ``start_offset``. Unlisted partitions are read in full."""
        offsets = self._partitions().join(
            starts.select(*LOG_PARTITION_KEY, "start_offset"), LOG_PARTITION_KEY, "left"
        )
        ranges = offsets.fillna({"start_offset": EARLIEST}).withColumn(
            "end_offset", lit(LATEST)
        )
        return self.read_ranges(ranges)

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read the retained messages in each partition's ``[start_offset, end_offset)`` range."""
        return self._load(self.spark.read, build_kafka_range_options(ranges))

    def read_stream(self) -> DataFrame:
        """Stream messages, starting from ``stream_from`` or resuming from a checkpoint."""
        source_options = {
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.stream_from,
        }
        return self._load(self.spark.readStream, source_options)

    def address(self, messages: DataFrame, order: Sequence[str]) -> DataFrame:
        """Sort messages within each Spark partition. Kafka assigns their log partitions and offsets."""
        return messages.sortWithinPartitions("logged_at", *order).select(
            "topic", "value"
        )

    def publish(self, messages: DataFrame, is_retry: bool = False) -> None:
        """Send each ``value`` to its ``topic`` without a key. A retry may produce duplicates."""
        messages.write.format("kafka").options(**self._connection()).save()

    def _partitions(self) -> DataFrame:
        """List the topics' current partitions. A reader that sets explicit offsets must specify all of them."""
        settings = {
            name.removeprefix("kafka."): value
            for name, value in self._connection().items()
        }
        admin = self.spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
            settings
        )
        try:
            topics = admin.describeTopics(list(self.topics)).allTopicNames().get()
            counts = [
                (topic, topics[topic].partitions().size()) for topic in self.topics
            ]
        finally:
            admin.close()
        partition_counts = self.spark.createDataFrame(
            counts, "topic string, count bigint"
        )
        return partition_counts.selectExpr(
            "topic", "explode(sequence(0, count - 1)) AS partition"
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, source_options: Mapping[str, str]) -> DataFrame:
        options = {"failOnDataLoss": "false", **self._connection(), **source_options}
        return (
            reader.format("kafka")
            .options(**options)
            .load()
            .withColumns(
                {"partition": expr("bigint(partition)"), "logged_at": col("timestamp")}
            )
            .select(*POSITION_LOG)
        )


PositionLog = ParquetLog | KafkaLog


def open_log(spark: SparkSession, log: str | PositionLog) -> PositionLog:
    """Open a path as a ``ParquetLog``, or return a log instance unchanged."""
    return ParquetLog(spark, log) if isinstance(log, str) else log


def build_offsets_json(column: str) -> Column:
    """Aggregate one topic's offsets into the ``{topic: {partition: offset}}`` JSON that Kafka readers expect."""
    offsets = map_from_entries(sort_array(collect_list(struct("partition", column))))
    return to_json(create_map("topic", offsets))


def build_kafka_range_options(ranges: DataFrame) -> dict[str, str]:
    """Build Kafka reader options that select exactly the given offset ranges."""
    per_topic = ranges.groupBy("topic").agg(
        to_json(create_map("topic", sort_array(collect_list("partition")))).alias(
            "assign"
        ),
        build_offsets_json("start_offset").alias("startingOffsets"),
        build_offsets_json("end_offset").alias("endingOffsets"),
    )
    topic_rows = per_topic.collect()
    option_names = per_topic.columns[1:]
    return {
        name: "{" + ",".join(row[name][1:-1] for row in topic_rows) + "}"
        for name in option_names
    }


def _build_start_offset_filter(starts: DataFrame) -> Column:
    """Build a bounded-size pushdown filter that skips messages below their partition's start offset.

    In a topic with many partitions, consecutive ones share a clause using their minimum start offset.
    A clause never covers a partition without a start offset, and the highest offsets take priority.
    """
    topic_window = Window.partitionBy("topic").orderBy("partition")
    contiguous_group = col("partition") - row_number().over(topic_window)
    partition_ranges = (
        starts.filter("start_offset > 0")
        .withColumns(
            {
                "run": contiguous_group,
                "span": ntile(_RANGES_PER_TOPIC).over(topic_window),
            }
        )
        .groupBy("topic", "run", "span")
        .agg(
            F.min("partition"), F.max("partition"), F.min("start_offset").alias("floor")
        )
        .orderBy(desc("floor"))
        .take(_SKIPPED_RANGES)
    )
    skip_predicates = defaultdict(list)
    for topic, _, _, first, last, min_offset in partition_ranges:
        literal = f"string(X'{topic.encode().hex()}')"
        skip_predicates[literal].append(
            f"partition >= {first} AND partition <= {last} AND offset < {min_offset}"
        )
    clauses = (
        f"topic = {literal} AND ({' OR '.join(predicates)})"
        for literal, predicates in skip_predicates.items()
    )
    return ~expr(" OR ".join(clauses) or "false")

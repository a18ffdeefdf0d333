"""Queries over the feeds, the position log and its offsets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.jobs.delays import commit_offsets, offsets_table
from timepoint.jobs.ingest import publish_feeds, quarantine_messages
from timepoint.plans import feeds, offsets, pings
from timepoint.queries.inputs import LOG_END, QueryInputs
from timepoint.schemas import MESSAGE_KEY
from timepoint.sources.messages import PING_COLUMNS
from timepoint.sources.tables import overwrite_table
from timepoint.workspace import materialize, allocate_temp_path


def feed_to_position_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw feed snapshots and publish each vehicle position to its agency's topic."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "published")
    messages = publish_feeds(
        data.snapshots(),
        data["agencies"],
        f"{output_dir}/log",
        f"{output_dir}/undecodable",
    )
    return messages.selectExpr(
        "snapshot_id", "entity_no", "topic", *PING_COLUMNS, "value"
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each feed's health by failed polls, stale payloads and report age."""
    return feeds.compute_feed_health(QueryInputs(spark, data_dir).snapshots())


def ping_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from registered topics into flat, typed pings."""
    data = QueryInputs(spark, data_dir)
    decoded = pings.decode_pings(data.messages(), data["agencies"])
    return decoded.selectExpr(*MESSAGE_KEY, "agency", *PING_COLUMNS)


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are invalid for tracking and return them with their rejection reason."""
    data = QueryInputs(spark, data_dir)
    output_dir = allocate_temp_path(spark, "screened")
    table = quarantine_messages(
        data.messages(),
        data["agencies"],
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )
    return table.read().selectExpr(
        *MESSAGE_KEY, "agency", "reason", "octet_length(value) AS value_bytes"
    )


def late_ping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings that were logged out of order, with their lateness."""
    data = QueryInputs(spark, data_dir)
    return pings.find_out_of_order_pings(
        pings.get_identified_pings(data.messages(), data["agencies"])
    )


def offset_resume_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the hourly job's resume offset and message backlog for each partition.

    Each topic's starting offsets are written to ``output`` in the format Kafka readers expect.
    """
    data = QueryInputs(spark, data_dir)
    plan = materialize(
        offsets.build_resume_plan(
            data["position_log"], data["offset_ledger"], data["agencies"]
        )
    )
    overwrite_table(
        offsets.get_starting_offsets(plan),
        output or allocate_temp_path(spark, "starts"),
    )
    return plan


def offset_commit(
    spark: SparkSession, data_dir: str, now: datetime = LOG_END
) -> DataFrame:
    """Commit the log's end offsets to a copy of the ledger and return the diff."""
    data = QueryInputs(spark, data_dir)
    ledger = offsets_table(spark, allocate_temp_path(spark, "ledger"))
    ledger.overwrite(data["offset_ledger"])
    ranges = offsets.get_unread_ranges(
        data["position_log"], ledger.read(), data["agencies"]
    )
    commit_offsets(ledger, materialize(ranges), now)
    return offsets.diff_ledger(data["offset_ledger"], ledger.read())


def log_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the log and report whether the hourly job has advanced past them."""
    data = QueryInputs(spark, data_dir)
    return offsets.find_missing_offset_ranges(
        data["position_log"], data["offset_ledger"]
    )

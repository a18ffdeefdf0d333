"""Offset tracking for incremental jobs, and data loss detection for the log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    when,
)

from timepoint.operators.partitioning import broadcast_if_small
from timepoint.operators.sequences import collapse_consecutive_runs
from timepoint.schemas import LOG_PARTITION_KEY
from timepoint.sources.log import EARLIEST, build_offsets_json

# The hourly delay job's name in the offset ledger.
HOURLY_JOB = "batch_job"

LEDGER_KEY = ["topic", "job_type", "partition"]

_OFFSETS_PER_BLOCK = 2**17


class UnknownTopicError(KeyError):
    """Raised when a topic is not registered or has no partition in the log."""


def saved_offsets(ledger: DataFrame, job_type: str = HOURLY_JOB) -> DataFrame:
    """Return a job's committed ``next_offset`` for each partition."""
    return ledger.filter(col("job_type") == job_type).select(
        *LOG_PARTITION_KEY, "next_offset"
    )


def get_unread_ranges(
    messages: DataFrame,
    ledger: DataFrame,
    agencies: DataFrame,
    job_type: str = HOURLY_JOB,
    logged_before: datetime | None = None,
) -> DataFrame:
    """Return ``start_offset``, ``end_offset`` and ``pending`` per partition of each registered topic.

    ``end_offset`` is one past the latest message, or the latest one before ``logged_before`` if given.
    Messages that expired since the last run are not counted.
    """
    if logged_before is not None:
        messages = messages.filter(col("logged_at") < logged_before)
    return (
        messages.join(
            broadcast_if_small(saved_offsets(ledger, job_type)),
            LOG_PARTITION_KEY,
            "left",
        )
        .withColumn("start_offset", coalesce("next_offset", lit(EARLIEST)))
        .groupBy(*LOG_PARTITION_KEY, "start_offset")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            count_if(expr("offset >= start_offset")).alias("pending"),
        )
        .join(agencies.select("topic"), "topic")
    )


def build_resume_plan(
    messages: DataFrame,
    ledger: DataFrame,
    agencies: DataFrame,
    job_type: str = HOURLY_JOB,
) -> DataFrame:
    """Extend ``get_unread_ranges`` with each topic's ``mode``: ``saved``, or ``earliest`` if never read."""
    committed_topics = (
        saved_offsets(ledger, job_type)
        .selectExpr("topic", "'saved' AS mode")
        .distinct()
    )
    return (
        get_unread_ranges(messages, ledger, agencies, job_type)
        .join(committed_topics, "topic", "left")
        .fillna({"mode": "earliest"})
        .select(*LOG_PARTITION_KEY, "mode", "start_offset", "end_offset", "pending")
    )


def get_starting_offsets(resume_plan: DataFrame) -> DataFrame:
    """Return each topic's ``start``: ``earliest``, or JSON of the form ``{topic: {partition: offset}}``."""
    start = when(col("mode") == "earliest", "earliest").otherwise(
        build_offsets_json("start_offset")
    )
    return resume_plan.groupBy("topic", "mode").agg(start.alias("start")).drop("mode")


def get_topic_starting_offsets(resume_plan: DataFrame, topic: str) -> str:
    """Return the value of Kafka's ``startingOffsets`` option for one topic."""
    row = get_starting_offsets(resume_plan.filter(col("topic") == topic)).first()
    if row is None:
        raise UnknownTopicError(topic)
    return row["start"]


def build_ledger_updates(
    ranges: DataFrame, now: datetime, job_type: str = HOURLY_JOB
) -> DataFrame:
    """Build the ledger rows that commit ``ranges``. Empty ranges are skipped, so offsets never decrease."""
    return ranges.filter("pending > 0").select(
        *LOG_PARTITION_KEY,
        lit(job_type).alias("job_type"),
        col("end_offset").alias("next_offset"),
        lit(now).alias("updated_at"),
    )


def diff_ledger(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ledger after a commit, with each row's ``action``: ``inserted``, ``updated`` or ``kept``."""
    previous_offsets = before.selectExpr(*LEDGER_KEY, "next_offset AS earlier")
    action = (
        when(isnull("earlier"), "inserted")
        .when(expr("next_offset <> earlier"), "updated")
        .otherwise("kept")
    )
    return after.join(previous_offsets, LEDGER_KEY, "left").select(
        *LEDGER_KEY, "next_offset", action.alias("action"), "updated_at"
    )


def find_missing_offset_ranges(
    messages: DataFrame, ledger: DataFrame, job_type: str = HOURLY_JOB
) -> DataFrame:
    """Find the missing offset ranges that a consumer would silently skip.

    A ``hole`` is a gap between retained messages. An ``expired`` range was deleted from the start of
    a partition before the job read it. ``unread`` is true if the job has not yet read past the range.
    """
    contiguous_ranges = collapse_consecutive_runs(
        _get_retained_ranges(messages),
        LOG_PARTITION_KEY,
        block=floor(col("low") / _OFFSETS_PER_BLOCK),
        order=["low"],
        carry=["high"],
        continues=lambda prev, curr: curr["low"] == prev["high"] + 1,
        totals={},
    )
    committed_offsets = saved_offsets(ledger, job_type)
    gaps = contiguous_ranges.join(
        committed_offsets, LOG_PARTITION_KEY, "left"
    ).selectExpr(
        *committed_offsets.columns,
        "last.high + 1 AS first_missing",
        "following.low AS resumes",
        "'hole' AS kind",
    )
    earliest_offsets = messages.groupBy(LOG_PARTITION_KEY).agg(
        F.min("offset").alias("resumes")
    )
    expired_ranges = earliest_offsets.join(
        committed_offsets, LOG_PARTITION_KEY
    ).selectExpr("*", "next_offset AS first_missing", "'expired' AS kind")
    return (
        gaps.unionByName(expired_ranges)
        .filter("first_missing < resumes")
        .selectExpr(
            *LOG_PARTITION_KEY,
            "first_missing",
            "resumes - 1 AS last_missing",
            "resumes - first_missing AS missing",
            "kind",
            "next_offset IS NULL OR resumes > next_offset AS unread",
        )
    )


def _get_retained_ranges(messages: DataFrame) -> DataFrame:
    """Return the retained offsets as inclusive ranges from ``low`` to ``high``.

    Offsets are packed into 64-bit masks before the shuffle, and only masks with a gap are unpacked.
    """
    set_bits_expr = "filter(sequence(0, 63), place -> getbit(mask, place) = 1)"
    return (
        messages.groupBy(*LOG_PARTITION_KEY, expr("offset - (offset & 63) AS base"))
        .agg(expr("bit_or(shiftleft(1L, int(offset & 63))) AS mask"))
        .selectExpr("*", f"explode(if(mask = -1, array(0), {set_bits_expr})) AS place")
        .selectExpr(
            *LOG_PARTITION_KEY,
            "base + place AS low",
            "base + if(mask = -1, 63, place) AS high",
        )
    )

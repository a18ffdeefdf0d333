"""Build position messages and feed health metrics from feed polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    sha2,
    struct,
    unix_seconds,
    zeroifnull,
)

from timepoint.functions.clock import HOUR, floor_to
from timepoint.operators.partitioning import broadcast_if_small
from timepoint.operators.ranking import exact_quantiles
from timepoint.operators.sequences import with_preceding_max
from timepoint.sources.feed import decode_snapshots
from timepoint.sources.messages import build_message_json
from timepoint.workspace import materialize

FEED_KEY = ["agency", "feed"]

_POLL_ORDER = ["fetched_at", "snapshot_id"]


def build_position_messages(decoded: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return the topic, ping columns and JSON ``value`` for each vehicle position of a registered agency.

    A decoded number that overflows its ping column becomes null in that column but is preserved in the JSON.
    """
    return (
        decoded.join(broadcast_if_small(agencies.select("agency", "topic")), "agency")
        .select(
            "snapshot_id",
            "topic",
            col("fetched_at").alias("logged_at"),
            inline("positions"),
        )
        .withColumn("value", build_message_json())
        .withColumns(
            {
                "direction_id": col("direction_id").cast("string"),
                "current_status": col("current_status").cast("string"),
                "current_stop_sequence": col("current_stop_sequence").try_cast("int"),
                "timestamp": col("timestamp").try_cast("bigint"),
            }
        )
    )


def compute_feed_health(snapshots: DataFrame) -> DataFrame:
    """Compute per-feed health metrics: failed polls, polls identical to the previous one, and report age.

    Payloads are compared by their SHA-256 digests, so they are decoded once and never shuffled.
    """
    decoded = decode_snapshots(snapshots.withColumn("digest", sha2("payload", 256)))
    age_expr = "double(unix_seconds(fetched_at) - CAST(p.timestamp AS decimal(20)))"
    reports_expr = f"transform(positions, p -> named_struct('vehicle_id', p.vehicle_id, 'age', {age_expr}))"
    polls = materialize(
        decoded.selectExpr(
            *FEED_KEY, *_POLL_ORDER, "digest", f"{reports_expr} AS reports"
        )
    )

    hour = floor_to(unix_seconds("fetched_at"), HOUR)
    poll_struct = struct(*_POLL_ORDER, "digest")
    polls_with_size = polls.withColumn("size", array_size("reports"))
    poll_stats = (
        with_preceding_max(
            polls_with_size, FEED_KEY, hour, _POLL_ORDER, poll_struct, "previous"
        )
        .groupBy(FEED_KEY)
        .agg(
            count("*").alias("polls"),
            count_if(isnull("size")).alias("failed"),
            count_if(expr("size IS NOT NULL AND digest = previous.digest")).alias(
                "frozen"
            ),
            zeroifnull(F.sum("size")).alias("positions"),
        )
    )
    positions = polls.select(*FEED_KEY, inline("reports"))
    vehicle_counts = positions.groupBy(FEED_KEY).agg(
        count_distinct("vehicle_id").alias("vehicles")
    )
    median_ages = exact_quantiles(
        positions, FEED_KEY, "age", {"median_age_seconds": 0.5}
    ).drop("values")
    return (
        poll_stats.join(vehicle_counts, FEED_KEY, "left")
        .join(median_ages, FEED_KEY, "left")
        .fillna({"vehicles": 0})
    )

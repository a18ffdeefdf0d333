"""Jobs that ingest vehicle positions into the log and validate its messages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from timepoint.plans.feeds import build_position_messages
from timepoint.plans.pings import validate_messages
from timepoint.schemas import MESSAGE_KEY
from timepoint.sources.feed import decode_snapshots
from timepoint.sources.log import PositionLog, open_log
from timepoint.sources.tables import ParquetTable, infer_table
from timepoint.workspace import materialize, materialize_and_count, scratch_scope

logger = logging.getLogger(__name__)


def publish_feeds(
    snapshots: DataFrame,
    agencies: DataFrame,
    log: str | PositionLog,
    dead_letter_path: str,
) -> DataFrame:
    """Publish each vehicle position in the snapshots to its agency's topic, and return the messages.

    Snapshots that fail to decode are appended to the table at ``dead_letter_path`` and do not fail the job.
    """
    log = open_log(snapshots.sparkSession, log)
    messages = decode_polls(snapshots, agencies, dead_letter_path)
    with scratch_scope():
        log.publish(materialize(assign_log_offsets(messages, log)))
    return messages


def decode_polls(
    snapshots: DataFrame, agencies: DataFrame, dead_letter_path: str
) -> DataFrame:
    """Decode snapshots into position messages, recording each failed snapshot once at ``dead_letter_path``."""
    decode_failed = isnull("positions")
    decoded, failure_count = materialize_and_count(
        decode_snapshots(snapshots), decode_failed
    )
    if failure_count:
        logger.warning(
            "%d snapshots did not decode; they are listed in %s",
            failure_count,
            dead_letter_path,
        )
        failed_snapshots = decoded.filter(decode_failed).drop("positions")
        table = infer_table(failed_snapshots, dead_letter_path)
        table.append(failed_snapshots.join(table.read(), "snapshot_id", "left_anti"))
    return build_position_messages(decoded, agencies)


def assign_log_offsets(messages: DataFrame, log: PositionLog) -> DataFrame:
    """Encode messages from ``decode_polls`` and assign their log offsets in snapshot and entity order."""
    encoded = messages.withColumn("value", col("value").cast("binary"))
    return log.address(encoded, order=["snapshot_id", "entity_no"])


@scratch_scope()
def quarantine_messages(
    messages: DataFrame, agencies: DataFrame, clean: str, quarantine: str
) -> ParquetTable:
    """Write valid pings to ``clean``, quarantine messages unusable for tracking and return the quarantine table.

    Quarantined messages keep their raw payload, so they can be replayed once the cause is fixed.
    """
    is_invalid = isnotnull("reason")
    validated = validate_messages(messages, agencies).withColumn(
        "value", when(is_invalid, col("value"))
    )
    validated, invalid_count = materialize_and_count(validated, is_invalid)
    logger.info("quarantining %d messages in %s", invalid_count, quarantine)
    valid_pings = validated.filter(~is_invalid).drop("reason", "value")
    infer_table(valid_pings, clean).overwrite(valid_pings)
    invalid_messages = validated.filter(is_invalid).select(
        *MESSAGE_KEY, "logged_at", "agency", "reason", "value"
    )
    table = infer_table(invalid_messages, quarantine, ["reason"])
    table.overwrite(invalid_messages)
    return table

"""The nightly rollup and other jobs that maintain the summary tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from timepoint.jobs.delays import fact_table
from timepoint.operators.partitioning import filter_by_keys
from timepoint.plans.delays import TIME_STRING_COLUMNS, deduplicate_arrivals
from timepoint.plans.releases import restate_arrivals
from timepoint.plans.rollups import SUMMARY_KEY, build_daily_summaries, get_rollup_days
from timepoint.plans.trends import build_daily_sketches
from timepoint.schemas import ARRIVAL_KEY
from timepoint.sources.summaries import SummaryStore
from timepoint.sources.tables import ParquetTable, infer_table
from timepoint.workspace import materialize, scratch_scope


def compute_summaries(facts: DataFrame) -> DataFrame:
    """Compute daily summaries from deduplicated facts, materialized once for all three summary tables."""
    return materialize(
        build_daily_summaries(deduplicate_arrivals(facts.drop(*TIME_STRING_COLUMNS)))
    )


@scratch_scope()
def roll_up_day(
    facts: DataFrame,
    agencies: DataFrame,
    store: SummaryStore,
    now: datetime,
    lag_days: int = 1,
) -> None:
    """Summarise each agency's local date ``lag_days`` before ``now``, reading only that day's facts."""
    store.replace_days(
        compute_summaries(
            filter_by_keys(facts, get_rollup_days(agencies, now, lag_days))
        )
    )


@scratch_scope()
def backfill_summaries(facts: DataFrame, store: SummaryStore) -> None:
    """Insert missing summary rows, leaving existing rows unchanged."""
    store.create()
    store.add_missing(compute_summaries(facts))


def refresh_summaries(
    facts: DataFrame, new_facts: DataFrame, store: SummaryStore
) -> DataFrame:
    """Recompute summaries for each (agency, day) in ``new_facts``, using both new and existing facts.

    Returns the keys written, each with its ``action``: ``inserted`` or ``updated``. It is safe for
    ``facts`` to already contain the new rows. Reads ``new_facts`` more than once.
    """
    affected_days = new_facts.select("agency", "day")
    refreshed = compute_summaries(
        filter_by_keys(facts, affected_days).unionByName(new_facts)
    )
    existing = filter_by_keys(
        store.read_all(), affected_days.withColumnRenamed("day", "date")
    )
    actions = materialize(
        refreshed.select(SUMMARY_KEY)
        .join(
            existing.select(*SUMMARY_KEY, lit("updated").alias("action")),
            SUMMARY_KEY,
            "left",
        )
        .fillna({"action": "inserted"})
    )
    store.replace_days(refreshed)
    return actions


def restate_archive(
    facts: DataFrame,
    released_stop_times: DataFrame,
    agencies: DataFrame,
    output: str,
    store: SummaryStore,
) -> DataFrame:
    """Write a copy of the facts restated against the released stop times, and return each arrival's outcome.

    Withdrawn arrivals are excluded from the copy. Summaries are replaced only for the (agency, day) pairs
    affected by a release, and are deleted for days with no remaining arrivals.
    """
    restated = materialize(
        restate_arrivals(deduplicate_arrivals(facts), released_stop_times, agencies)
    )
    corrected = restated.filter("action <> 'withdrawn'")
    fact_table(facts.sparkSession, output).overwrite(corrected)
    affected_days = materialize(
        restated.filter("action <> 'kept'").select("agency", "day").distinct()
    )
    summaries = materialize(
        build_daily_summaries(filter_by_keys(corrected, affected_days))
    )
    store.replace(affected_days.toDF("agency", "date"), summaries)
    audit_columns = [
        "release_id",
        "action",
        "old_delay",
        "arrival_time",
        "delay_seconds",
    ]
    return restated.select(*ARRIVAL_KEY, "timestamp", *audit_columns)


@scratch_scope()
def store_daily_sketches(facts: DataFrame, output: str) -> ParquetTable:
    """Upsert distinct-count sketches for each (agency, day) in ``facts``."""
    sketches = materialize(build_daily_sketches(facts))
    table = infer_table(sketches, output, ["date"])
    table.upsert(sketches, key=["agency", "date"])
    return table

"""Queries that load and refresh the daily summary tables, using a new Parquet store by default."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from timepoint.jobs import summaries as jobs
from timepoint.plans import rollups
from timepoint.queries.inputs import MONTH_START, ROLLUP_TIME, QueryInputs
from timepoint.sources.summaries import ParquetSummaryStore, SummaryStore
from timepoint.workspace import materialize, allocate_temp_path


def daily_rollup_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = ROLLUP_TIME,
    lag_days: int = 1,
    store: SummaryStore | None = None,
) -> DataFrame:
    """Run the nightly rollup job and return the stored stop, route and agency summaries."""
    inputs = QueryInputs(spark, data_dir)
    store = store or _create_summary_store(spark)
    jobs.roll_up_day(inputs["delay_archive"], inputs["agencies"], store, now, lag_days)
    return store.read_all()


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    first_load_before: date = MONTH_START,
    store: SummaryStore | None = None,
) -> DataFrame:
    """Backfill older days, then all days, so that the second load has to skip existing rows."""
    inputs = QueryInputs(spark, data_dir)
    store = store or _create_summary_store(spark)
    store.create()
    summaries = jobs.compute_summaries(inputs.archived_facts())
    store.add_missing(summaries.filter(col("date") < first_load_before))
    store.add_missing(summaries)
    return store.read_all()


def summary_refresh_upsert(
    spark: SparkSession, data_dir: str, store: SummaryStore | None = None
) -> DataFrame:
    """Backfill summaries from the archive, then upsert only the days affected by the log's facts."""
    inputs = QueryInputs(spark, data_dir)
    store = store or _create_summary_store(spark)
    jobs.backfill_summaries(inputs.archived_facts(), store)
    actions = jobs.refresh_summaries(
        inputs["delay_archive"], materialize(inputs.logged_facts()), store
    )
    return (
        store.read_all()
        .join(actions, rollups.SUMMARY_KEY, "left")
        .fillna({"action": "kept"})
    )


def route_stop_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trip count, mean delay and delay variability per route and stop."""
    return rollups.aggregate_route_stop_days(QueryInputs(spark, data_dir).arrivals())


def route_delays_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily mean delay directly from raw messages, with no upstream job required."""
    return rollups.route_days(QueryInputs(spark, data_dir).logged_facts())


def _create_summary_store(spark: SparkSession) -> ParquetSummaryStore:
    return ParquetSummaryStore(spark, allocate_temp_path(spark, "summaries"))

"""The dashboard's weekly reports.

If ``summaries`` (the nightly job's summary store) is given, a report reads only the week it needs
from that store. Otherwise, the week's daily summaries are computed from the fact archive.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from timepoint.plans import reports, rollups
from timepoint.plans.delays import filter_dated_facts
from timepoint.queries.inputs import REPORT_TIME, WEEK_END, QueryInputs
from timepoint.schemas import ROUTE_KEY, STOP_KEY
from timepoint.sources.summaries import (
    AGENCY_LEVEL,
    ROUTE_LEVEL,
    STOP_LEVEL,
    SummaryLevel,
    SummaryStore,
    open_summary_store,
)

SummarySource = str | SummaryStore | None

_ROLLUPS = {
    "stop": rollups.stop_days,
    "route": rollups.route_days,
    "agency": rollups.agency_days,
}


def stop_delay_heatmap(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    city: str | None = None,
    summaries: SummarySource = None,
) -> DataFrame:
    """Return each stop's location and seven-day delay normalized to [0, 1], excluding outliers."""
    return reports.stop_heatmap(
        _typical_stops(QueryInputs(spark, data_dir), end_date, city, summaries)
    )


def stop_delay_ranking(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    city: str | None = None,
    summaries: SummarySource = None,
) -> DataFrame:
    """Return each agency's top and bottom five stops by weekly delay, excluding outliers."""
    return reports.stop_ranking(
        _typical_stops(QueryInputs(spark, data_dir), end_date, city, summaries)
    )


def delay_hotspot_clusters(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    city: str | None = None,
    summaries: SummarySource = None,
) -> DataFrame:
    """Cluster the heatmap's late stops into hotspots by proximity."""
    return reports.find_delay_hotspots(
        _typical_stops(QueryInputs(spark, data_dir), end_date, city, summaries)
    )


def stop_delay_outliers(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    summaries: SummarySource = None,
) -> DataFrame:
    """Compute each agency's outlier bounds and flag the stops they exclude from the heatmap."""
    stop_days = _load_daily_summaries(
        QueryInputs(spark, data_dir), STOP_LEVEL, summaries
    )
    return reports.classify_outliers(
        reports.compute_weekly_means(stop_days, STOP_KEY, end_date).drop("total_trips")
    )


def route_week(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    summaries: SummarySource = None,
) -> DataFrame:
    """Compute the seven-day mean delay for all routes, not just the top and bottom ranked."""
    return reports.compute_weekly_means(
        _load_daily_summaries(QueryInputs(spark, data_dir), ROUTE_LEVEL, summaries),
        ROUTE_KEY,
        end_date,
    )


def route_delay_ranking(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    city: str | None = None,
    summaries: SummarySource = None,
) -> DataFrame:
    """Return each agency's top and bottom five routes by delay, with labels, colour and geometry."""
    data = QueryInputs(spark, data_dir)
    route_days = _load_daily_summaries(data, ROUTE_LEVEL, summaries)
    trips = data.labelled_trips()
    return reports.route_ranking(
        route_days, data["agencies"], trips, data["shapes"], end_date, city
    )


def agency_week_history(
    spark: SparkSession,
    data_dir: str,
    end_date: date = WEEK_END,
    agency: str | None = None,
    summaries: SummarySource = None,
) -> DataFrame:
    """Return each agency's daily punctuality over the trailing week."""
    agency_days = _load_daily_summaries(
        QueryInputs(spark, data_dir), AGENCY_LEVEL, summaries
    )
    return reports.agency_history(agency_days, end_date, agency)


def report_date_range(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    summaries: SummarySource = None,
) -> DataFrame:
    """Return the earliest and latest available report dates for each agency."""
    data = QueryInputs(spark, data_dir)
    if summaries is None:
        agency_days = filter_dated_facts(data["delay_archive"]).selectExpr(
            "agency", "day AS date"
        )
    else:
        agency_days = open_summary_store(spark, summaries).read(AGENCY_LEVEL)
    return reports.available_dates(agency_days, data["agencies"], now)


def _load_daily_summaries(
    data: QueryInputs, level: SummaryLevel, summaries: SummarySource
) -> DataFrame:
    if summaries is None:
        return _ROLLUPS[level.name](data.arrivals())
    return open_summary_store(data.spark, summaries).read(level)


def _typical_stops(
    data: QueryInputs, end_date: date, city: str | None, summaries: SummarySource
) -> DataFrame:
    stop_days = _load_daily_summaries(data, STOP_LEVEL, summaries)
    return reports.get_non_outlier_stops(
        stop_days, data["agencies"], data["stops"], end_date, city
    )

"""Daily punctuality rollups per stop, route and agency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    create_map,
    date_sub,
    explode,
    expr,
    grouping,
    lit,
    stddev_samp,
    when,
)

from timepoint.functions.clock import epoch_seconds, local_date
from timepoint.sources.summaries import (
    AGENCY_LEVEL,
    ROUTE_LEVEL,
    STOP_LEVEL,
    SummaryLevel,
)

SUMMARY_KEY = ["level", "agency", "item_id", "date"]

_ROUTE_STOP_DAY_KEY = ["agency", "day", "route_id", "stop_id"]


def get_rollup_days(agencies: DataFrame, now: datetime, lag_days: int = 1) -> DataFrame:
    """Return the ``day`` to roll up for each agency: its current local date minus ``lag_days``."""
    today = local_date(lit(epoch_seconds(now)), col("timezone"))
    return agencies.select("agency", date_sub(today, lag_days).alias("day"))


def delay_aggregates() -> list[Column]:
    """Return aggregates over arrivals: distinct trip count, mean delay and its sample standard deviation."""
    return [
        count_distinct("trip_id").alias("total_trips"),
        avg("delay_seconds").alias("mean_delay"),
        stddev_samp("delay_seconds").alias("std_delay"),
    ]


def aggregate_route_stop_days(arrivals: DataFrame) -> DataFrame:
    """Compute ``delay_aggregates`` per route, stop and day."""
    return arrivals.groupBy(_ROUTE_STOP_DAY_KEY).agg(*delay_aggregates())


def stop_days(arrivals: DataFrame) -> DataFrame:
    """Compute mean delay per stop and date, weighting each route's mean by its distinct trip count."""
    return STOP_LEVEL.pick(
        _roll_up_trip_weighted(
            aggregate_route_stop_days(arrivals), _item_id_by_level(STOP_LEVEL)
        )
    )


def route_days(arrivals: DataFrame) -> DataFrame:
    """Compute mean delay per route and date, weighting each stop's mean by its distinct trip count.

    ``total_trips`` therefore counts a trip once for every stop that it served.
    """
    return ROUTE_LEVEL.pick(
        _roll_up_trip_weighted(
            aggregate_route_stop_days(arrivals), _item_id_by_level(ROUTE_LEVEL)
        )
    )


def agency_days(arrivals: DataFrame) -> DataFrame:
    """Compute ``delay_aggregates`` and the number of ``arrivals`` per agency and date."""
    return arrivals.groupBy("agency", col("day").alias("date")).agg(
        count("*").alias("arrivals"), *delay_aggregates()
    )


def build_daily_summaries(arrivals: DataFrame) -> DataFrame:
    """Build daily stop, route and agency summaries, identified by ``level``, in one pass over arrivals."""
    daily_stats = arrivals.groupingSets(
        [_ROUTE_STOP_DAY_KEY, ["agency", "day"]], *_ROUTE_STOP_DAY_KEY
    ).agg(*delay_aggregates(), (grouping("stop_id") == 1).alias("whole_agency"))
    is_agency_level = col("whole_agency")
    item_ids = when(is_agency_level, _item_id_by_level(AGENCY_LEVEL)).otherwise(
        _item_id_by_level(STOP_LEVEL, ROUTE_LEVEL)
    )
    return _roll_up_trip_weighted(
        daily_stats,
        item_ids,
        F.max(when(is_agency_level, col("std_delay"))).alias("std_delay"),
    )


def _item_id_by_level(*levels: SummaryLevel) -> Column:
    return create_map(
        *(column for level in levels for column in (lit(level.name), level.item))
    )


def _roll_up_trip_weighted(
    daily_stats: DataFrame, item_ids: Column, *extra_aggregates: Column
) -> DataFrame:
    """Roll up daily statistics by level and item id in a single shuffle, weighting means by trip count.

    Trips without a measured delay stay in the denominator, which biases the mean towards zero.
    """
    return (
        daily_stats.select(
            "*", col("day").alias("date"), explode(item_ids).alias("level", "item_id")
        )
        .filter("item_id IS NOT NULL")
        .groupBy(SUMMARY_KEY)
        .agg(
            F.sum("total_trips").alias("total_trips"),
            expr("sum(mean_delay * total_trips) / sum(total_trips)").alias(
                "mean_delay"
            ),
            *extra_aggregates,
        )
    )

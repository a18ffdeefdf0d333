"""Weekly dashboard reports, built from stored or freshly computed daily summaries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from timepoint.functions import clock
from timepoint.functions.geo import is_valid_position
from timepoint.functions.labels import css_color
from timepoint.operators.partitioning import broadcast_if_small
from timepoint.operators.proximity import cluster_by_distance
from timepoint.operators.ranking import exact_quantiles, top_and_bottom_n
from timepoint.plans import network
from timepoint.schemas import ROUTE_KEY, SHAPE_KEY, STOP_KEY
from timepoint.workspace import materialize

WEEK_DAYS = 7
RANKING_SIZE = 5
IQR_MULTIPLIER = 1.5

# The nightly rollup has finished by this local hour.
REPORTS_READY_HOUR = 3

_STOP_DETAIL_COLUMNS = [
    "stop_id",
    "mean_delay",
    "total_trips",
    "stop_name",
    "stop_lat",
    "stop_lon",
]


def filter_trailing_week(daily_summaries: DataFrame, end_date: date) -> DataFrame:
    """Filter daily summaries to the seven days ending on ``end_date``."""
    return daily_summaries.filter(
        col("date").between(end_date - timedelta(WEEK_DAYS - 1), end_date)
    )


def compute_weekly_means(
    daily_summaries: DataFrame, keys: list[str], end_date: date
) -> DataFrame:
    """Compute the week's unweighted mean of daily means and total trips per key, dropping null means."""
    return (
        filter_trailing_week(daily_summaries, end_date)
        .groupBy(keys)
        .agg(
            avg("mean_delay").alias("mean_delay"),
            F.sum("total_trips").alias("total_trips"),
        )
        .filter("mean_delay IS NOT NULL")
    )


def classify_outliers(means: DataFrame) -> DataFrame:
    """Add each agency's quartiles and IQR fences, and a ``verdict``: ``early``, ``inside`` or ``late``."""
    # Materialize so floating-point differences on recomputation cannot push a mean outside its own fence.
    means = materialize(means)
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = exact_quantiles(
        means, ["agency"], "mean_delay", {"q1": 0.25, "q3": 0.75}
    ).withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )
    classification = (
        when(expr("mean_delay < lower_fence"), "early")
        .when(expr("mean_delay > upper_fence"), "late")
        .otherwise("inside")
    )
    return means.join(fences.drop("values"), "agency").withColumn(
        "verdict", classification
    )


def get_non_outlier_stops(
    stop_days: DataFrame,
    agencies: DataFrame,
    stops: DataFrame,
    end_date: date,
    city: str | None = None,
) -> DataFrame:
    """Return weekly stop means excluding outliers, with stop names and coordinates where available."""
    weekly_means = compute_weekly_means(
        _filter_days_by_city(stop_days, agencies, city), ["city", *STOP_KEY], end_date
    )
    return (
        classify_outliers(weekly_means)
        .filter("verdict = 'inside'")
        .join(network.deduplicate_stops(stops), STOP_KEY, "left")
        .select("city", "agency", *_STOP_DETAIL_COLUMNS)
    )


def stop_heatmap(non_outlier_stops: DataFrame) -> DataFrame:
    """Normalize delays per agency. Takes ``get_non_outlier_stops`` so outliers cannot distort the colour scale.

    ``norm_delay`` lies in [-1, 1], and ``scaled_delay`` in [0, 1] with 0.5 for on time.
    """
    non_outlier_stops = materialize(non_outlier_stops)
    max_abs_delays = non_outlier_stops.groupBy("agency").agg(
        F.max(F.abs("mean_delay")).alias("largest")
    )
    norm_delay = zeroifnull(try_divide("mean_delay", "largest"))
    return non_outlier_stops.join(max_abs_delays, "agency").select(
        *non_outlier_stops.columns,
        norm_delay.alias("norm_delay"),
        (0.5 + norm_delay / 2).alias("scaled_delay")
    )


def stop_ranking(non_outlier_stops: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Rank each agency's most (``top``) and least (``bottom``) delayed stops from ``get_non_outlier_stops``."""
    ranked = top_and_bottom_n(
        non_outlier_stops, ["agency"], "mean_delay", "stop_id", size
    )
    return ranked.select("agency", "side", "rank", *_STOP_DETAIL_COLUMNS)


def find_delay_hotspots(
    non_outlier_stops: DataFrame, late_threshold_s: float = 120, radius_m: float = 500
) -> DataFrame:
    """Cluster late stops from ``get_non_outlier_stops`` into connected components linked within ``radius_m``."""
    late_stops = non_outlier_stops.selectExpr(
        *STOP_KEY, "mean_delay", "stop_lat AS lat", "stop_lon AS lon"
    ).filter(is_valid_position() & (F.round("mean_delay", 3) > late_threshold_s))
    clustered_stops = cluster_by_distance(
        materialize(late_stops), ["agency"], "stop_id", radius_m
    )
    hotspots = clustered_stops.groupBy("agency", "cluster").agg(
        count("*").alias("hotspot_stops"), avg("mean_delay").alias("hotspot_delay")
    )
    return clustered_stops.join(hotspots, ["agency", "cluster"]).selectExpr(
        *STOP_KEY, "cluster AS hotspot", "hotspot_stops", "hotspot_delay"
    )


def route_ranking(
    route_days: DataFrame,
    agencies: DataFrame,
    labelled_trips: DataFrame,
    shapes: DataFrame,
    end_date: date,
    city: str | None = None,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Rank each agency's most and least delayed routes of the week, with labels and paths for the map.

    Paths are built last, and only for the shapes of the ranked routes.
    """
    weekly_means = compute_weekly_means(
        _filter_days_by_city(route_days, agencies, city), ROUTE_KEY, end_date
    )
    ranked = top_and_bottom_n(weekly_means, ["agency"], "mean_delay", "route_id", size)
    ranked = materialize(
        ranked.join(
            network.select_representative_trips(labelled_trips), ROUTE_KEY, "left"
        )
    )
    paths = network.build_route_paths(shapes.join(ranked, SHAPE_KEY, "left_semi"))
    return ranked.join(paths, SHAPE_KEY, "left").select(
        "agency",
        "side",
        "rank",
        "route_id",
        "mean_delay",
        "total_trips",
        "trip_id",
        "trip_headsign",
        "shape_id",
        "route_short_name",
        css_color(col("route_color")).alias("route_color"),
        "route_path",
    )


def agency_history(
    agency_days: DataFrame, end_date: date, agency: str | None = None
) -> DataFrame:
    """Return the week's daily agency summaries with a chart label; ``recency`` is 1 for the latest day."""
    if agency is not None:
        agency_days = agency_days.filter(col("agency") == agency)
    recency_window = Window.partitionBy("agency").orderBy(desc("date"))
    return filter_trailing_week(agency_days, end_date).select(
        "agency",
        "date",
        clock.day_label(col("date")).alias("day_label"),
        row_number().over(recency_window).alias("recency"),
        "total_trips",
        "mean_delay",
        "std_delay",
    )


def available_dates(
    agency_days: DataFrame, agencies: DataFrame, now: datetime
) -> DataFrame:
    """Return each agency's date picker bounds and the number of ``days`` that have a summary."""
    date_stats = agency_days.groupBy("agency").agg(
        F.min("date").cast("string").alias("oldest_date"),
        count_distinct("date").alias("days"),
    )
    local_now = clock.epoch_to_local_seconds(
        lit(clock.epoch_seconds(now)), col("timezone")
    )
    newest_date = date_sub(
        clock.date_of(local_now - REPORTS_READY_HOUR * clock.HOUR), 1
    )
    return agencies.join(date_stats, "agency", "left").select(
        "agency",
        "oldest_date",
        zeroifnull("days").alias("days"),
        newest_date.alias("newest_date"),
    )


def _filter_days_by_city(
    daily_summaries: DataFrame, agencies: DataFrame, city: str | None
) -> DataFrame:
    agency_cities = network.filter_by_city(agencies, city).select("agency", "city")
    return daily_summaries.join(broadcast_if_small(agency_cities), "agency")

"""Data quality checks for faults that silently distort delays: shared vehicle IDs, clock skew, misplaced stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    unix_seconds,
    when,
)

from timepoint.functions.geo import distance_m, is_valid_position
from timepoint.functions.labels import null_if_empty
from timepoint.operators.ranking import exact_quantiles
from timepoint.operators.sequences import with_previous
from timepoint.plans.pings import is_stopped
from timepoint.plans.tracking import LIVE_RULES
from timepoint.schemas import LOG_ORDER, REPORT_KEY, STOP_KEY, VEHICLE_KEY


def detect_vehicle_faults(
    pings: DataFrame,
    clock_tolerance_s: int = 60,
    max_step_s: int = 300,
    max_fault_rate: float = 0.25,
) -> DataFrame:
    """Flag shared IDs and fast clocks for each vehicle ID in the identified pings.

    A single vehicle changes trip once per run and has one position at a time. An ID is therefore ``shared``
    if its rate of trip changes between consecutive timestamps, or its rate of ``conflicts`` (timestamps with
    multiple trips or distant positions), exceeds ``max_fault_rate``. A report cannot be logged before it is
    created, so a clock is ``ahead`` if its rate of future-dated reports exceeds the same threshold. A fast
    clock inflates the vehicle's delays.
    """
    trip_id = null_if_empty(col("trip_id"))
    log_order = struct(*LOG_ORDER)
    lat, lon = (when(is_valid_position(), col(axis)) for axis in ("lat", "lon"))
    has_position_conflict = (
        distance_m(F.min(lat), F.min(lon), F.max(lat), F.max(lon))
        > LIVE_RULES.max_move_m
    )
    reports = pings.groupBy(REPORT_KEY).agg(
        min_by(trip_id, log_order).alias("trip_id"),
        ((F.min(trip_id) < F.max(trip_id)) | has_position_conflict).alias("conflict"),
        (col("timestamp") - F.min(unix_seconds("logged_at")) > clock_tolerance_s).alias(
            "early"
        ),
    )

    def exceeds_fault_rate(count_col: str, total_col: str) -> Column:
        return col(count_col) > max_fault_rate * col(total_col)

    return (
        with_previous(reports, VEHICLE_KEY, ["timestamp"], ["trip_id"], max_step_s)
        .groupBy(VEHICLE_KEY)
        .agg(
            count("*").alias("reports"),
            count("previous").alias("steps"),
            count_if(expr("trip_id <> previous.trip_id")).alias("trip_switches"),
            count_if("conflict").alias("conflicts"),
            count_if("early").alias("reports_ahead"),
        )
        .withColumn(
            "shared",
            exceeds_fault_rate("trip_switches", "steps")
            | exceeds_fault_rate("conflicts", "reports"),
        )
        .withColumn("ahead", exceeds_fault_rate("reports_ahead", "reports"))
    )


def audit_stop_positions(
    reports: DataFrame, stops: DataFrame, tolerance_m: float = 50, min_pings: int = 3
) -> DataFrame:
    """Compare the median position of vehicles stopped at each stop with the stop's listed coordinates.

    ``verdict`` is ``confirmed``, ``misplaced``, or ``unlocated`` if the stop has no listed position.
    A mismatch with fewer than ``min_pings`` pings is ``unknown``, since one GPS outlier could skew the median.
    """
    stopped_reports = reports.filter(
        is_stopped() & is_valid_position() & isnotnull("stop_id")
    )
    coordinates = stopped_reports.unpivot(STOP_KEY, ["lat", "lon"], "axis", "degrees")
    observed = (
        exact_quantiles(coordinates, [*STOP_KEY, "axis"], "degrees", {"median": 0.5})
        .groupBy(*STOP_KEY, col("values").alias("pings"))
        .agg(
            *(
                expr(f"max(if(axis = '{axis}', median, NULL)) AS seen_{axis}")
                for axis in ("lat", "lon")
            )
        )
    )
    offset = distance_m(col("lat"), col("lon"), col("seen_lat"), col("seen_lon"))
    verdict = (
        when(isnull("offset_m"), "unlocated")
        .when(col("offset_m") <= tolerance_m, "confirmed")
        .when(col("pings") < min_pings, "unknown")
        .otherwise("misplaced")
    )
    stop_offsets = observed.join(stops, STOP_KEY, "left").select(
        *observed.columns, offset.alias("offset_m")
    )
    return stop_offsets.withColumn("verdict", verdict)

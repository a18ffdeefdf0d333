"""Stay-point detection. A *stay* is a period in which a vehicle keeps reporting near its initial position."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)

from timepoint.functions.clock import HOUR, floor_to
from timepoint.functions.geo import distance_m, metres_between
from timepoint.operators.fold import fold_groups
from timepoint.operators.sequences import with_preceding_max
from timepoint.schemas import LOG_ORDER, VEHICLE_KEY
from timepoint.workspace import materialize

# Columns taken from the first ping of a stay.
ANCHOR_COLUMNS = ["lat", "lon", "trip_id"]

_ROUNDING_TOLERANCE_M = 0.01


@dataclass(frozen=True)
class StayRules:
    """Thresholds for extending a stay: ``radius_m`` from its first ping and ``max_silence_s`` since its last."""

    radius_m: float = 30
    max_silence_s: int = 120

    def follow(
        self,
        state: tuple | None,
        timestamp: int,
        opened_at: int,
        lat: float,
        lon: float,
    ) -> tuple:
        """Return the updated state and the stay's start time. The ping must be newer than all previous pings."""
        if state is not None:
            stay_start, last_timestamp, *anchor = state
            within_timeout = timestamp - last_timestamp <= self.max_silence_s
            if within_timeout and metres_between(*anchor, lat, lon) <= self.radius_m:
                return (stay_start, timestamp, *anchor), (stay_start,)
        return (opened_at, timestamp, lat, lon), (opened_at,)


def extend_stays(
    open_stays: DataFrame, reports: DataFrame, rules: StayRules
) -> DataFrame:
    """Extend each vehicle's open stay with its geolocated reports and add any new stays they start."""
    new_pings = reports.selectExpr(
        *VEHICLE_KEY,
        *ANCHOR_COLUMNS,
        *LOG_ORDER,
        "timestamp",
        "timestamp AS opened_at",
        "1L AS pings",
    )
    # Open stays have null LOG_ORDER columns, so they sort before the vehicle's new pings.
    resumed_stays = open_stays.selectExpr(
        *VEHICLE_KEY,
        *ANCHOR_COLUMNS,
        "stalled_to AS timestamp",
        "stalled_from AS opened_at",
        "pings",
    )
    sessionized = fold_groups(
        split_at_departures(
            new_pings.unionByName(resumed_stays, allowMissingColumns=True), rules
        ),
        [*VEHICLE_KEY, "lane"],
        ["timestamp"],
        rules.follow,
        inputs=["timestamp", "opened_at", "lat", "lon"],
        outputs="stalled_from bigint",
    )
    return sessionized.groupBy(*VEHICLE_KEY, "stalled_from").agg(
        F.max("timestamp").alias("stalled_to"),
        *(min_by(name, "timestamp").alias(name) for name in ANCHOR_COLUMNS),
        F.sum("pings").alias("pings"),
    )


def split_at_departures(reports: DataFrame, rules: StayRules) -> DataFrame:
    """Drop duplicate and out-of-order reports, and add a ``lane`` partition key that never splits a stay.

    A new stay always starts after a timeout or a move longer than the stay diameter. Lanes split at these
    reports are processed in parallel, which avoids skew when many devices share a vehicle ID.
    """
    hour_block = coalesce(floor_to(unix_seconds("logged_at"), HOUR), lit(-(2**63)))
    step_m = distance_m(
        col("lat"), col("lon"), col("previous.lat"), col("previous.lon")
    )
    gap_s = expr("timestamp - previous.timestamp")
    is_departure = (gap_s > rules.max_silence_s) | (
        step_m > 2 * rules.radius_m + _ROUNDING_TOLERANCE_M
    )
    in_order_reports = materialize(
        with_preceding_max(
            reports,
            VEHICLE_KEY,
            hour_block,
            LOG_ORDER,
            struct("timestamp", "lat", "lon"),
            "previous",
        )
        .filter("previous IS NULL OR timestamp > previous.timestamp")
        .select(
            *reports.columns, when(is_departure, col("timestamp")).alias("departure")
        )
    )
    with_lanes = with_preceding_max(
        in_order_reports,
        VEHICLE_KEY,
        hour_block,
        ["timestamp"],
        col("departure"),
        "lane",
    )
    return with_lanes.withColumn("lane", coalesce("departure", "lane", lit(-1))).drop(
        "departure"
    )

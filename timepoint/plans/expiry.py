"""Movement filter for tracks whose TTL is based on log time rather than the vehicle's event time."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    sort_array,
    struct,
    unix_seconds,
)

from timepoint.operators.fold import fold_groups
from timepoint.plans.track_lanes import BLOCK_KEY, LANE_KEY, time_block
from timepoint.plans.tracking import ACCEPTED_REASONS, TRACK_START_REASONS, TrackRules
from timepoint.schemas import LOG_ORDER, VEHICLE_KEY
from timepoint.workspace import materialize


class _TrackBounds(NamedTuple):
    """Track state inferred from timestamps alone. The last accepted timestamp is in [``start``, ``newest``]."""

    expires_at: int
    start: int
    newest: int
    certain: bool = True


@dataclass(frozen=True)
class ExpiryRules:
    """TTL rules: a track expires ``lifetime_s`` after its first ping is logged, and ``moves`` applies until then."""

    lifetime_s: int = 300
    moves: TrackRules = TrackRules(lease_s=None)

    def decide(
        self, state: tuple | None, log_time: int, timestamp: int, lat: float, lon: float
    ) -> tuple:
        """Process one ping and return the new state and the output ``(accepted, opens, expires_at)``."""
        expires_at, track = state if state and log_time < state[0] else (None, None)
        track, (reason, *_) = self.moves.decide(track, timestamp, timestamp, lat, lon)
        if starts_track := reason in TRACK_START_REASONS:
            expires_at = log_time + self.lifetime_s
        return (expires_at, track), (
            reason in ACCEPTED_REASONS,
            starts_track,
            expires_at,
        )

    def find_expiry(
        self, state: tuple[_TrackBounds, int] | None, records: list[dict]
    ) -> tuple:
        """Find a block's first guaranteed expiry, given the running maximum timestamps in each log second.

        Whether a ping restarts a track can depend on which earlier pings were accepted. Once that is
        ambiguous, only an inactivity gap of at least ``lifetime_s`` guarantees an expiry.
        """
        (track, split_count), split_time = state or (None, 0), None
        for log_time, timestamp in map(dict.values, records):
            new_track = _TrackBounds(log_time + self.lifetime_s, timestamp, timestamp)
            if track is None or log_time >= track.expires_at:
                track = new_track
                split_time = log_time if split_time is None else split_time
            elif track.certain and timestamp - track.newest > self.moves.gap_s:
                track = new_track
            elif track.certain and timestamp - track.start <= self.moves.gap_s:
                track = track._replace(newest=max(track.newest, timestamp))
            else:
                track = new_track._replace(certain=False)
        return (track, split_count + (split_time is not None)), (
            split_count,
            split_time,
        )


def get_unexpired_points(
    stored_points: DataFrame, pings: DataFrame, now: int, rules: ExpiryRules
) -> DataFrame:
    """Merge trackable pings into ``stored_points`` and return the points still retained at ``now``.

    Reads both inputs more than once.
    """
    # Resume each track by replaying its last point as if logged at the track's start.
    # That row has a null log position, so it sorts first.
    last_points = stored_points.groupBy(VEHICLE_KEY).agg(
        F.max(struct("timestamp", "lat", "lon", "expires_at")).alias("last")
    )
    seed_points = last_points.select(*VEHICLE_KEY, "last.*").withColumn(
        "clock", col("expires_at") - rules.lifetime_s
    )
    combined = pings.withColumn("clock", unix_seconds("logged_at")).unionByName(
        seed_points.drop("expires_at"), allowMissingColumns=True
    )
    output_schema = "accepted boolean, opens boolean, expires_at bigint"
    input_cols = ["clock", "timestamp", "lat", "lon"]
    accepted = materialize(
        fold_groups(
            split_at_expiries(combined, rules),
            LANE_KEY,
            LOG_ORDER,
            rules.decide,
            input_cols,
            output_schema,
        )
        .filter("accepted AND logged_at IS NOT NULL")
        .filter(col("expires_at") > now)
    )
    sort_key = struct("expires_at", "timestamp")
    latest_track_starts = (
        accepted.filter("opens")
        .groupBy(VEHICLE_KEY)
        .agg(F.max(sort_key).alias("opening"))
    )
    return (
        stored_points.filter(col("expires_at") > now)
        .unionByName(accepted.select(stored_points.columns))
        .join(latest_track_starts, VEHICLE_KEY, "left")
        .filter(isnull("opening") | (sort_key >= col("opening")))
        .drop("opening")
    )


def split_at_expiries(pings: DataFrame, rules: ExpiryRules) -> DataFrame:
    """Add ``lane``, a partition key that changes only where a vehicle has no active track.

    No state carries over between lanes, so they can be processed independently.
    """
    running_window = (
        Window.partitionBy(*BLOCK_KEY, "clock")
        .orderBy(LOG_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = pings.withColumn(
        "block", time_block(LOG_ORDER, 3 * rules.lifetime_s)
    ).repartition(*BLOCK_KEY)
    blocks = (
        partitioned.withColumn("newest", F.max("timestamp").over(running_window))
        .groupBy(BLOCK_KEY)
        .agg(sort_array(collect_set(struct("clock", "newest"))).alias("records"))
    )
    split_points = fold_groups(
        blocks,
        VEHICLE_KEY,
        ["block"],
        rules.find_expiry,
        ["records"],
        "cuts bigint, cut bigint",
    )
    return partitioned.join(split_points, BLOCK_KEY).selectExpr(
        *pings.columns, "cuts + if(clock >= cut, 1, 0) AS lane"
    )

"""Split each vehicle's pings into *lanes*, sub-partitions that the movement filter processes in parallel.

Devices without their own ID often share a default one, creating a hot key that can cover much of the
log. Both splitting strategies produce exactly the same results as a single sequential pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    expr,
    floor,
    lag,
    last,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from timepoint.functions.clock import floor_to
from timepoint.operators.fold import fold_groups
from timepoint.operators.partitioning import get_shuffle_partitions
from timepoint.schemas import VEHICLE_KEY
from timepoint.workspace import materialize, materialize_and_count, release

LANE_KEY = [*VEHICLE_KEY, "lane"]
BLOCK_KEY = [*VEHICLE_KEY, "block"]

_HANDOVER_BLOCK_S = 900


def split_at_lease_renewals(
    pings: DataFrame, order: Sequence[str], lease_s: int
) -> DataFrame:
    """Add ``lane`` for tracks with a lease, starting a new lane at the first renewal in each time block.

    A renewal resets all state and can only occur on a ping that is newer than all previous pings. Renewals
    are found by scanning one row of those timestamps per block, however many devices share the vehicle ID.
    """

    def find_first_renewal(
        state: tuple[int, int] | None, timestamps: list[int]
    ) -> tuple:
        (lease_start, split_count), split_at = state or (timestamps[0], 0), None
        for timestamp in timestamps:
            if timestamp - lease_start >= lease_s:
                lease_start = timestamp
                split_at = timestamp if split_at is None else split_at
        return (lease_start, split_count + (split_at is not None)), (
            split_count,
            split_at,
        )

    running_window = (
        Window.partitionBy(BLOCK_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_blocks = pings.withColumn("block", time_block(order, 3 * lease_s))
    with_blocks = with_blocks.withColumn(
        "newest", F.max("opened_at").over(running_window)
    )
    blocks = with_blocks.groupBy(BLOCK_KEY).agg(
        sort_array(collect_set("newest")).alias("seconds")
    )
    splits = fold_groups(
        blocks,
        VEHICLE_KEY,
        ["block"],
        find_first_renewal,
        ["seconds"],
        "earlier_cuts bigint, cut bigint",
    )
    lane_sql = "earlier_cuts + if(newest >= cut, 1, 0) AS lane"
    return with_blocks.join(splits, BLOCK_KEY).selectExpr(*pings.columns, lane_sql)


def split_with_state_handover(
    pings: DataFrame, order: Sequence[str], classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add ``lane`` for tracks without a lease, plus a ``handover`` row holding each later lane's initial state.

    The target lane size is half the average pings per task, so most vehicles have one lane. These tracks have
    no safe split point, so later lanes are processed speculatively and reprocessed whenever the previous lane's
    final point changes. Two passes converge at the first ping both accept, so devices operating in one area
    need only a few iterations. Even if they never converge, each iteration finalizes one more lane.
    """
    with_blocks = pings.withColumn("block", time_block(order, _HANDOVER_BLOCK_S))
    pings_per_lane = (
        pings.count() // (2 * get_shuffle_partitions(pings.sparkSession)) + 1
    )
    lane_bucket = floor(
        zeroifnull(F.sum("count").over(_preceding_rows_window("block")))
        / pings_per_lane
    )
    vehicle_window = Window.partitionBy(VEHICLE_KEY)
    block_lanes, pending_count = materialize_and_count(
        with_blocks.groupBy(BLOCK_KEY)
        .count()
        .withColumn("share", lane_bucket)
        .withColumn("lane", dense_rank().over(vehicle_window.orderBy("share")) - 1)
        .withColumn("last_lane", F.max("lane").over(vehicle_window))
        .filter("last_lane > 0"),
        col("lane") > 0,
    )
    with_lanes = (
        with_blocks.join(block_lanes, BLOCK_KEY, "left")
        .select(*pings.columns, "lane")
        .fillna({"lane": 0})
    )

    initial_state_exprs = [
        "true AS stale",
        "CAST(NULL AS struct<timestamp: bigint, lat: double, lon: double>) AS entry",
        "bigint(NULL) AS opened_at",
    ]
    lane_states = (
        block_lanes.select(LANE_KEY)
        .distinct()
        .selectExpr(*LANE_KEY, *initial_state_exprs)
    )
    skewed_pings = materialize(
        with_blocks.join(block_lanes, BLOCK_KEY).select(with_lanes.columns)
    )
    while pending_count:
        stale = lane_states.filter("stale")
        updated = _get_lane_boundary_states(
            classify(
                _append_handover_rows(
                    skewed_pings.join(stale, LANE_KEY, "left_semi"), stale
                )
            )
        )
        next_states = _propagate_lane_states(
            lane_states.filter("NOT stale").unionByName(
                updated, allowMissingColumns=True
            )
        )
        next_states, pending_count = materialize_and_count(next_states, col("stale"))
        release(lane_states)
        lane_states = next_states
    release(skewed_pings)
    return _append_handover_rows(with_lanes, lane_states)


def _append_handover_rows(pings: DataFrame, lane_states: DataFrame) -> DataFrame:
    handovers = lane_states.filter("entry IS NOT NULL").selectExpr(
        *LANE_KEY, "entry.*", "opened_at", "true AS handover"
    )
    return pings.unionByName(handovers, allowMissingColumns=True)


def _get_lane_boundary_states(classified_pings: DataFrame) -> DataFrame:
    """Return each lane's entry point, exit point and the start time of the last track opened in it."""
    point = struct("timestamp", "lat", "lon")
    is_track_start = expr("reason <> 'moved' AND handover IS NULL")
    return (
        classified_pings.filter("accepted")
        .groupBy(LANE_KEY)
        .agg(
            F.max(when(col("handover"), point)).alias("entry"),
            F.max(point).alias("exit"),
            F.max(when(is_track_start, col("track_start"))).alias("last_opened"),
        )
    )


def _propagate_lane_states(lane_states: DataFrame) -> DataFrame:
    """Set each lane's entry point to the previous lane's exit point, marking the lane ``stale`` if it changed."""
    new_entry = lag("exit").over(Window.partitionBy(VEHICLE_KEY).orderBy("lane"))
    opened_at = last("last_opened", ignorenulls=True).over(
        _preceding_rows_window("lane")
    )
    is_stale = ~new_entry.eqNullSafe(col("entry"))
    return lane_states.withColumns(
        {"stale": is_stale, "entry": new_entry, "opened_at": opened_at}
    )


def time_block(order: Sequence[str], block_s: int) -> Column:
    """Return the start of a ping's time block. Resumed points have no log position and sort first."""
    return coalesce(floor_to(col(order[0]).cast("bigint"), block_s), lit(-(2**63)))


def _preceding_rows_window(order_column: str) -> WindowSpec:
    return (
        Window.partitionBy(VEHICLE_KEY)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

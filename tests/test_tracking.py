"""Tests for the movement filter and the live map."""

import random

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.builders import (
    MORNING_EPOCH_S,
    make_df,
    make_log_rows,
    utc_datetime,
    ping_json,
    write_dataset,
)
from tests.comparison import assert_rows_equal
from timepoint.operators.fold import fold_groups
from timepoint.plans.expiry import ExpiryRules, split_at_expiries
from timepoint.plans.stays import StayRules, split_at_departures
from timepoint.plans.track_lanes import (
    LANE_KEY,
    split_at_lease_renewals,
    split_with_state_handover,
)
from timepoint.plans.tracking import TrackRules, classify_pings
from timepoint.queries import vehicles
from timepoint.schemas import EVENT_ORDER, LOG_ORDER

PINGS_SCHEMA = (
    "agency string, vehicle_id string, logged_at timestamp, partition bigint, offset bigint, "
    "timestamp bigint, lat double, lon double"
)


def get_rejection_reasons(rules, *pings):
    track, reasons = None, []
    for timestamp, lat in pings:
        track, (reason, *_) = rules.decide(track, timestamp, timestamp, lat, -112.0)
        reasons.append(reason)
    return reasons


def reference_tracking(pings, order_by, step_fn):
    """Return each ping's offset and result, computed sequentially on the driver with per-vehicle state."""
    states, results = {}, []
    for row in pings.orderBy(*order_by).collect():
        states[row.vehicle_id], result = step_fn(states.get(row.vehicle_id), row)
        results.append((row.offset, *result))
    return results


def test_pings_are_compared_with_last_accepted_ping():
    pings = [
        (0, 33.4),
        (10, 33.40003),
        (20, 33.40006),
        (30, 33.42),
        (40, 33.40106),
        (40, 33.40206),
    ]
    reasons = get_rejection_reasons(TrackRules(), *pings, (299, 33.5), (300, 33.5))
    assert reasons == [
        "first",
        "still",
        "moved",
        "jump",
        "moved",
        "dup",
        "jump",
        "lease",
    ]


def test_max_move_distance_is_one_kilometre():
    assert get_rejection_reasons(
        TrackRules(), (0, 33.4), (1, 33.409), (2, 33.40899)
    ) == ["first", "jump", "moved"]


def test_only_inactivity_gap_starts_new_track_when_lease_is_disabled():
    reasons = get_rejection_reasons(
        TrackRules(lease_s=None), (0, 33.4), (60_000, 40.0), (60_001, 40.0)
    )
    assert reasons == ["first", "jump", "gap"]


def test_lease_longer_than_gap_is_rejected():
    with pytest.raises(ValueError, match="lease"):
        TrackRules(lease_s=600, gap_s=300)


@pytest.fixture(scope="module")
def shared_id_pings(spark):
    """Pings with late, duplicate and future timestamps for a hot ID shared by many vehicles and two regular IDs."""
    rng = random.Random(5)
    rows = []
    logged_epoch_s = MORNING_EPOCH_S
    for offset in range(3_000):
        logged_epoch_s += rng.choice([0, 0, 1, 5] * 100 + [700])
        timestamp = logged_epoch_s + rng.choice(
            [0, -1, -2, -30] * 30 + [-400, -logged_epoch_s, 200]
        )
        position = 33.4 + rng.choice([0, 0.00002, 0.004, 0.012, 0.02, 0.5]), -112.0
        vehicle_id = rng.choice(["0000"] * 18 + ["1", "2"])
        rows.append(
            (
                "A",
                vehicle_id,
                utc_datetime(logged_epoch_s),
                rng.randrange(3),
                offset,
                timestamp,
                *position,
            )
        )
    return make_df(spark, PINGS_SCHEMA, rows)


@pytest.mark.parametrize(
    "order", [LOG_ORDER, EVENT_ORDER], ids=["log order", "event order"]
)
@pytest.mark.parametrize(
    "rules", [TrackRules(), TrackRules(lease_s=None, gap_s=500)], ids=["lease", "gap"]
)
def test_skewed_vehicle_classification_matches_sequential_reference(
    shared_id_pings, rules, order
):
    expected = reference_tracking(
        shared_id_pings,
        order,
        lambda track, row: rules.decide(track, row.timestamp, row.timestamp, *row[-2:]),
    )
    assert len({reason for _, reason, *_ in expected}) == 6
    classified_df = classify_pings(shared_id_pings, rules, order)
    assert_rows_equal(
        classified_df.select("offset", "reason", "track_start", "distance_m"), expected
    )


@pytest.mark.parametrize("gap_s", [20, 250, 60_000])
def test_tracks_split_at_expiries_match_sequential_reference(shared_id_pings, gap_s):
    rules = ExpiryRules(120, TrackRules(lease_s=None, gap_s=gap_s))
    pings = shared_id_pings.withColumn("clock", unix_seconds("logged_at"))
    input_cols = ["clock", "timestamp", "lat", "lon"]
    output_schema = "accepted boolean, opens boolean, ends bigint"
    classified_df = fold_groups(
        split_at_expiries(pings, rules),
        LANE_KEY,
        LOG_ORDER,
        rules.decide,
        input_cols,
        output_schema,
    )
    expected = reference_tracking(
        pings,
        LOG_ORDER,
        lambda state, row: rules.decide(state, *(row[name] for name in input_cols)),
    )
    assert_rows_equal(
        classified_df.select("offset", "accepted", "opens", "ends"), expected
    )
    assert (
        classified_df.filter("vehicle_id = '0000'").select("lane").distinct().count()
        > 3
    )


def test_every_split_strategy_reduces_vehicle_skew(shared_id_pings):
    pings = shared_id_pings.withColumn("opened_at", col("timestamp"))

    def accept_all(df):
        return df.selectExpr(
            "*", "true AS accepted", "'moved' AS reason", "0L AS track_start"
        )

    for split_df in (
        split_at_lease_renewals(pings, LOG_ORDER, 300),
        split_with_state_handover(pings, LOG_ORDER, accept_all),
        split_at_departures(pings, StayRules()),
    ):
        group_sizes = [
            row["count"]
            for row in split_df.filter("vehicle_id = '0000'")
            .groupBy(LANE_KEY)
            .count()
            .collect()
        ]
        assert max(group_sizes) < sum(group_sizes) / 3


def test_snapshot_returns_point_in_time_fleet_state(spark, tmp_path):
    moving_pings = [
        ping_json(MORNING_EPOCH_S + i, lat=33.4 + i / 1000, trip="t" if i < 2 else "")
        for i in range(9)
    ]
    expired_ping = ping_json(MORNING_EPOCH_S - 293, "expired", trip="t")
    data_dir = write_dataset(
        tmp_path,
        position_log=make_log_rows([expired_ping, *moving_pings]),
        trips=[("A", "r", "t", None, "0", None)],
        routes=[("A", "r", "R", None, None, 3, "0A80FF")],
    )
    as_of = utc_datetime(MORNING_EPOCH_S + 7)
    (vehicle,) = vehicles.live_vehicle_snapshot(
        spark, data_dir, as_of, "Alton"
    ).collect()
    assert [lat for lat, _ in vehicle.trail] == pytest.approx(
        [33.406, 33.405, 33.404, 33.403, 33.402]
    )
    assert vehicle[6:] == ("8:00 AM", 180.0, "#0A80FF", "", "R", "t", "r")
    assert vehicles.live_vehicle_snapshot(spark, data_dir, as_of, "Elsewhere").isEmpty()

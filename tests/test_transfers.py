"""Tests that the low-shuffle transfer wait computation is exact. All arrivals are synthetic."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from tests.builders import MORNING_EPOCH_S, make_fact, make_df, write_dataset
from tests.comparison import assert_rows_equal
from timepoint.plans.service import compute_transfer_stats
from timepoint.queries.service import transfer_waits

ARRIVALS_SCHEMA = "agency string, stop_id string, route_id string, timestamp bigint"


def reference_transfers(arrivals, min_wait_s, max_wait_s):
    """Yield expected transfer statistics using a brute-force search for each arrival's next connection."""
    arrivals_by_stop = defaultdict(lambda: defaultdict(list))
    for agency, stop, route, timestamp in arrivals:
        if None not in (agency, stop, route):
            arrivals_by_stop[agency, stop][route].append(timestamp)
    for stop, times_by_route in arrivals_by_stop.items():
        for from_route, to_route in permutations(times_by_route, 2):
            candidate_waits = (
                [departure - arrival for departure in times_by_route[to_route]]
                for arrival in times_by_route[from_route]
            )
            valid_waits = (
                [wait for wait in arrival_waits if min_wait_s <= wait <= max_wait_s]
                for arrival_waits in candidate_waits
            )
            shortest_waits = [
                min(arrival_waits) for arrival_waits in valid_waits if arrival_waits
            ]
            mean_wait = (
                sum(shortest_waits) / len(shortest_waits) if shortest_waits else None
            )
            yield *stop, from_route, to_route, len(times_by_route[from_route]), len(
                shortest_waits
            ), mean_wait


@pytest.mark.parametrize(("min_wait_s", "max_wait_s"), [(60, 1_800), (0, 20), (45, 45)])
def test_waits_are_exact_around_midnight_in_dense_and_sparse_service(
    spark, min_wait_s, max_wait_s
):
    rng = random.Random(3)
    boundaries = [
        wait + delta for wait in (0, min_wait_s, max_wait_s) for delta in (-1, 0, 1)
    ]
    boundaries += [-boundary for boundary in boundaries]
    arrivals = [
        (
            rng.choice(["A", "A", "B", None]),
            stop,
            rng.choice(["r", "x", "", None]),
            midnight + offset_s,
        )
        for midnight in (0, 1_704_931_200)
        for stop, count in {
            "hub": 600,
            None: 9,
            **{f"s{n}": 6 for n in range(60)},
        }.items()
        for offset_s in (
            rng.choice([rng.choice(boundaries), rng.randint(-2_500, 2_500)])
            for _ in range(count)
        )
    ]
    result_df = compute_transfer_stats(
        make_df(spark, ARRIVALS_SCHEMA, arrivals), min_wait_s, max_wait_s
    )
    assert_rows_equal(result_df, reference_transfers(arrivals, min_wait_s, max_wait_s))


def test_includes_unconnected_route_pairs_and_deduplicates_facts(spark, tmp_path):
    archive = [
        make_fact(),
        make_fact("late", route_id="x", timestamp=MORNING_EPOCH_S + 50_000),
        make_fact("lost", timestamp=None),
    ]
    expected = [("A", "s1", "r", "x", 1, 0, None), ("A", "s1", "x", "r", 1, 0, None)]
    assert_rows_equal(
        transfer_waits(spark, write_dataset(tmp_path, delay_archive=archive * 2)),
        expected,
    )


def test_empty_archive_has_no_transfers(spark, tmp_path):
    assert_rows_equal(transfer_waits(spark, write_dataset(tmp_path)), [])


def test_arrival_with_null_timestamp_is_counted_but_not_matched(spark):
    arrivals = make_df(
        spark,
        ARRIVALS_SCHEMA,
        [("A", "s", "r", None), ("A", "s", "r", 0), ("A", "s", "x", 90)],
    )
    assert_rows_equal(
        compute_transfer_stats(arrivals),
        [("A", "s", "r", "x", 2, 1, 90.0), ("A", "s", "x", "r", 1, 0, None)],
    )

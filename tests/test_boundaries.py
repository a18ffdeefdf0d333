"""Boundary tests for each query rule, with hand-computed expected results. All inputs are synthetic."""

import math
from datetime import date, timedelta

import pytest

from tests.builders import (
    DAY,
    MORNING_EPOCH_S,
    make_fact,
    make_log_rows,
    utc_datetime,
    ping_json,
    stopped_ping_json,
    write_dataset,
)
from tests.comparison import assert_rows_equal
from timepoint.queries.catalog import QUERIES

# Length in metres of 0.001 degrees of latitude.
STEP_M = 6_371_000 * math.radians(0.001)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **tables: list
    ) -> None:
        result_df = QUERIES[query_name](spark, write_dataset(tmp_path, **tables))
        assert_rows_equal(result_df.select(*columns.split()), expected)

    return assert_query_result


def make_arrival(trip, offset_s, sequence=1, delay=0.0, **columns):
    return make_fact(
        trip,
        f"s{sequence}",
        delay,
        timestamp=MORNING_EPOCH_S + offset_s,
        stop_sequence=sequence,
        **columns,
    )


def make_daily_facts(delays, base_date=DAY):
    return [
        make_fact(day=base_date + timedelta(day_offset), delay=float(delay))
        for day_offset, delay in delays.items()
    ]


def make_stop_times(trip, *stops_and_times):
    return [
        ("A", trip, stop, sequence, time)
        for sequence, (stop, time) in enumerate(stops_and_times, 1)
    ]


def test_transfer_wait_is_between_one_and_thirty_minutes(check):
    incoming = [
        make_arrival(f"in{offset_s}", offset_s) for offset_s in (199, 200, 1_940, 1_941)
    ]
    archive = [*incoming, make_arrival("out", 2_000, route_id="x")]
    columns = "from_route_id arrivals connections mean_wait"
    check(
        "transfer_waits",
        columns,
        [("r", 4, 2, 930.0), ("x", 1, 0, None)],
        delay_archive=archive,
    )


def test_turnaround_layover_is_at_most_thirty_minutes(check):
    runs = {
        "a": (0, 100, 0, 100),
        "b": (100, 200, 60, 300),
        "c": (2_000, 2_100, 160, 0),
        "d": (3_901, 4_000, 9, 9),
    }
    archive = [
        make_arrival(
            trip,
            run[stop_index],
            stop_index + 1,
            float(run[stop_index + 2]),
            vehicle_id="v",
        )
        for trip, run in runs.items()
        for stop_index in (0, 1)
    ]
    columns = "turns mean_inherited mean_next slope intercept"
    check(
        "knock_on_delay", columns, [(2, 200.0, 110.0, 0.5, 10.0)], delay_archive=archive
    )


def test_run_intervals_are_inclusive_and_count_in_every_hour_spanned(check):
    archive = [
        make_arrival("a", 0),
        make_arrival("a", 50, 2),
        make_arrival("b", 50),
        make_arrival("b", 7_200, 2),
        make_arrival("c", 7_201),
    ]
    expected = [
        (2, 2, MORNING_EPOCH_S + 50),
        (1, 1, MORNING_EPOCH_S + 3_600),
        (2, 1, MORNING_EPOCH_S + 7_200),
    ]
    check("peak_trips_in_service", "runs peak peak_at", expected, delay_archive=archive)


def test_bunching_is_strictly_below_quarter_of_scheduled_headway(check):
    arrival_times = {
        "a": (0, 0),
        "b": (100, 400),
        "c": (199, 800),
        "d": (200, 700),
        "e": (201, 4_301),
    }
    archive = [
        make_arrival(trip, actual_s, delay=float(actual_s - scheduled_s))
        for trip, (actual_s, scheduled_s) in arrival_times.items()
    ]
    expected = [("c", "b", 99, 400.0, False), ("d", "c", 1, 100.0, True)]
    columns = "trip_id leader_trip_id actual_gap scheduled_gap overtaken"
    check("vehicle_bunching", columns, expected, delay_archive=archive)


def test_headways_exclude_gaps_over_one_hour(check):
    archive = [
        make_arrival(f"t{offset_s}", offset_s) for offset_s in (0, 1_200, 4_800, 8_401)
    ]
    columns = "headways mean_headway expected_wait"
    check("headway_regularity", columns, [(2, 2_400.0, 1_500.0)], delay_archive=archive)


def test_gap_over_six_hours_ends_run(check):
    archive = [
        make_arrival("t", 0, 1, 5.0),
        make_arrival("t", 21_600, 2, 9.0),
        make_arrival("t", 43_201, 3, 7.0),
    ]
    expected = [(2, 5.0, 9.0), (1, 7.0, 7.0)]
    check(
        "trip_run_profiles",
        "arrivals first_delay last_delay",
        expected,
        delay_archive=archive,
    )


def test_missing_trips_increase_excess_wait_time(check):
    start_minutes = range(0, 70, 10)
    check(
        "excess_wait_time",
        "actual_wait scheduled_wait excess_wait",
        [(500.0, 300.0, 200.0)],
        delay_archive=[
            make_arrival(f"t{start}", start * 60)
            for start in start_minutes
            if start % 30 != 20
        ],
        stop_times=[
            ("A", f"t{n}", "s1", 1, f"{8 + n // 60}:{n % 60:02}:00")
            for n in start_minutes
        ],
        trips=[("A", "r", f"t{start}", None, "0", None) for start in start_minutes],
    )


def test_advises_longer_running_time_when_most_vehicles_exceed_schedule(check):
    stops = [(0, 1, 0.0), (116, 2, 16.0), (231, 3, 31.0)]
    archive = [make_arrival(f"t{trip}", *stop) for trip in range(10) for stop in stops]
    expected = [("s1", 100.0, "lengthen"), ("s2", 100.0, "keep")]
    check(
        "running_time_advice",
        "from_stop_id scheduled_seconds advice",
        expected,
        delay_archive=archive,
    )


def test_earliest_arrival_allows_zero_wait_connections(check):
    stop_times = [
        *make_stop_times("too_early", ("hub", "06:59:59"), ("missed", "07:10:00")),
        *make_stop_times("on_time", ("hub", "07:00:00"), ("middle", "07:10:00")),
        *make_stop_times("backwards", ("hub", "08:00:00"), ("never", "07:30:00")),
        *make_stop_times("change", ("middle", "07:10:00"), ("end", "25:00:00")),
    ]
    expected = [
        ("hub", 25_200),
        ("middle", 25_800),
        ("end", 90_000),
        ("missed", None),
        ("never", None),
    ]
    check(
        "earliest_arrival_from_hub",
        "stop_id earliest_seconds",
        expected,
        stop_times=stop_times,
    )


def test_reports_offset_gaps_and_expired_ranges_relative_to_committed_offset(check):
    log = [
        row for offset in (0, 3, 6, 200) for row in make_log_rows([b""], offset)
    ] + make_log_rows([b""], 9, partition=1)
    check(
        "log_loss_audit",
        "partition first_missing last_missing kind unread",
        [
            (0, 1, 2, "hole", False),
            (0, 4, 5, "hole", True),
            (0, 7, 199, "hole", True),
            (1, 8, 8, "expired", True),
        ],
        position_log=log,
        offset_ledger=[
            ("a", "batch_job", 0, 5, utc_datetime(MORNING_EPOCH_S)),
            ("a", "batch_job", 1, 8, utc_datetime(MORNING_EPOCH_S)),
        ],
    )


def test_conflicting_simultaneous_pings_flag_shared_vehicle_id(check):
    vehicles = [("0000", 33.4, "t"), ("0000", 33.9, "u"), ("alone", 33.4, "w")]
    log = [
        ping_json(MORNING_EPOCH_S + 600 + n, vehicle_id, lat, trip=trip)
        for n in range(4)
        for vehicle_id, lat, trip in vehicles
    ]
    expected = [("0000", 4, True, True), ("alone", 0, False, True)]
    check(
        "vehicle_fault_audit",
        "vehicle_id conflicts shared ahead",
        expected,
        position_log=make_log_rows(log),
    )


def test_flagging_misplaced_stop_requires_three_pings(check):
    pings = {"near": (1, 33.4), "thin": (2, 33.41), "far": (3, 33.41)}
    log = [
        stopped_ping_json(MORNING_EPOCH_S + n, stop, vehicle=stop, lat=lat)
        for stop, (count, lat) in pings.items()
        for n in range(count)
    ]
    expected = [("near", "confirmed"), ("thin", "unknown"), ("far", "misplaced")]
    stops = [("A", stop, None, 33.4, -112.0) for stop in pings]
    check(
        "stop_position_audit",
        "stop_id verdict",
        expected,
        position_log=make_log_rows(log),
        stops=stops,
    )


def test_infers_passages_only_for_stops_without_stopped_pings(check):
    log = [
        stopped_ping_json(MORNING_EPOCH_S),
        stopped_ping_json(MORNING_EPOCH_S + 90, "s4", 4),
        stopped_ping_json(MORNING_EPOCH_S, "s3", 3, vehicle="w"),
    ]
    check(
        "inferred_stop_passages",
        "stop_id timestamp delay_seconds",
        [("s2", MORNING_EPOCH_S + 30, -30.0)],
        position_log=make_log_rows(log),
        stop_times=make_stop_times(
            "t", *((f"s{n + 1}", f"08:0{n}:00") for n in range(4))
        ),
    )


def test_off_route_offset_uses_nearest_segment_at_any_distance(check):
    log = [
        ping_json(MORNING_EPOCH_S + n, lat=lat, lon=-112.0, trip="t")
        for n, lat in enumerate([33.4008, 33.401, 34.4])
    ]
    check(
        "off_route_pings",
        "lat offset_m",
        [(33.401, 111.195), (34.4, 111_195.0)],
        position_log=make_log_rows(log),
        trips=[("A", "r", "t", None, "0", "east")],
        shapes=[("A", "east", n, 33.4, -112.13 + n / 10) for n in range(4)],
    )


def test_stops_are_walkable_up_to_400_metres(check):
    stops = [
        ("A", stop, None, 33.4 + steps / 1000, -112.0)
        for stop, steps in {"a": 0, "b": 3.5, "c": 7.2}.items()
    ]
    check(
        "walking_transfer_pairs",
        "stop_a stop_b distance_m",
        [("a", "b", 3.5 * STEP_M)],
        stops=stops,
    )


def test_stop_visit_ends_on_reporting_gap_or_intervening_ping(check):
    log = [
        *(
            stopped_ping_json(MORNING_EPOCH_S + offset_s)
            for offset_s in (0, 120, 241, 250)
        ),
        ping_json(MORNING_EPOCH_S + 245),
    ]
    check(
        "stop_dwell_times",
        "pings dwell_seconds",
        [(2, 120), (1, 0), (1, 0)],
        position_log=make_log_rows(log),
    )


def test_distance_excludes_gps_jumps_jitter_and_long_gaps(check):
    track = [
        (0, 33.4),
        (300, 33.401),
        (601, 33.402),
        (610, 34.0),
        (620, 33.403),
        (630, 33.40304),
    ]
    log = make_log_rows(
        ping_json(MORNING_EPOCH_S + offset_s, lat=lat) for offset_s, lat in track
    )
    check(
        "vehicle_daily_distance",
        "pings distance_m moving_seconds",
        [(6, STEP_M, 300)],
        position_log=log,
    )


def test_returning_to_trip_starts_new_assignment(check):
    pings = [
        (40, "t", None),
        (0, "t", "r"),
        (10, "", "x"),
        (20, "t", ""),
        (30, "u", "x"),
    ]
    log = make_log_rows(
        ping_json(timestamp, trip=trip, route=route) for timestamp, trip, route in pings
    )
    expected = [(0, 30, "t", "r", 2), (30, 40, "u", "x", 1), (40, None, "t", None, 1)]
    columns = "valid_from valid_to trip_id route_id pings"
    check("vehicle_assignment_history", columns, expected, position_log=log)


def test_playback_forward_fills_positions_for_under_five_minutes(check):
    expected = [(60, 59), (120, 0), (180, 60), (240, 120), (300, 180), (360, 240)]
    check(
        "fleet_playback",
        "frame age_seconds",
        expected,
        position_log=make_log_rows(map(ping_json, (1, 120))),
    )


def test_speed_grid_floors_coordinates_and_excludes_stopped_vehicles(check):
    readings = [(4, None), (0, 2), (-1, 2), (9, 1)]
    log = [
        ping_json(n, lat=-0.001, speed=speed, status=status)
        for n, (speed, status) in enumerate(readings)
    ]
    check(
        "speed_grid",
        "cell_lat mean_speed slow_share",
        [(-1, 2.0, 0.5)],
        position_log=make_log_rows(log),
    )


def test_only_strictly_older_pings_are_late(check):
    log = make_log_rows(
        ping_json(MORNING_EPOCH_S + offset_s) for offset_s in (10, 10, 9, 20, 12)
    )
    check(
        "late_ping_audit",
        "offset behind_seconds lag_seconds",
        [(2, 1, -7), (4, 8, -8)],
        position_log=log,
    )


def test_nearest_stop_must_be_within_100_metres(check):
    pings = [("a", 33.4008), ("b", 33.4), (None, 33.4), ("a", 33.401)]
    check(
        "nearest_stop_match",
        "timestamp nearest_stop_id verdict",
        [
            (0, "a", "agrees"),
            (1, "a", "differs"),
            (2, "a", "filled"),
            (3, None, "none"),
        ],
        position_log=make_log_rows(
            stopped_ping_json(n, stop, lat=lat) for n, (stop, lat) in enumerate(pings)
        ),
        stops=[("A", stop, None, 33.4, -112.0) for stop in "ba"],
    )


def test_on_time_bounds_are_inclusive(check):
    archive = [
        make_fact(f"t{delay}", delay=delay)
        for delay in (-61.0, -60.0, 300.0, 301.0, None)
    ]
    expected = [(level, 1, 2, 1, 0.5) for level in ("route_day", "route", "agency")]
    check(
        "on_time_performance",
        "level early on_time late on_time_share",
        expected,
        delay_archive=archive,
    )


def test_percentiles_interpolate_within_local_hour(check):
    archive = [
        make_fact(f"t{n}", delay=delay) for n, delay in enumerate([0.0, 0.0, 100.0])
    ]
    columns = "weekend local_hour p50 p90 p95"
    check(
        "delay_percentiles_by_hour",
        columns,
        [(False, 8, 0.0, 80.0, 90.0)],
        delay_archive=archive,
    )


def test_rolling_week_window_uses_calendar_days(check):
    expected = [
        (DAY, 1, 10.0),
        (DAY + timedelta(6), 2, 20.0),
        (DAY + timedelta(7), 2, 40.0),
    ]
    archive = make_daily_facts({0: 10, 6: 30, 7: 50})
    check(
        "rolling_week_stop_delay",
        "end_date days mean_delay",
        expected,
        delay_archive=archive,
    )


def test_week_over_week_windows_are_adjacent_without_overlap(check):
    archive = make_daily_facts(
        {-14: 999, -13: 10, -7: 30, -6: 40, 0: 60, 1: 999}, date(2024, 3, 8)
    )
    columns = "this_mean previous_mean change"
    check("route_week_over_week", columns, [(50.0, 20.0, 30.0)], delay_archive=archive)


def test_anomaly_requires_five_days_of_history_within_two_weeks(check):
    archive = make_daily_facts({0: 0, 1: 0, 2: 10, 3: 20, 4: 20, 14: 41, 29: 0})
    expected = [*((days, None, False) for days in (0, 1, 2, 3, 4, 0)), (5, 3.1, True)]
    check(
        "route_delay_anomalies",
        "history_days z_score anomaly",
        expected,
        delay_archive=archive,
    )


def test_late_streak_requires_three_consecutive_days_above_three_minutes(check):
    archive = make_daily_facts({0: 180, 1: 181, 2: 400, 3: 181, 5: 500, 6: 500})
    expected = [(DAY + timedelta(1), 3, 400.0)]
    check(
        "chronic_late_stops",
        "first_day days worst_mean",
        expected,
        delay_archive=archive,
    )


def test_segments_require_increasing_stop_sequence_and_may_skip_stops(check):
    archive = [
        make_arrival("t", 0, 1),
        make_arrival("t", 100, 3, 20.0),
        make_arrival("t", 110, 2),
        make_arrival("u", 0, 1),
        make_arrival("u", 0, 3),
    ]
    columns = "from_stop_id to_stop_id traversals median_seconds mean_delay_gain"
    check(
        "segment_run_times",
        columns,
        [("s1", "s3", 2, 50.0, 10.0)],
        delay_archive=archive,
    )


def test_trip_coverage_groups_by_scheduled_route(check):
    trips = [
        ("A", route, trip, None, "0", None)
        for route, trip in (("r", "t"), ("r", "u"), ("x", "w"))
    ]
    archive = [make_fact("t", route_id="x"), make_fact("unlisted")]
    check(
        "trip_coverage",
        "route_id coverage",
        [("r", 0.5), ("x", 0.0)],
        delay_archive=archive,
        trips=trips,
    )


def test_rides_reach_only_downstream_stops(check):
    trips = {"t": ("before", "hub", "x", "y"), "u": ("hub", "z"), "w": ("y", "far")}
    stop_times = [
        row
        for trip, stops in trips.items()
        for row in make_stop_times(trip, *((s, "") for s in stops))
    ]
    expected = [("before", None), ("hub", 0), ("x", 1), ("y", 1), ("z", 1), ("far", 2)]
    check("fewest_rides_from_hub", "stop_id rides", expected, stop_times=stop_times)

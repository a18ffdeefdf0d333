"""Test that sketches and simplified paths stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import DAY, make_fact, make_df
from tests.comparison import run_sql
from timepoint import schemas
from timepoint.jobs.summaries import store_daily_sketches
from timepoint.plans.spatial import douglas_peucker
from timepoint.plans.trends import estimate_distinct_between
from timepoint.queries import network, trends
from timepoint.sources.dataset import Dataset


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    delays_by_route = defaultdict(list)
    for *route_key, delay in run_sql(
        "archive_compaction", data_dir, ["agency", "route_id", "delay_seconds"]
    ):
        if route_key[1] is not None and delay is not None:
            delays_by_route[tuple(route_key)].append(delay)
    rows = trends.approx_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.arrivals for row in rows} == {
        route_key: len(delays) for route_key, delays in delays_by_route.items()
    }
    for row in rows:
        sorted_delays = sorted(delays_by_route[row[:2]])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            assert (
                min(abs(rank - quantile * row.arrivals) for rank in ranks)
                <= 0.01 * row.arrivals + 1
            )


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    facts = (
        Dataset(spark, data_dir)["delay_archive"]
        .dropna(subset=["day", "timestamp"])
        .collect()
    )
    rows = trends.approx_weekly_distinct_counts(spark, data_dir).collect()
    ids_by_day = defaultdict(list)
    for row in facts:
        ids_by_day[row.agency, row.day].append(
            (row.trip_id, row.vehicle_id, row.stop_id)
        )
    assert sorted(row[:2] for row in rows) == sorted(ids_by_day)
    for row in rows:
        week_ids = [
            ids_by_day.get((row.agency, row.end_date - timedelta(days_back)), [])
            for days_back in range(7)
        ]
        exact_counts = [
            len(set(ids) - {None}) for ids in zip(*sum(week_ids, []), strict=True)
        ]
        assert row.days == sum(map(bool, week_ids))
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05)


def test_stored_sketches_estimate_high_cardinality_over_date_range(spark, tmp_path):
    for day_offset in (0, 1, 1, 30):
        facts = [
            make_fact(str(day_offset * 10_000 + trip), day=DAY + timedelta(day_offset))
            for trip in range(20_000)
        ]
        table = store_daily_sketches(
            make_df(spark, schemas.FACTS, facts), str(tmp_path / "sketches")
        )
    (row,) = estimate_distinct_between(table.read(), DAY, DAY + timedelta(20)).collect()
    assert row[1:] == (2, pytest.approx(30_000, rel=0.03), 0, 1)


def max_simplification_error(path, kept_indices):
    """Return the maximum distance in metres from a dropped point to the segment that replaces it."""
    metres_per_lon_degree = 111_195 * math.cos(math.radians(path[0][0]))
    points = [complex(lon * metres_per_lon_degree, lat * 111_195) for lat, lon in path]
    max_error = 0.0
    for start, end in pairwise(kept_indices):
        chord = points[end] - points[start]
        for point in points[start + 1 : end]:
            fraction = (
                min(max(((point - points[start]) / chord).real, 0), 1) if chord else 0
            )
            max_error = max(max_error, abs(point - points[start] - fraction * chord))
    return max_error


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_dropped_points_are_within_tolerance(grid_offsets):
    path = np.array([60.0, 10.0]) + np.array(grid_offsets) / 20_000
    kept_indices = douglas_peucker(path, 10)
    assert (kept_indices[0], kept_indices[-1]) == (0, len(path) - 1)
    assert max_simplification_error(path, kept_indices) <= 10 + 1e-6


def test_collinear_path_keeps_endpoints_and_turning_point():
    out_and_back = np.array([[50 + step / 1000, 8.0] for step in (0, 1, 2, 3, 4, 3, 2)])
    assert douglas_peucker(out_and_back, 10) == [0, 4, 6]


def test_every_shape_is_simplified(spark, data_dir):
    paths = run_sql("shape_paths", data_dir, ["agency", "shape_id", "route_path"])
    simplified = {
        row[:2]: row for row in network.shape_simplification(spark, data_dir).collect()
    }
    assert len(simplified) == len(paths)
    for *shape_key, path in paths:
        kept_indices = douglas_peucker(np.array(path), 10)
        assert max_simplification_error(path, kept_indices) <= 10 + 1e-6
        assert simplified[tuple(shape_key)][2:] == (
            len(path),
            len(kept_indices),
            [path[index] for index in kept_indices],
        )

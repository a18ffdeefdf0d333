"""Tests for daily rollups, summary stores and the weekly reports that read them."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    AGENCY,
    DAY,
    MORNING_EPOCH_S,
    make_fact,
    make_df,
    utc_datetime,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from timepoint import schemas
from timepoint.jobs import summaries as jobs
from timepoint.plans import reports, rollups
from timepoint.queries import reports as report_queries
from timepoint.sources.dataset import Dataset
from timepoint.sources.summaries import ROUTE_LEVEL, STOP_LEVEL, open_summary_store

NEXT_MORNING = utc_datetime(MORNING_EPOCH_S + 86_400)


@pytest.fixture(params=["parquet", "jdbc"])
def store(request, spark, tmp_path):
    if request.param == "parquet":
        return open_summary_store(spark, str(tmp_path))
    # Derby runs embedded in Spark's JVM as an in-memory database and does not open a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return open_summary_store(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


def compute_summary_stats(spark, facts):
    rows = rollups.build_daily_summaries(make_df(spark, schemas.FACTS, facts)).collect()
    return {
        (row.level, row.item_id): (row.total_trips, row.mean_delay, row.std_delay)
        for row in rows
    }


def make_stop_days_df(spark, rows):
    return make_df(spark, STOP_LEVEL.columns, [("A", *row) for row in rows])


def test_stop_means_are_weighted_by_distinct_trips(spark):
    loop_route_facts = [
        make_fact("1", delay=60.0),
        make_fact("1", delay=120.0, stop_sequence=9),
        make_fact("2", delay=180.0),
    ]
    other_route_facts = [
        make_fact("3", delay=300.0, route_id="B"),
        make_fact("4", delay=-30.0, route_id="B"),
    ]
    stats = compute_summary_stats(spark, loop_route_facts + other_route_facts)
    assert stats["stop", "s1"] == (4, 127.5, None)
    assert stats["agency", "A"] == (4, 126.0, pytest.approx(124.4186, abs=1e-4))


def test_trips_with_null_delay_count_in_denominator(spark):
    stats = compute_summary_stats(
        spark, [make_fact("1", delay=100.0), make_fact("2", delay=None, route_id=None)]
    )
    assert stats == {
        ("stop", "s1"): (2, 50.0, None),
        ("route", "r"): (1, 100.0, None),
        ("agency", "A"): (2, 100.0, None),
    }


def test_weekly_mean_is_unweighted_over_seven_days(spark):
    in_window_rows = [
        ("s", DAY - timedelta(days_ago), trips, mean)
        for days_ago, trips, mean in [(0, 1, 100.0), (6, 9, 200.0)]
    ]
    out_of_window_rows = [
        ("s", DAY - timedelta(days_ago), 5, 9_000.0) for days_ago in (-1, 7)
    ]
    weekly_df = reports.compute_weekly_means(
        make_stop_days_df(spark, in_window_rows + out_of_window_rows),
        schemas.STOP_KEY,
        DAY,
    )
    assert_rows_equal(weekly_df, [("A", "s", 150.0, 10)])


@pytest.mark.parametrize(
    ("means", "scaled"),
    [
        ([-50, 0, 100], [0.25, 0.5, 1]),
        ([0, 0], [0.5, 0.5]),
        ([10, 20, 30, 40, 50, 1000], [0.6, 0.7, 0.8, 0.9, 1]),
    ],
)
def test_heatmap_scales_delays_after_removing_outliers(spark, means, scaled):
    daily_df = make_stop_days_df(
        spark, [(f"s{i}", DAY, 1, float(mean)) for i, mean in enumerate(means)]
    )
    agencies = make_df(spark, schemas.AGENCIES, [AGENCY])
    stops = make_df(spark, schemas.STOPS, [])
    heatmap = reports.stop_heatmap(
        reports.get_non_outlier_stops(daily_df, agencies, stops, DAY)
    )
    assert sorted(row.scaled_delay for row in heatmap.collect()) == pytest.approx(
        scaled
    )


def test_rerunning_daily_rollup_replaces_only_that_day(spark, store):
    agencies = make_df(spark, schemas.AGENCIES, [AGENCY])
    other_facts = [
        make_fact(day=DAY - timedelta(1), delay=1.0),
        make_fact(agency="B", delay=2.0),
    ]
    jobs.backfill_summaries(make_df(spark, schemas.FACTS, other_facts), store)
    jobs.roll_up_day(
        make_df(spark, schemas.FACTS, [make_fact(stop="old")]),
        agencies,
        store,
        NEXT_MORNING,
    )

    corrected_fact = make_fact(delay=4.0, route_id=None)
    next_day_fact = make_fact(day=DAY + timedelta(1))
    jobs.roll_up_day(
        make_df(spark, schemas.FACTS, [corrected_fact, next_day_fact]),
        agencies,
        store,
        NEXT_MORNING,
    )
    assert_rows_equal(
        store.read_all(),
        rollups.build_daily_summaries(
            make_df(spark, schemas.FACTS, [*other_facts, corrected_fact])
        ),
    )


def test_backfill_adds_only_missing_keys(spark, store):
    jobs.backfill_summaries(
        make_df(spark, schemas.FACTS, [make_fact(route_id="3X", delay=None)]), store
    )
    incoming_facts = [
        make_fact(trip, route_id=trip, delay=5.0) for trip in ("3X", "3x", "05")
    ]
    jobs.backfill_summaries(make_df(spark, schemas.FACTS, incoming_facts), store)
    expected = [("3X", None), ("3x", 5.0), ("05", 5.0)]
    assert_rows_equal(
        store.read(ROUTE_LEVEL).select("route_id", "mean_delay"), expected
    )


def test_read_pushes_filters_down_to_storage(spark, store, capsys):
    facts = [
        make_fact(agency=name, day=DAY + timedelta(day_offset))
        for name in "AB"
        for day_offset in range(4)
    ]
    jobs.backfill_summaries(make_df(spark, schemas.FACTS, facts), store)
    filtered_df = store.read(STOP_LEVEL, "A", DAY + timedelta(1), DAY + timedelta(2))
    assert_rows_equal(
        filtered_df.select("agency", "date"),
        [("A", date(2024, 1, 11)), ("A", date(2024, 1, 12))],
    )
    filtered_df.explain("formatted")
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "Filters: " in line
    ]
    assert "EqualTo(agency,A)" in str(filters) and "2024-01-11" in str(filters)


def test_refresh_deduplicates_arrivals_and_is_idempotent(spark, store):
    existing_df = make_df(
        spark, schemas.FACTS, [make_fact(delay=10.0), make_fact(day=DAY - timedelta(1))]
    )
    incoming_df = make_df(
        spark,
        schemas.FACTS,
        [
            make_fact(delay=70.0, timestamp=MORNING_EPOCH_S + 60),
            make_fact(stop="s2", delay=30.0),
        ],
    )
    jobs.backfill_summaries(existing_df, store)
    actions = jobs.refresh_summaries(existing_df, incoming_df, store).select(
        "item_id", "action"
    )
    assert_rows_equal(
        actions,
        [("s1", "updated"), ("s2", "inserted"), ("r", "updated"), ("A", "updated")],
    )
    jobs.refresh_summaries(existing_df.union(incoming_df), incoming_df, store)
    assert_rows_equal(
        store.read_all(), jobs.compute_summaries(existing_df.union(incoming_df))
    )


@pytest.fixture(scope="module")
def stored_summaries(spark, awkward_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("summaries"))
    jobs.backfill_summaries(
        Dataset(spark, awkward_dir)["delay_archive"], open_summary_store(spark, folder)
    )
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "stop_delay_heatmap",
        "route_delay_ranking",
        "agency_week_history",
        "report_date_range",
    ],
)
def test_reports_from_stored_summaries(spark, awkward_dir, stored_summaries, name):
    report = getattr(report_queries, name)(
        spark, awkward_dir, summaries=stored_summaries
    )
    assert_matches_sql(report, name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "choice"),
    [
        ("stop_delay_ranking", {"city": "Eastmark"}),
        ("route_delay_ranking", {"city": "Eastmark"}),
        ("agency_week_history", {"agency": "007"}),
    ],
)
def test_reports_filter_by_city_or_agency(
    spark, awkward_dir, stored_summaries, name, choice
):
    report = getattr(report_queries, name)(
        spark, awkward_dir, summaries=stored_summaries, **choice
    )
    assert {row.agency for row in report.collect()} == {"007"}

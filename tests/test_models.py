"""Tests that models beat their baselines on held-out data and have no target leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, posexplode, when, xxhash64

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
from tests.comparison import assert_rows_equal, run_sql
from timepoint.models import clusters, delays
from timepoint.models.shape_inference import TRACE_COLUMNS, infer_paths
from timepoint.models.trip_matching import MATCHING_COLUMNS, match_trips
from timepoint.plans import network, rollups, service, spatial, timetable
from timepoint.queries import models
from timepoint.queries.inputs import WEEK_START, QueryInputs
from timepoint.schemas import ARRIVAL_KEY, REPORT_KEY, SHAPE_KEY, TRIP_KEY
from timepoint.workspace import materialize


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return QueryInputs(spark, sample_dir)


def test_next_stop_model_beats_previous_delay_baseline(sample, tmp_path):
    result = delays.predict_next_stop(
        sample.arrivals(time_texts=True), WEEK_START, str(tmp_path)
    )
    predictions = result.predictions.toPandas()
    assert result.model_loss == pytest.approx(
        (predictions.predicted_delay - predictions.actual_delay).abs().mean()
    )
    assert result.baseline_loss == pytest.approx(
        (predictions.previous_delay - predictions.actual_delay).abs().mean()
    )
    assert result.rows > 1_000 and result.model_loss < 0.7 * result.baseline_loss


def test_late_finish_model_beats_base_rate_baseline(sample, tmp_path):
    result = delays.predict_late_finish(
        service.build_trip_runs(sample.arrivals()), WEEK_START, str(tmp_path)
    )
    assert result.rows > 500 and result.model_loss < 0.6 * result.baseline_loss


@pytest.mark.parametrize(("carried_over", "margin"), [(0.0, 0.002), (0.3, 0.0)])
def test_late_finish_model_is_not_overconfident_on_noisy_delays(
    spark, tmp_path, carried_over, margin
):
    noise = np.random.default_rng(1).normal
    runs = [
        (
            "A",
            f"t{trip}",
            "r",
            DAY + timedelta(day),
            day,
            3,
            first_delay,
            300 + carried_over * first_delay + noise(0, 200),
        )
        for trip in range(100)
        for day in range(18)
        for first_delay in [noise(0, 200)]
    ]
    columns = (
        "agency trip_id route_id day run_start arrivals first_delay last_delay".split()
    )
    result = delays.predict_late_finish(
        spark.createDataFrame(runs, columns), DAY + timedelta(12), str(tmp_path)
    )
    assert result.rows == 600 and result.model_loss < result.baseline_loss + margin


def test_route_forecast_beats_agency_mean_baseline(sample, tmp_path):
    result = delays.forecast_routes(
        rollups.route_days(sample.arrivals()), WEEK_START, str(tmp_path)
    )
    assert result.rows > 150 and result.model_loss < 0.9 * result.baseline_loss


def test_every_held_out_traversal_gets_a_prediction(spark, awkward_dir):
    columns = [
        *ARRIVAL_KEY,
        "previous_delay",
        "delay_seconds",
        "seconds",
        "from_sequence",
    ]
    expected = [
        row
        for *row, seconds, from_sequence in run_sql(
            "run_arrivals", awkward_dir, columns
        )
        if row[1] >= WEEK_START
        and seconds is not None
        and seconds <= 21_600
        and row[4] > from_sequence
    ]
    predictions = models.next_stop_delay_model(spark, awkward_dir).collect()
    assert_rows_equal([row[:-1] for row in predictions], expected)
    assert np.isfinite([row.predicted_delay for row in predictions]).all()


def test_every_held_out_run_gets_a_probability(spark, awkward_dir):
    columns = [*TRIP_KEY, "run_start", "first_delay", "last_delay", "day", "arrivals"]
    runs = run_sql("trip_run_profiles", awkward_dir, columns)
    expected = [
        (*run, last_delay > 300)
        for *run, last_delay, day, count in runs
        if day >= WEEK_START and count >= 3
    ]
    predictions = models.late_finish_classifier(spark, awkward_dir).collect()
    assert_rows_equal([row[:-1] for row in predictions], expected)
    assert all(0 < row.late_probability < 1 for row in predictions)


def test_every_route_with_history_gets_a_seven_day_forecast(spark, awkward_dir):
    route_days = run_sql(
        "route_days", awkward_dir, ["agency", "route_id", "date", "mean_delay"]
    )
    means = {row[:3]: row[3] for row in route_days if row[3] is not None}
    history = [key[:2] for key in means if key[2] < WEEK_START]
    week = [WEEK_START + timedelta(day_offset) for day_offset in range(7)]
    expected = [
        (*r, day, history.count(r), means.get((*r, day)))
        for r in set(history)
        for day in week
    ]
    forecasts = models.route_delay_forecast(spark, awkward_dir).collect()
    assert_rows_equal([row[:-1] for row in forecasts], expected)
    assert np.isfinite([row.forecast_delay for row in forecasts]).all()


@pytest.mark.parametrize(
    "query",
    [
        models.next_stop_delay_model,
        models.late_finish_classifier,
        models.route_delay_forecast,
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, query):
    def predict(final_delay):
        facts = [
            make_fact(
                stop=f"s{stop}",
                stop_sequence=stop,
                day=DAY + timedelta(day_offset),
                delay=(
                    delay := (
                        final_delay
                        if (day_offset, stop) == (3, 2)
                        else 50.0 * stop + day_offset
                    )
                ),
                timestamp=MORNING_EPOCH_S
                + day_offset * 86_400
                + stop * 600
                + int(delay),
            )
            for day_offset in range(4)
            for stop in range(3)
        ]
        data_dir = write_dataset(tmp_path / str(final_delay), delay_archive=facts)
        return sorted(
            row[-1] for row in query(spark, data_dir, DAY + timedelta(3)).collect()
        )

    assert predict(0.0) == predict(5_000.0) != []


def test_stop_clusters_explain_most_of_the_variance(sample):
    result = clusters.cluster_profiles(clusters.build_stop_profiles(sample.arrivals()))
    stops = result.stops.toPandas()
    shares = stops[list(clusters.SHARE_CONDITIONS)]
    within_cluster_sse = (
        ((shares - shares.groupby(stops.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert np.allclose(shares.sum(axis=1), 1)
    assert {
        row.cluster: row.stops for row in result.clusters
    } == stops.cluster.value_counts().to_dict()


@pytest.mark.parametrize(
    "stop_delays", [[-61.0, -60.0, 120.0, 121.0, 300.0, 301.0, None], [0.0, 0.0]]
)
def test_identical_profiles_share_a_cluster_on_small_inputs(
    spark, tmp_path, stop_delays
):
    facts = [
        make_fact(stop=f"s{i}", delay=delay) for i, delay in enumerate(stop_delays)
    ]
    rows = models.stop_punctuality_clusters(
        spark, write_dataset(tmp_path, delay_archive=facts)
    ).collect()
    assert [row[3:7].index(1) for row in sorted(rows)] == (
        [0, 1, 1, 2, 2, 3] if len(rows) > 2 else [1, 1]
    )
    assert (
        len({row[3:] for row in rows})
        == len({row[3:7] for row in rows})
        == len({row[7] for row in rows})
    )


@pytest.mark.parametrize(
    ("also_hidden", "accuracy"),
    [([], 0.9), (["stop_id", "current_stop_sequence", "route_id"], 0.75)],
)
def test_trip_matching_recovers_masked_trip_ids(sample, also_hidden, accuracy):
    stop_times = timetable.interpolate_call_times(sample["stop_times"])
    reports = materialize(sample.reports(MATCHING_COLUMNS))
    is_trip_masked = pmod(xxhash64(*TRIP_KEY), lit(10)) == 0
    is_masked = is_trip_masked | (pmod(xxhash64(*REPORT_KEY), lit(50)) == 0)
    masked_df = reports.withColumns(
        {name: when(~is_masked, col(name)) for name in ["trip_id", *also_hidden]}
    )
    static_dfs = (
        network.deduplicate_trips(sample["trips"]),
        network.get_stop_locations(sample["stops"]),
        sample["shapes"],
    )

    ground_truth = (
        reports.where(is_masked)
        .join(stop_times, TRIP_KEY, "left_semi")
        .select(*REPORT_KEY, "trip_id")
    )
    matches = ground_truth.join(
        match_trips(masked_df, stop_times, *static_dfs), REPORT_KEY, "left"
    ).toPandas()
    assert len(matches) == ground_truth.count() > 1_000 and matches.method.notna().all()
    assert (matches.trip_id == matches.matched_trip_id).mean() > accuracy


def test_trip_matching_excludes_trips_served_by_another_vehicle(spark, tmp_path):
    times = {"taken": "08:02:00", "free": "08:00:00"}
    pings = [
        stopped_ping_json(MORNING_EPOCH_S + 120, vehicle="known", trip="taken"),
        stopped_ping_json(MORNING_EPOCH_S + 150, vehicle="known", trip=None),
        stopped_ping_json(MORNING_EPOCH_S + 120, vehicle="extra", trip="unlisted"),
        stopped_ping_json(MORNING_EPOCH_S + 9_000, vehicle="lost", trip=""),
    ]
    data_dir = write_dataset(
        tmp_path,
        position_log=make_log_rows(pings),
        stop_times=[("A", trip, "s1", 1, time) for trip, time in times.items()],
        trips=[("A", "r", trip, None, "0", None) for trip in times],
    )
    matches = models.unassigned_trip_matching(spark, data_dir)
    assert_rows_equal(
        matches.select("vehicle_id", "matched_trip_id", "method", "delay_seconds"),
        [
            ("known", "taken", "neighbour", 30.0),
            ("extra", "free", "timetable", 120.0),
            ("lost", None, "none", None),
        ],
    )


def test_trip_matching_handles_late_arriving_pings_and_pings_between_stops(
    spark, tmp_path
):
    late_message = (
        "a",
        1,
        0,
        utc_datetime(MORNING_EPOCH_S + 25 * 3_600),
        stopped_ping_json(MORNING_EPOCH_S + 630, vehicle="late", trip=None),
    )
    in_transit_pings = [
        ping_json(MORNING_EPOCH_S + 100 * step, "between", 33.4 + 0.005 * step)
        for step in (1, 2)
    ]
    times = {"first": ("08:00:00", "08:05:00"), "second": ("08:10:00", "08:15:00")}
    data_dir = write_dataset(
        tmp_path,
        position_log=[late_message, *make_log_rows(in_transit_pings)],
        stop_times=[
            ("A", trip, f"s{n + 1}", n + 1, scheduled[n])
            for trip, scheduled in times.items()
            for n in (0, 1)
        ],
        trips=[("A", "r", trip, None, "0", "north") for trip in times],
        stops=[("A", "s1", None, 33.4, -112.0), ("A", "s2", None, 33.415, -112.0)],
        shapes=[("A", "north", 1, 33.4, -112.0), ("A", "north", 2, 33.415, -112.0)],
    )
    matches = models.unassigned_trip_matching(spark, data_dir).select(
        "vehicle_id", "matched_trip_id"
    )
    assert_rows_equal(
        matches, [("late", "second"), ("between", "first"), ("between", "first")]
    )


def test_trip_matching_handles_pings_along_a_long_straight_segment(spark, tmp_path):
    fractions = [0.5 + step / 2_000 for step in range(20)]
    pings = [
        ping_json(
            MORNING_EPOCH_S + int(3_600 * fraction),
            str(fraction),
            33.4 + 0.36 * fraction,
        )
        for fraction in fractions
    ]
    data_dir = write_dataset(
        tmp_path,
        position_log=make_log_rows(pings),
        stop_times=[
            ("A", "ferry", "s1", 1, "08:00:00"),
            ("A", "ferry", "s2", 2, "09:00:00"),
        ],
        trips=[("A", "r", "ferry", None, "0", "north")],
        stops=[("A", "s1", None, 33.4, -112.0), ("A", "s2", None, 33.76, -112.0)],
        shapes=[("A", "north", 1, 33.4, -112.0), ("A", "north", 2, 33.76, -112.0)],
    )
    assert (
        models.unassigned_trip_matching(spark, data_dir)
        .where("matched_trip_id = 'ferry'")
        .count()
        == 20
    )


def test_shape_inference_uses_raw_gps_traces_and_keeps_untraced_trips(spark, tmp_path):
    lats = [33.4 + step / 1000 for step in range(50)]
    # The ping at index 20 is a synthetic GPS outlier.
    trace = [
        ping_json(MORNING_EPOCH_S + 20 * n, lat=lat + (n == 20), trip="traced")
        for n, lat in enumerate(lats)
    ]
    trips = [("A", "r", trip, None, "0", None) for trip in ("traced", "unseen")]
    data_dir = write_dataset(
        tmp_path, position_log=make_log_rows(trace[::-1]), trips=trips
    )
    traced, untraced = sorted(
        models.shape_inference_from_traces(spark, data_dir).collect()
    )
    assert (traced.status, traced.route_path) == (
        "outline",
        [[lat, -112.0] for lat in lats[:20] + lats[21:]],
    )
    assert (untraced.status, untraced.route_path, untraced.length_m) == (
        "untraced",
        [],
        None,
    )


def test_inferred_paths_approximate_held_out_shapes(sample):
    trips = network.deduplicate_trips(sample["trips"])
    shapes = sample["shapes"]
    inferred = infer_paths(sample.reports(TRACE_COLUMNS), trips, shapes.limit(0)).where(
        "points > 0"
    )
    true_lengths = network.build_route_paths(shapes).select(
        *SHAPE_KEY, network.path_length_m(col("route_path")).alias("true_length")
    )
    inferred = materialize(
        inferred.dropDuplicates(SHAPE_KEY).join(true_lengths, SHAPE_KEY)
    )
    ratios = np.array([row.length_m / row.true_length for row in inferred.collect()])
    assert len(ratios) > 40 and np.mean((ratios > 0.85) & (ratios < 1.15)) > 0.85

    points = inferred.select(
        *TRIP_KEY, posexplode("route_path").alias("timestamp", "at")
    ).selectExpr(
        *TRIP_KEY, "trip_id AS vehicle_id", "timestamp", "at[0] AS lat", "at[1] AS lon"
    )
    assert (
        spatial.find_off_route_reports(points, trips, shapes, tolerance_m=25).count()
        < 0.03 * points.count()
    )


def test_inference_handles_edge_case_rows(spark, awkward_dir):
    matches = models.unassigned_trip_matching(spark, awkward_dir).collect()
    assert len(matches) == len({row[:3] for row in matches}) > 0
    paths = models.shape_inference_from_traces(spark, awkward_dir).collect()
    assert len(paths) == len({row[:2] for row in paths}) > 0
    assert all(
        row.shape_id in (None, "gone", "dot") and row.points == len(row.route_path)
        for row in paths
    )

"""Tests comparing the skew-safe operators with window-function and brute-force reference results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tests.builders import make_df
from tests.comparison import assert_rows_equal
from timepoint.functions.geo import metres_between
from timepoint.operators import graph, partitioning, proximity, ranking, sequences
from timepoint.operators.fold import fold_groups


@pytest.fixture(scope="module")
def series():
    """Return rows with positive and negative times, unique per key: dense for a hot key, sparse otherwise."""
    rng = random.Random(1)
    sizes = {"hot": 400, "": 60, "sparse": 12, "single": 1}
    return [
        (key, time, rng.choice([1, 1, 1, 2, -5, None]))
        for key, size in sizes.items()
        for time in sorted(rng.sample(range(-300, 300), size))
    ]


@pytest.fixture(scope="module")
def rows(spark, series):
    return make_df(spark, "key string, time bigint, value bigint", series).repartition(
        5
    )


def reference_window():
    return Window.partitionBy("key").orderBy("time")


def time_bucket():
    return floor(col("time") / 10)


@pytest.mark.parametrize(
    ("operator", "shift"), [(sequences.with_previous, lag), (sequences.with_next, lead)]
)
def test_previous_and_next_match_lag_and_lead_within_horizon(rows, operator, shift):
    neighbour = shift(struct("time", "value")).over(reference_window())
    expected = rows.withColumn(
        "n", when(F.abs(neighbour["time"] - col("time")) <= 4, neighbour)
    )
    assert_rows_equal(operator(rows, ["key"], ["time"], ["value"], horizon=4), expected)


def test_bidirectional_asof_join_matches_brute_force(spark, rows, series):
    events = [(key, time // 3 * 3, f"m{time}") for key, time, _ in series[::7]]
    expected = []
    for key, time, value in series:
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and abs(event[1] - time) <= 5
        ]
        previous = max(
            (event for event in candidates if event[0] <= time), default=None
        )
        expected.append(
            (
                key,
                time,
                value,
                previous,
                min((e for e in candidates if e[0] > time), default=None),
            )
        )
    events = make_df(spark, "key string, time bigint, name string", events)
    assert_rows_equal(
        sequences.asof_join_bidirectional(rows, events, ["key"], "time", 5), expected
    )


def test_running_sum_and_max_span_buckets(rows):
    preceding_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    args = (rows, ["key"], time_bucket(), ["time"], col("value"), "so_far")
    running_sum = zeroifnull(F.sum("value").over(preceding_window))
    running_max = F.max("value").over(preceding_window)
    assert_rows_equal(
        sequences.with_preceding_sum(*args), rows.withColumn("so_far", running_sum)
    )
    assert_rows_equal(
        sequences.with_preceding_max(*args), rows.withColumn("so_far", running_max)
    )


@pytest.mark.parametrize("gap", [1, 3, 40])
def test_consecutive_runs_are_merged_across_buckets(rows, series, gap):
    expected = []
    for key, group in itertools.groupby(series, lambda row: row[0]):
        times = [time for _, time, _ in group]
        boundaries = [
            0,
            *(i for i in range(1, len(times)) if times[i] - times[i - 1] > gap),
            len(times),
        ]
        for start, end in itertools.pairwise(boundaries):
            expected.append(
                (key, times[start], times[end - 1], [*times, None][end], end - start)
            )

    def is_same_run(previous, current):
        return current["time"] - previous["time"] <= gap

    aggregations = {"n": (F.sum, lit(1))}
    runs = sequences.collapse_consecutive_runs(
        rows, ["key"], time_bucket(), ["time"], [], is_same_run, aggregations
    )
    assert_rows_equal(
        runs.select("key", "first.time", "last.time", "following.time", "n"), expected
    )


def test_fold_carries_state_across_arrow_batches_but_not_groups(rows):
    def increment_count(acc, _value):
        return (acc or 0) + 1, ((acc or 0) + 1,)

    actual = fold_groups(
        rows, ["key"], ["time"], increment_count, ["value"], "place int"
    )
    assert_rows_equal(
        actual, rows.withColumn("place", row_number().over(reference_window()))
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(2)
    return {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randrange(-3, 9) for _ in range(301)],
        "tied": [rng.choice([-0.0, 0.0, 7.0, 7.01]) for _ in range(40)],
        "fences": [10.0, 20.0, 30.0, 40.0, 50.0, 1000.0],
        "single": [0.1],
    }


def test_exact_quantiles(spark, samples):
    values = [
        (key, value) for key, group in samples.items() for value in [*group, None]
    ]
    df = make_df(spark, "key string, value double", [*values, ("nothing", None)])
    probabilities = {"low": 0, "q1": 0.25, "p90": 0.9, "high": 1}
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in samples.items()
    ]
    assert_rows_equal(
        ranking.exact_quantiles(df, ["key"], "value", probabilities), expected
    )


def test_rank_and_top_and_bottom_n_break_ties_by_id(spark, samples):
    values = [
        (key, f"id{i}", value)
        for key, group in samples.items()
        for i, value in enumerate(group)
    ]
    df = make_df(spark, "key string, id string, value double", values)
    key_window = Window.partitionBy("key")
    top = df.withColumn(
        "rank", row_number().over(key_window.orderBy(desc("value"), "id"))
    )
    bottom = df.withColumn("rank", row_number().over(key_window.orderBy("value", "id")))
    assert_rows_equal(ranking.with_rank(df, ["key"], "value", "id"), top)

    extremes = ranking.top_and_bottom_n(df, ["key"], "value", "id", 3)
    assert_rows_equal(
        extremes.filter("side = 'top'").drop("side"), top.filter("rank <= 3")
    )
    assert_rows_equal(
        extremes.filter("side = 'bottom'").drop("side"), bottom.filter("rank <= 3")
    )


@pytest.mark.parametrize("slots", [1, 100])
def test_filter_by_keys_is_exact_at_any_pruning_granularity(spark, rows, series, slots):
    keys = [(1, "hot"), (2, "hot"), (2, ""), (2, ""), (None, "hot")]
    filtered_df = partitioning.filter_by_keys(
        rows, make_df(spark, "value bigint, key string", keys), slots
    )
    assert_rows_equal(
        filtered_df, [row for row in series if (row[2], row[0]) in keys[:3]]
    )


def test_salted_join_distributes_hot_key_across_partitions(rows):
    right_df = rows.selectExpr("key", "time AS other")
    joined_df = partitioning.salted_join(rows, right_df, ["key"], rows_per_part=20)
    partition_sizes = dict(joined_df.groupBy(spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values())
        == joined_df.distinct().count()
        == rows.join(right_df, "key").count()
    )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 3


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def places():
    """Return points around the North Pole, the antimeridian and the prime meridian, with some duplicates."""
    rng = random.Random(3)
    points = [(90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)) for _ in range(40)]
    points += [
        (rng.uniform(0, 0.03), (rng.uniform(-0.015, 0.015) + 360) % 360 - 180)
        for _ in range(40)
    ]
    points += [(rng.uniform(52, 52.03), rng.uniform(-0.02, 0.02)) for _ in range(40)]
    return {f"p{i}": point for i, point in enumerate(points + points[:3])}


def make_locations_df(spark, locations):
    rows = [(0, name, *point) for name, point in locations.items()]
    return make_df(spark, "key int, id string, lat double, lon double", rows)


def test_join_within_distance_returns_each_pair_once(spark, places):
    df = make_locations_df(spark, places)
    targets = df.toDF("key", "other", "to_lat", "to_lon")
    pairs = [
        (a, b, metres_between(*places[a], *places[b])) for a in places for b in places
    ]
    actual = proximity.join_within_distance(df, targets, ["key"], 400).select(
        "id", "other", "distance_m"
    )
    assert_rows_equal(actual, [pair for pair in pairs if pair[2] <= 400])


def test_cluster_by_distance_matches_reference_components(spark, places):
    df = make_locations_df(spark, places)
    edges = [
        (a, b)
        for a in places
        for b in places
        if metres_between(*places[a], *places[b]) <= 450
    ]
    expected = reference_components(places, edges)
    assert 10 < len(set(expected.values())) < 80
    assert_rows_equal(
        proximity.cluster_by_distance(df, ["key"], "id", 450).select("id", "cluster"),
        expected.items(),
    )


def test_connected_components_handles_long_chains_across_partitions(spark):
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(1_000), 300)]
    edges = [
        pair
        for i, pair in enumerate(itertools.pairwise(nodes))
        if i not in (9, 10, 250)
    ]
    edges_df = make_df(
        spark, "key int, node string, other string", [(0, *edge) for edge in edges]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = graph.connected_components(edges_df, ["key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = reference_components(nodes, edges)
    assert_rows_equal(
        actual, [(0, node, root) for node, root in expected.items() if node != root]
    )


def test_page_rank_with_and_without_dangling_nodes(spark):
    graphs = {
        "dead ends": ("abcde", {"ab": 3, "ac": 1, "bc": 1, "ca": 2, "cd": 5}),
        "cycle": ("abc", {"ab": 1, "bc": 1, "ca": 1, "cb": 4}),
        "no links": ("ab", {}),
    }
    expected = []
    for key, (nodes, weights) in graphs.items():
        transitions = np.array(
            [[weights.get(a + b, 0) for b in nodes] for a in nodes], float
        )
        transitions[transitions.sum(axis=1) == 0] = 1
        scores = np.full(len(nodes), 1 / len(nodes))
        for _ in range(7):
            scores = 0.15 / len(nodes) + 0.85 * scores @ (
                transitions / transitions.sum(axis=1, keepdims=True)
            )
        expected += [
            (key, node, float(score)) for node, score in zip(nodes, scores, strict=True)
        ]

    nodes = make_df(spark, "key string, node string", [row[:2] for row in expected])
    edges = [
        (key, *edge, weight)
        for key, (_, weights) in graphs.items()
        for edge, weight in weights.items()
    ]
    edges = make_df(spark, "key string, node string, other string, weight int", edges)
    assert_rows_equal(graph.page_rank(nodes, edges, ["key"], 7, 0.85), expected)

"""Tests that physical plans avoid unnecessary scans and shuffles."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    AGENCY,
    DAY,
    MORNING_EPOCH_S,
    make_fact,
    make_df,
    utc_datetime,
)
from tests.comparison import assert_rows_equal, written_plans
from timepoint import schemas
from timepoint.jobs.delays import fact_table
from timepoint.jobs.exports import label_arrivals
from timepoint.operators import graph
from timepoint.operators.partitioning import broadcast_if_small, filter_by_keys
from timepoint.plans import delays, reports, rollups
from timepoint.queries.delays import hourly_delay_job
from timepoint.sources.dataset import Dataset
from timepoint.sources.log import ParquetLog


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def filter_plan_lines(prefix: str, plan: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


def test_delay_facts_parse_each_message_once_without_python_udfs(data, plan_of):
    plan = plan_of(
        delays.build_delay_facts(
            data["position_log"], data["agencies"], data["stop_times"]
        )
    )
    # The second from_json is the syntax check, which only runs on messages the first flagged as malformed.
    assert (plan.count("from_json("), plan.count("from_json(StructField(unused")) == (
        2,
        1,
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_lookup_of_unknown_size_is_broadcast_only_if_small(
    spark, plan_of, limit, broadcast
):
    large_df = spark.range(10**9).selectExpr("string(id) AS topic")
    lookup_df = spark.createDataFrame([("east",), ("sud",)], "topic string")
    assert (
        "Broadcast"
        in plan_of(large_df.join(broadcast_if_small(lookup_df, limit), "topic"))
    ) == broadcast


def test_arrivals_are_partially_deduplicated_before_shuffle(data, plan_of):
    assert "Partial" in filter_plan_lines(
        "Arguments", plan_of(delays.deduplicate_arrivals(data["delay_archive"]))
    )


def test_weekly_report_pushes_down_date_filter_and_prunes_columns(data, plan_of):
    arrivals = delays.deduplicate_arrivals(
        data["delay_archive"].drop(*delays.TIME_STRING_COLUMNS)
    )
    plan = plan_of(
        reports.compute_weekly_means(
            rollups.stop_days(arrivals),
            schemas.STOP_KEY,
            utc_datetime(MORNING_EPOCH_S).date(),
        )
    )
    assert "GreaterThanOrEqual(day,2024-01-04)" in filter_plan_lines(
        "PushedFilters", plan
    )
    assert "timestamp_ts" not in filter_plan_lines("ReadSchema", plan)


def test_nightly_job_prunes_partitions(spark, tmp_path, plan_of):
    facts = fact_table(spark, str(tmp_path))
    facts.append(make_df(spark, schemas.FACTS, [make_fact()]))
    days = rollups.get_rollup_days(
        make_df(spark, schemas.AGENCIES, [AGENCY]),
        utc_datetime(MORNING_EPOCH_S),
        lag_days=2,
    )
    assert "2024-01-08" in filter_plan_lines(
        "PartitionFilters", plan_of(filter_by_keys(facts.read(), days))
    )


def test_filter_by_keys_prunes_partitions_with_thousands_of_keys(
    spark, tmp_path, plan_of
):
    facts = fact_table(spark, str(tmp_path))
    facts.append(
        make_df(
            spark,
            schemas.FACTS,
            [make_fact(agency=agency) for agency in ("2", "3", "4")],
        )
    )
    keys_df = spark.range(0, 12_000, 2).select(
        col("id").cast("string").alias("agency"), lit(DAY).alias("day")
    )
    filtered_df = filter_by_keys(facts.read(), keys_df)
    assert "INSET" in filter_plan_lines("PartitionFilters", plan_of(filtered_df))
    # Corrupt this file on purpose so the scan fails if its partition is not pruned.
    next(tmp_path.glob("agency=3/*/*.parquet")).write_bytes(b"not Parquet")
    assert_rows_equal(filtered_df.select("agency"), [("2",), ("4",)])


@pytest.mark.parametrize("partitions", [2, 6_000])
def test_resumed_read_skips_consumed_offsets_despite_uncommitted_partition(
    spark, data, plan_of, partitions
):
    schema = "topic string, partition bigint, start_offset bigint, end_offset bigint"
    start_offsets = {0: 150, 1: -2} | dict.fromkeys(range(2, partitions), 100)
    offset_ranges = make_df(
        spark,
        schema,
        [("east", partition, start, 160) for partition, start in start_offsets.items()],
    )
    messages = ParquetLog(spark, data.path("position_log")).read_ranges(offset_ranges)
    assert "GreaterThanOrEqual(offset,150)" in filter_plan_lines(
        "PushedFilters", plan_of(messages)
    )
    topic_rows = data["position_log"].filter("topic = 'east'").collect()
    assert_rows_equal(
        messages,
        [
            row
            for row in topic_rows
            if start_offsets.get(row.partition, 160) <= row.offset < 160
        ],
    )


def test_hourly_job_pushes_down_committed_offsets_to_every_log_scan(spark, awkward_dir):
    with written_plans() as plans:
        hourly_delay_job(spark, awkward_dir)
    scans = [plan for plan in plans if "position_log" in plan]
    assert len(scans) == 2
    assert all(
        "GreaterThanOrEqual(offset," in filter_plan_lines("PushedFilters", plan)
        for plan in scans
    )


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and the AQE skew thresholds lowered to 2 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_large_star_uses_skew_join_for_high_degree_node(session, plan_of):
    nodes = session.range(1, 20_000, numPartitions=8)
    edges = nodes.selectExpr("id AS node", "if(id % 9 = 0, id - 1, 0) AS other")
    updated_edges = graph._large_star(edges, [])
    assert len(updated_edges.collect()) == 19_999
    assert "skew=true" in plan_of(updated_edges)


def test_label_arrivals_uses_skew_join_for_hot_route(session, plan_of):
    facts = [
        make_fact(f"t{n}", f"s{n}", route_id="hot" if n % 2 else f"r{n}")
        for n in range(4_000)
    ]
    labelled_df = label_arrivals(
        make_df(session, schemas.FACTS, facts),
        make_df(session, schemas.STOPS, [{"agency": "A", "stop_id": "s1"}]),
        make_df(
            session,
            schemas.ROUTES,
            [{"agency": "A", "route_id": "hot", "route_short_name": "H"}],
        ),
        make_df(session, schemas.TRIPS, [{"agency": "A", "trip_id": "t1"}]),
    )
    assert sum(row.route_short_name == "H" for row in labelled_df.collect()) == 2_000
    assert "skew=true" in plan_of(labelled_df)


def test_find_unmatched_pings_avoids_broadcast_despite_small_timetable_estimate(
    spark, plan_of
):
    stop_times = make_df(spark, schemas.STOP_TIMES, [{"agency": "A", "trip_id": "t"}])
    key_exprs = [
        "'A' agency",
        "date'2024-01-10' day",
        "string(id) trip_id",
        "'s' stop_id",
        "1 stop_sequence",
    ]
    stopped_pings = spark.range(10**9).selectExpr(
        "'a' topic", "0 partition", "id offset", *key_exprs
    )
    assert "Broadcast" not in plan_of(
        delays.find_unmatched_pings(stopped_pings, stop_times)
    )

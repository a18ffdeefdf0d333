"""Per-task memory usage stays bounded as inputs grow. All facts and polls are synthetic."""

import re
import tracemalloc
from datetime import timedelta

import pytest

from tests.builders import (
    DAY,
    MORNING_EPOCH_S,
    make_arrow_table,
    make_fact,
    make_df,
    make_poll,
    write_dataset,
)
from tests.comparison import assert_rows_equal, written_plans
from timepoint import schemas
from timepoint.operators import partitioning
from timepoint.queries import delays, models, service, trends
from timepoint.queries.inputs import QueryInputs
from timepoint.sources.feed import decode_snapshots
from timepoint.sources.log import ParquetLog
from timepoint.sources.summaries import ParquetSummaryStore
from timepoint.warehouse import Warehouse

ARRIVAL_SHUFFLE_KEYS = ", ".join(schemas.ARRIVAL_KEY)
TRIP_BLOCK_SHUFFLE_KEYS = "agency, trip_id, _block"


@pytest.fixture
def archive(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write an archive that needs three sort partitions per core; return the dataset path and partition count."""
    monkeypatch.setattr(partitioning, "_ROWS_PER_SORT", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    facts = [
        make_fact(
            f"t{trip}",
            f"s{seq}",
            stop_sequence=seq,
            timestamp=MORNING_EPOCH_S + 60 * seq,
        )
        for trip in range(num_partitions)
        for seq in range(10)
    ]
    return write_dataset(tmp_path, delay_archive=facts), num_partitions


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch) -> tuple[str, int]:
    """Write an archive skewed to a single trip; return the dataset path and number of days.

    Every fact is stored twice, and each day has enough rows to fill one sort partition.
    """
    monkeypatch.setattr(partitioning, "_ROWS_PER_SORT", 10)
    num_days = 3 * spark.sparkContext.defaultParallelism
    start_times = {
        DAY + timedelta(day): MORNING_EPOCH_S + 86_400 * day for day in range(num_days)
    }
    facts = [
        make_fact(
            "loop",
            f"s{seq}",
            5.0 * seq,
            stop_sequence=seq,
            day=day,
            timestamp=start + 60 * seq,
        )
        for day, start in start_times.items()
        for seq in range(5)
    ]
    return write_dataset(tmp_path, delay_archive=facts * 2), num_days


def parse_shuffles(plan: str) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash shuffle, in order from the scan."""
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\)", re.sub(r"#\d+L?", "", plan)
    )
    return [(keys, int(num_partitions)) for keys, num_partitions in matches]


@pytest.mark.parametrize("rows", [0, 10**6, 10**8, 10**10])
def test_rows_per_sort_partition_are_bounded(spark, rows):
    assert rows / partitioning.estimate_sort_partitions(spark, rows) <= 1_500_000


def test_model_example_partitions_scale_with_archive_size(spark, archive):
    data_dir, num_partitions = archive
    with written_plans() as plans:
        models.next_stop_delay_model(spark, data_dir)
    assert parse_shuffles(plans[0]) == [("agency, trip_id", num_partitions)]


def measure_decoding_peak_memory(
    spark, monkeypatch, polls: list[tuple]
) -> tuple[int, list[tuple]]:
    """Decode one batch of polls; return peak Python memory in bytes and each poll's id and position count."""
    snapshots = make_df(spark, schemas.FEED_SNAPSHOTS, [])
    monkeypatch.setattr(
        type(snapshots), "mapInArrow", lambda _, function, schema: function
    )
    decode = decode_snapshots(snapshots)
    batches = make_arrow_table(schemas.FEED_SNAPSHOTS, polls).to_batches()
    assert not list(decode([]))
    tracemalloc.start()
    try:
        decoded = list(decode(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    rows = (row for batch in decoded for row in batch.to_pylist())
    return peak_bytes, [
        (row["snapshot_id"], row["positions"] and len(row["positions"])) for row in rows
    ]


def test_decoding_large_poll_batch_uses_bounded_memory(spark, monkeypatch):
    _, *metadata, payload = make_poll(0, "s1", 1, MORNING_EPOCH_S, 33.4)
    peak_bytes, counts = measure_decoding_peak_memory(
        spark, monkeypatch, [(n, *metadata, payload * 10) for n in range(1_500)]
    )
    assert peak_bytes < 3_000_000
    assert counts == [(n, 10) for n in range(1_500)]


def test_decoding_oversized_and_failed_polls_preserves_order_in_bounded_memory(
    spark, monkeypatch
):
    _, *metadata, payload = make_poll(0, "s1", 1, MORNING_EPOCH_S, 33.4)
    backlog = [
        (n, *metadata, body)
        for n, body in enumerate([payload * 2_500, None, payload[:-3], payload] * 5)
    ]
    peak_bytes, counts = measure_decoding_peak_memory(spark, monkeypatch, backlog)
    assert peak_bytes < 3_000_000
    assert counts == list(enumerate([2_500, None, None, 1] * 5))


def test_restatement_joins_arrivals_to_releases_once_by_trip(spark, archive):
    data_dir, num_partitions = archive
    with written_plans() as plans:
        delays.delay_restatement(spark, data_dir)
    (restatement_plan,) = (plan for plan in plans if "delay_archive" in plan)
    assert parse_shuffles(restatement_plan) == [("agency, trip_id", num_partitions)] * 2


def test_compaction_partitions_scale_with_archive_size(spark, archive):
    data_dir, num_partitions = archive
    with written_plans() as plans:
        delays.archive_compaction(spark, data_dir)
    dedup_shuffle, (write_keys, _) = parse_shuffles(plans[0])
    assert (dedup_shuffle, write_keys) == (
        ("agency, trip_id", num_partitions),
        "agency, day",
    )


def test_quantile_sketch_partitions_scale_with_archive_size(spark, archive, plan_of):
    data_dir, num_partitions = archive
    plan = plan_of(trends.approx_delay_quantiles(spark, data_dir))
    assert parse_shuffles(plan)[:-1] == [("agency, trip_id", num_partitions)]


def test_running_times_shuffle_arrivals_once(spark, archive, plan_of):
    data_dir, num_partitions = archive
    assert parse_shuffles(plan_of(service.running_time_advice(spark, data_dir)))[
        :-1
    ] == [("agency, trip_id", num_partitions)]


def test_segment_times_shuffle_arrivals_once(spark, archive, plan_of):
    data_dir, num_partitions = archive
    assert parse_shuffles(plan_of(service.segment_run_times(spark, data_dir)))[:-1] == [
        ("agency, trip_id", num_partitions)
    ]


def test_both_bunching_shuffles_scale_with_archive_size(spark, archive, plan_of):
    data_dir, num_partitions = archive
    assert [
        count
        for _, count in parse_shuffles(
            plan_of(service.vehicle_bunching(spark, data_dir))
        )
    ] == [num_partitions] * 2


def test_transfer_count_and_sort_share_one_shuffle_scaled_to_archive_size(
    spark, archive, plan_of
):
    data_dir, num_partitions = archive
    with written_plans() as plans:
        waits = service.transfer_waits(spark, data_dir)
    assert parse_shuffles(plans[0]) == [
        ("agency, trip_id", num_partitions),
        ("agency, stop_id, stretch_start", num_partitions),
    ]
    pairing_plan = plan_of(waits)
    assert (
        "Window" not in pairing_plan and pairing_plan.count("EqualTo(shared,true)") == 2
    )


def test_skewed_trip_is_spread_across_partitions(spark, long_history):
    data_dir, num_days = long_history
    partition_sizes = (
        QueryInputs(spark, data_dir).archived_facts().rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 10 * num_days
    assert max(partition_sizes) < 30


def test_quantile_sketch_spreads_skewed_trip_across_partitions(
    spark, long_history, plan_of
):
    data_dir, num_days = long_history
    quantiles = trends.approx_delay_quantiles(spark, data_dir)
    assert parse_shuffles(plan_of(quantiles))[:-1] == [(ARRIVAL_SHUFFLE_KEYS, num_days)]
    assert_rows_equal(quantiles, [("A", "r", 5 * num_days, 10.0, 20.0, 20.0)])


def test_compaction_spreads_skewed_trip_across_partitions(spark, long_history):
    data_dir, num_days = long_history
    with written_plans() as plans:
        compacted = delays.archive_compaction(spark, data_dir)
    assert parse_shuffles(plans[0])[:-1] == [(ARRIVAL_SHUFFLE_KEYS, num_days)]
    assert_rows_equal(compacted.groupBy("copies").count(), [(2, 5 * num_days)])


def test_warehouse_compaction_partitions_scale_with_archive_size(spark, archive):
    data_dir, num_partitions = archive
    log = ParquetLog(spark, f"{data_dir}/log")
    store = ParquetSummaryStore(spark, f"{data_dir}/summaries")
    with written_plans() as plans:
        Warehouse(
            QueryInputs(spark, data_dir), f"{data_dir}/warehouse", log, store
        ).compact_facts()
    assert parse_shuffles(plans[-1])[:-1] == [("agency, trip_id", num_partitions)]


def test_running_times_sort_skewed_trip_in_blocks(spark, long_history, plan_of):
    data_dir, num_days = long_history
    advice = service.running_time_advice(spark, data_dir)
    assert parse_shuffles(plan_of(advice))[:-1] == [
        (ARRIVAL_SHUFFLE_KEYS, num_days),
        (TRIP_BLOCK_SHUFFLE_KEYS, num_days),
    ]
    running_times = advice.select(
        "from_stop_id", "traversals", "scheduled_seconds", "median_seconds"
    )
    assert_rows_equal(
        running_times, [(f"s{seq}", num_days, 55.0, 60.0) for seq in range(4)]
    )


def test_segment_times_sort_skewed_trip_in_blocks(spark, long_history, plan_of):
    data_dir, num_days = long_history
    segments = service.segment_run_times(spark, data_dir)
    assert parse_shuffles(plan_of(segments))[:-1] == [
        (ARRIVAL_SHUFFLE_KEYS, num_days),
        (TRIP_BLOCK_SHUFFLE_KEYS, num_days),
    ]
    assert_rows_equal(
        segments,
        [
            ("A", f"s{seq}", f"s{seq + 1}", num_days, 60.0, 60.0, 5.0)
            for seq in range(4)
        ],
    )


def test_model_examples_for_skewed_trip_are_built_in_blocks(spark, long_history):
    data_dir, num_days = long_history
    with written_plans() as plans:
        models.next_stop_delay_model(spark, data_dir)
    assert parse_shuffles(plans[0]) == [
        (ARRIVAL_SHUFFLE_KEYS, num_days),
        (TRIP_BLOCK_SHUFFLE_KEYS, num_days),
    ]

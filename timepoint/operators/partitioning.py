"""Helpers for repartitioning, skew handling and scan pruning."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    pmod,
    xxhash64,
    zeroifnull,
)

from timepoint.workspace import materialize

MAX_BROADCAST_ROWS = 20_000

_PRUNING_BUCKETS = 1 << 16

_ROWS_PER_SORT = 250_000
_MAX_ROWS_PER_SORT = 1_500_000
# Up to this many partitions, Spark by default writes shuffle files directly, without buffering rows.
_UNBUFFERED_TASKS = 200


@dataclass(frozen=True)
class PartitionedRows:
    """A repartitioned DataFrame, its partition count, and whether groups were split across partitions."""

    rows: DataFrame
    tasks: int
    split: bool


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions to keep the cores busy.

    Larger inputs are returned unchanged, so this adds no shuffle at scale.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *columns)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partition count needed to sort the given number of rows with bounded memory per task."""
    cores = spark.sparkContext.defaultParallelism
    waves = max(1, math.ceil(rows / _ROWS_PER_SORT / cores))
    return max(
        cores,
        min(waves * cores, _UNBUFFERED_TASKS),
        math.ceil(rows / _MAX_ROWS_PER_SORT),
    )


def repartition_for_sort(
    rows: DataFrame, group: Sequence[str], key: Sequence[str]
) -> PartitionedRows:
    """Repartition so each partition is small enough for one task to sort. Scans the ``group`` columns twice.

    Partitions by ``group``, which saves later per-group operations a shuffle. If any group exceeds the
    target partition size, partitions by ``key`` instead; it must include the ``group`` columns.
    """
    group_sizes = rows.groupBy(*group).count()
    total_rows, max_group_size = group_sizes.agg(
        zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
    ).collect()[0]
    num_partitions = estimate_sort_partitions(rows.sparkSession, total_rows)
    split_groups = max_group_size > _ROWS_PER_SORT
    return PartitionedRows(
        rows.repartition(num_partitions, *(key if split_groups else group)),
        num_partitions,
        split_groups,
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it has at most ``max_rows`` rows.

    This avoids shuffling a large table on a low-cardinality key, such as topic, just because Spark cannot
    estimate the lookup's size. A larger lookup is returned without the hint.
    """
    return (
        broadcast(lookup)
        if len(lookup.select().take(max_rows + 1)) <= max_rows
        else lookup
    )


def prepare_skew_join_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate or window result before joining it to a DataFrame with skewed keys.

    Spark's skew join optimization only applies if both sides come directly from a shuffle. A side that is
    already partitioned by the join key is not reshuffled, so it is materialized first.
    """
    return materialize(rows)


def prune_scan(
    rows: DataFrame, lookup_keys: DataFrame, num_buckets: int = _PRUNING_BUCKETS
) -> DataFrame:
    """Filter a scan to the rows that match ``lookup_keys`` on its columns, allowing a few false positives.

    The predicate uses each column's min/max range and the keys' hash buckets, so its size is bounded
    regardless of the number of keys. Both enable partition pruning, and the ranges also skip row groups.
    """
    key_cols = lookup_keys.columns
    bucket_expr = f"pmod(xxhash64({', '.join(f'string(`{name}`)' for name in key_cols)}), {num_buckets})"
    range_aggs = (array(F.min(name), F.max(name)) for name in key_cols)
    bucket_list, *ranges = lookup_keys.agg(
        expr(f"array_join(collect_set(string({bucket_expr})), ', ')"), *range_aggs
    ).collect()[0]
    range_filters = (
        col(name).between(*bounds)
        for name, bounds in zip(key_cols, ranges, strict=True)
    )
    return rows.filter(
        reduce(
            operator.and_,
            range_filters,
            expr(f"{bucket_expr} IN ({bucket_list or 'NULL'})"),
        )
    )


def filter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, num_buckets: int = _PRUNING_BUCKETS
) -> DataFrame:
    """Prune the scan, then semi-join to keep exactly the rows that match ``lookup_keys`` on its columns."""
    distinct_keys = broadcast_if_small(lookup_keys.distinct())
    return (
        prune_scan(rows, lookup_keys, num_buckets)
        .join(distinct_keys, lookup_keys.columns, "left_semi")
        .select(rows.columns)
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int = 1_000
) -> DataFrame:
    """Inner join with salting, splitting each key's left rows into buckets of about ``rows_per_part``.

    Spark's built-in skew handling is based on input bytes, so it misses keys that are small on both sides
    but produce a huge join output. Scans ``left`` twice.
    """
    keys = list(keys)
    salt_counts = left.groupBy(keys).agg(
        ceil(count("*") / rows_per_part).alias("_parts")
    )
    salted_left = left.join(salt_counts, keys).withColumn(
        "_part", pmod(xxhash64(*left.columns), "_parts")
    )
    replicated_right = right.join(salt_counts, keys).withColumn(
        "_part", expr("explode(sequence(0, _parts - 1))")
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    join_keys = [*keys, "_part"]
    # An explicit partition count stops AQE from coalescing the salted partitions when they are small in bytes.
    salted_left, replicated_right = (
        side.drop("_parts").repartition(num_partitions, *join_keys)
        for side in (salted_left, replicated_right)
    )
    return salted_left.join(replicated_right, join_keys).drop("_part")

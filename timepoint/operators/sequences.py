"""Lag/lead, as-of joins, running aggregates and consecutive runs within ordered groups.

A standard window sorts an entire group in one task. These operators split each group into *blocks*
along its sort order (e.g. by hour), process the blocks in parallel, and exchange only the data
needed across block boundaries. The results match those of a standard window.

Keys, blocks and order columns must be non-null, the order must be unique within a group, and
``block`` must be non-decreasing in that order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

Aggregate = Callable[[Column | str], Column]

_HORIZONS_PER_BLOCK = 6


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    horizon: int,
    tasks: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``carry`` columns of the preceding row.

    The first order column is the time. ``previous`` is null if that row is more than ``horizon``
    earlier, so each block only needs a copy of the trailing rows of the preceding block.
    ``tasks`` sets the partition count and defaults to the session's shuffle partitions.
    """
    return _with_asof_match(rows, keys, order, carry, -horizon, "previous", tasks)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Add a ``next`` struct for the following row. See ``with_previous``."""
    return _with_asof_match(rows, keys, order, carry, horizon, "next")


def asof_join_bidirectional(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], time_col: str, horizon: int
) -> DataFrame:
    """As-of join each row to the nearest ``lookup`` record within ``horizon`` in each direction.

    The ``before`` struct is the last record at or before the row's time, and ``after`` is the first
    one after it. Both inputs are sorted together, so the work is linear however dense they are.
    """
    time = col(time_col)
    block_size = horizon * _HORIZONS_PER_BLOCK
    lookup_struct = struct(
        time_col, *(name for name in lookup.columns if name not in [*keys, time_col])
    )
    blocks = sequence(
        floor((time - horizon) / block_size), floor((time + horizon) / block_size)
    )
    combined = rows.withColumn("_block", floor(time / block_size)).unionByName(
        lookup.select(
            *keys,
            time_col,
            lookup_struct.alias("_mark"),
            explode(blocks).alias("_block"),
        ),
        allowMissingColumns=True,
    )
    block_window = Window.partitionBy(*keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    nearest = {
        "before": F.max("_mark").over(block_window.orderBy(time, isnull("_mark"))),
        "after": F.min("_mark").over(
            block_window.orderBy(time.desc(), isnotnull("_mark"))
        ),
    }
    return (
        combined.withColumns(nearest)
        .filter("_mark IS NULL")
        .withColumns(
            {
                match_col: _null_outside_horizon(match_col, time_col, horizon)
                for match_col in nearest
            }
        )
        .drop("_block", "_mark")
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows. Reads ``rows`` twice."""
    rows, block_prefix_sum = _with_block_prefix_aggregate(
        rows, keys, block, order, F.sum, value
    )
    total = zeroifnull("_carry") + zeroifnull(block_prefix_sum)
    return rows.withColumn(output_col, total).drop("_block", "_carry")


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows. Reads ``rows`` twice.

    If ``value`` is a struct that starts with the order columns, this gives the previous row with no
    horizon limit.
    """
    rows, block_prefix_max = _with_block_prefix_aggregate(
        rows, keys, block, order, F.max, value
    )
    return rows.withColumn(output_col, greatest("_carry", block_prefix_max)).drop(
        "_block", "_carry"
    )


def collapse_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    carry: Sequence[str],
    continues: Callable[[Column, Column], Column],
    totals: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Collapse each maximal run of consecutive rows satisfying ``continues(before, after)`` into one row.

    The ``first`` and ``last`` structs hold the order and ``carry`` columns of the run's first and last
    rows, and ``following`` holds those of the next row. ``totals`` maps output columns to an aggregate
    and a per-row value. The aggregate must be able to merge its own partial results, like ``sum`` or ``max``.
    """

    def starts_new_run(before: Column, after: Column) -> Column:
        return ~coalesce(continues(before, after), lit(False))

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    row = col("_row")
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    segments = (
        rows.withColumns({"_block": block, "_row": struct(*order, *carry)})
        .withColumns(
            {
                "_before": lag(row).over(block_window),
                "_after": lead(row).over(block_window),
            }
        )
        .withColumn("_opens", starts_new_run(col("_before"), row))
        .withColumn(
            "_piece", count_if("_opens").over(block_window.rowsBetween(*running_frame))
        )
        .groupBy(*keys, "_block", "_piece")
        .agg(
            F.min(row).alias("first"),
            F.max(row).alias("last"),
            max_by("_after", row).alias("following"),
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in totals.items()
            ),
        )
    )

    # Only a block's first and last segments can merge across blocks, so they share one window partition
    # per group (null _lane). Interior segments are already complete runs and stay partitioned by block.
    segment_id = col("_piece")
    is_interior = (segment_id > 1) & (
        segment_id < F.max(segment_id).over(Window.partitionBy(*keys, "_block"))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_block", "_piece")
    return (
        segments.withColumn("_lane", when(is_interior, col("_block")))
        .withColumns(
            {
                "_opens": (segment_id > 1)
                | starts_new_run(lag("last").over(merge_window), col("first")),
                "following": coalesce("following", lead("first").over(merge_window)),
            }
        )
        .withColumn(
            "_run", count_if("_opens").over(merge_window.rowsBetween(*running_frame))
        )
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by("following", "last").alias("following"),
            *(aggregate(name).alias(name) for name, (aggregate, _) in totals.items()),
        )
        .drop("_lane", "_run")
    )


def _with_asof_match(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    signed_horizon: int,
    output_col: str,
    tasks: int | None = None,
) -> DataFrame:
    time = col(order[0])
    block_size = abs(signed_horizon) * _HORIZONS_PER_BLOCK
    source_block = floor(time / block_size)
    offset_fn = lead if signed_horizon > 0 else lag
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    replicated = rows.withColumn(
        "_block",
        explode(sequence(source_block, floor((time - signed_horizon) / block_size))),
    )
    if tasks is not None:
        replicated = replicated.repartition(tasks, *keys, "_block")
    return (
        replicated.withColumn(
            output_col, offset_fn(struct(order[0], *carry)).over(block_window)
        )
        .filter(col("_block") == source_block)
        .withColumn(
            output_col, _null_outside_horizon(output_col, order[0], abs(signed_horizon))
        )
        .drop("_block")
    )


def _null_outside_horizon(match_col: str, time_col: str, horizon: int) -> Column:
    return when(
        F.abs(col(match_col)[time_col] - col(time_col)) <= horizon, col(match_col)
    )


def _with_block_prefix_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    aggregate: Aggregate,
    value: Column,
) -> tuple[DataFrame, Column]:
    """Return rows with ``_carry`` (the aggregate of preceding blocks) and the in-block prefix aggregate column."""
    preceding_frame = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_block", block)
    group_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    prefix_totals = (
        rows.groupBy(*keys, "_block")
        .agg(aggregate(value).alias("_carry"))
        .withColumn("_carry", aggregate("_carry").over(group_window))
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    return rows.join(prefix_totals, [*keys, "_block"]), aggregate(value).over(
        block_window
    )

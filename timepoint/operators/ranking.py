"""Per-group deduplication, top/bottom N, ranking and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    exists,
    explode,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from timepoint.operators.sequences import with_preceding_sum
from timepoint.workspace import materialize

_BUCKETS_PER_LOG_UNIT = 32

# Round before ranking so that floating-point error from summation order cannot break ties between equal means.
_TIE_DIGITS = 9


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key. Columns given by name sort ascending, nulls last.

    Spark also applies the limit before the shuffle, so each task shuffles one row per key
    regardless of the number of duplicates.
    """
    sort_cols = [asc_nulls_last(col) if isinstance(col, str) else col for col in order]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_and_bottom_n(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return each group's ``n`` largest and smallest rows, with ``side`` set to ``top`` or ``bottom``.

    ``rank`` runs from 1 to ``n``, with ties broken by ascending ``tiebreak_col``. Null values are excluded.
    """
    score = when(F.col("side") == "top", -1).otherwise(1) * F.round(
        value_col, _TIE_DIGITS
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .withColumn("side", explode(array(lit("top"), lit("bottom"))))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*keys, "side").orderBy(score, tiebreak_col)
            ),
        )
        .filter(F.col("rank") <= n)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``rank``, starting at 1 for each group's largest value, without sorting a group in one task."""
    score = -F.round(value_col, _TIE_DIGITS)
    ranked = with_preceding_sum(
        df, keys, _log_bucket(score), [score, tiebreak_col], lit(1), "rank"
    )
    return ranked.withColumn("rank", F.col("rank") + 1)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, with their count as ``values``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. To avoid that, this
    counts each distinct value, uses a histogram of narrow buckets to locate the target ranks, and sorts only
    the buckets containing them. Rows with a null key are excluded.
    """
    value_counts = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .count()
        .withColumn("_band", _log_bucket(F.col("_value")))
    )
    group_window = Window.partitionBy(*keys)
    quantile_ranks = {
        name: lit(float(p)) * (F.col("values") - 1) for name, p in probabilities.items()
    }
    target_ranks = array(
        *(
            round_fn(rank)
            for rank in quantile_ranks.values()
            for round_fn in (floor, ceil)
        )
    )
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "values": F.sum("count").over(group_window),
                "_below": F.sum("count").over(group_window.orderBy("_band"))
                - F.col("count"),
            }
        )
        .filter(
            exists(
                target_ranks,
                lambda rank: (rank - F.col("_below")).between(0, F.col("count") - 1),
            )
        )
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    cumulative_count = F.col("_below") + F.sum("count").over(bucket_window)
    ranked_values = value_counts.join(target_buckets, [*keys, "_band"]).withColumn(
        "_through", cumulative_count
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.min(when(F.col("_through") > round_fn(rank), F.col("_value")))
            for round_fn in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (rank - floor(rank)) * (high - low)
        )

    return ranked_values.groupBy(*keys, "values").agg(
        *(interpolate(rank).alias(name) for name, rank in quantile_ranks.items())
    )


def _log_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Buckets have a relative width of about 3%."""
    return signum(value) * floor(log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)

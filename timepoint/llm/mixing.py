"""Temperature-based source mixing, using only built-in Spark functions.

Each source is weighted by its share of all tokens raised to an exponent: 1 keeps the original distribution
and 0 weights all sources equally. The weights become token quotas, which are filled with full epochs over a
source and then from a permutation of its blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from timepoint.llm.rows import unique_column_names, text_or_empty
from timepoint.operators.sequences import with_preceding_sum
from timepoint.workspace import materialize, release

# Each aggregation precomputes every candidate exponent for this many bisection steps.
_STEPS_PER_PASS = 4
_PASSES = 5
_HASH_RANGE_BITS = 10


@dataclass(frozen=True)
class MixTarget:
    """Entropy target, epoch limit and token budget for a mix.

    ``entropy`` is the entropy of the weights as a fraction of the maximum. ``max_epochs`` limits how often
    any source is repeated, and takes precedence if the two conflict. ``budget`` is the size of the mix in
    tokens and defaults to the corpus size.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: int | None = None


@dataclass(frozen=True)
class MixResult:
    """The chosen exponent, each source's ``tokens``, ``weight`` and ``quota``, and the sampled documents."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
    annotate: bool = True,
) -> MixResult:
    """Sample the mix closest to the original source distribution that still meets the target.

    A document appears once per epoch in which it is sampled, and a source exceeds its quota by less than
    one document. ``annotate`` adds ``epoch``, ``n_tokens`` and a ``position`` from 0 to 1; ordering by
    position keeps the source proportions constant throughout.

    ``tokens`` is a document's token count and defaults to its word count. Documents without tokens are
    dropped. A null source is treated as its own source, and duplicate rows as separate documents. Raises
    ``ValueError`` if the budget exceeds ``max_epochs`` times the corpus size.
    """
    tokens = regexp_count(text_or_empty(), lit(r"\S+")) if tokens is None else tokens
    n_tokens = greatest(tokens.cast("long"), lit(0))
    source_key = xxhash64("source")
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    doc_sizes = materialize(
        docs.select("source", doc_hash.alias("draw"), n_tokens.alias("tokens"))
    )
    non_empty_docs = doc_sizes.filter("tokens > 0")
    totals = materialize(
        non_empty_docs.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    )
    exponent, sources = compute_source_quotas(totals, target)

    # Use the largest source's block count for all sources, to avoid joining documents on source alone.
    n_blocks = math.ceil((totals.agg(F.max("tokens")).first()[0] or 1) / block_tokens)
    blocks = materialize(
        non_empty_docs.groupBy(
            source_key.alias("key"), pmod("draw", lit(n_blocks)).alias("block")
        ).agg(F.sum("tokens").alias("block_tokens"))
    )
    schedule = materialize(
        _schedule_epochs(blocks, sources.withColumn("key", source_key), seed)
    )
    release(doc_sizes, blocks)

    temp_cols = unique_column_names(
        docs, "key", "block", "order", "own", "before", "turn"
    )
    key_col, block_col, order_col, tokens_col, preceding_col, schedule_col = temp_cols
    window = (
        Window.partitionBy(key_col, block_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col(schedule_col)["offset"] + col(preceding_col)
    quota = col(schedule_col)["quota"]
    annotations = {
        "epoch": col(schedule_col)["epoch"],
        "n_tokens": col(tokens_col),
        "position": offset / quota,
    }
    sampled_docs = (
        docs.withColumns(
            {
                key_col: source_key,
                block_col: pmod(doc_hash, lit(n_blocks)),
                order_col: doc_hash,
                tokens_col: n_tokens,
            }
        )
        .withColumn(preceding_col, zeroifnull(F.sum(tokens_col).over(window)))
        .join(schedule.toDF(key_col, block_col, schedule_col), [key_col, block_col])
        .withColumn(schedule_col, explode(schedule_col))
        .filter((col(tokens_col) > 0) & (offset < quota))
        .withColumns(annotations if annotate else {})
        .drop(*temp_cols)
    )
    return MixResult(exponent, sources, sampled_docs)


def compute_source_quotas(
    totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    """Find the exponent from per-source ``tokens`` totals, and add each source's ``weight`` and ``quota``.

    Entropy and repetition both fall as the exponent rises, so bisection finds the largest exponent with
    enough entropy, or else the smallest within ``max_epochs``. Sources are never collected to the driver.
    """
    n_sources, total_tokens, min_tokens = totals.agg(
        count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if not n_sources:
        return 1.0, totals.withColumns(
            {"weight": lit(0.0), "quota": lit(0).cast("long")}
        )
    budget = total_tokens if target.budget is None else target.budget
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens are more than {target.max_epochs} epochs of {total_tokens}"
        )
    share = col("tokens") / total_tokens

    def exceeds_max_epochs(exponent: float, normalizer: float) -> bool:
        return (
            budget * (min_tokens / total_tokens) ** exponent / normalizer
            > target.max_epochs * min_tokens
        )

    low = 0.0
    high = 1.0
    normalizers = {0.0: float(n_sources), 1.0: 1.0}
    for _ in range(_PASSES):
        moments = _compute_moments(totals, share, low, high)
        for _ in range(_STEPS_PER_PASS):
            mid = (low + high) / 2
            normalizers[mid], log_moment = moments[mid]
            entropy = math.log(normalizers[mid]) - mid * log_moment / normalizers[mid]
            search_higher = entropy >= target.entropy * math.log(
                n_sources
            ) or exceeds_max_epochs(mid, normalizers[mid])
            low, high = (mid, high) if search_higher else (low, mid)
    exponent = high if high == 1.0 or exceeds_max_epochs(low, normalizers[low]) else low
    weight = F.pow(share, exponent) / normalizers[exponent]
    return exponent, totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )


def _compute_moments(
    totals: DataFrame, share: Column, low: float, high: float
) -> dict[float, tuple[float, float]]:
    """Compute ``sum(share**e)`` and ``sum(share**e * log(share))`` for evenly spaced exponents ``e``."""
    exponents = [
        low + (high - low) * step / 2**_STEPS_PER_PASS
        for step in range(1, 2**_STEPS_PER_PASS)
    ]
    raw_weight = F.pow(share, "exponent")
    sums = (
        totals.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(F.sum(raw_weight), F.sum(raw_weight * log(share)))
    )
    return {
        exponent: (normalizer, log_moment)
        for exponent, normalizer, log_moment in sums.collect()
    }


def _schedule_epochs(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the epochs in which each block is sampled, with its token offset in the source's output."""
    epochs = sequence(lit(0), expr("int((quota - 1) DIV tokens)"))
    permuted = materialize(
        blocks.join(sources.filter("quota > 0").drop("source", "weight"), "key")
        .withColumn("epoch", explode(epochs))
        .withColumn("rank", xxhash64(lit(seed), "key", "epoch", "block"))
    )
    rank_bucket = shiftright("rank", 64 - _HASH_RANGE_BITS)
    block_tokens = col("block_tokens")
    return (
        with_preceding_sum(
            permuted,
            ["key", "epoch"],
            rank_bucket,
            ["rank", "block"],
            block_tokens,
            "before",
        )
        .withColumn("offset", expr("epoch * tokens + before"))
        .filter("offset < quota")
        .groupBy("key", "block")
        .agg(collect_list(struct("epoch", "offset", "quota")).alias("turns"))
    )

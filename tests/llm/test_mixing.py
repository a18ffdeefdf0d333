"""Test that temperature-based source mixing meets its targets."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm.mixing import MixTarget, mix_sources, compute_source_quotas

SOURCES = ["web"] * 600 + ["books"] * 150 + [None] * 50
ROWS = [
    (n, generate_text(n, 5 + n % 11), None, source) for n, source in enumerate(SOURCES)
]


def compute_quotas(spark, target):
    totals_df = spark.createDataFrame(
        [("large", 9_000), ("small", 1_000)], "source string, tokens bigint"
    )
    exponent, quotas_df = compute_source_quotas(totals_df, target)
    return exponent, [row.quota for row in quotas_df.orderBy("source").collect()]


@pytest.mark.parametrize(
    ("target", "exponent", "expected"),
    [
        (
            MixTarget(entropy=-0.75 * math.log2(0.75) - 0.25 * math.log2(0.25)),
            0.5,
            [7_500, 2_500],
        ),
        (MixTarget(entropy=1, max_epochs=2.5), 0.5, [7_500, 2_500]),
        (MixTarget(entropy=1, budget=1_000), 0, [500, 500]),
        (MixTarget(entropy=0.2), 1, [9_000, 1_000]),
        (MixTarget(entropy=1, max_epochs=1), 1, [9_000, 1_000]),
    ],
)
def test_exponent_meets_entropy_target_or_epoch_limit(
    spark, target, exponent, expected
):
    assert compute_quotas(spark, target) == (
        pytest.approx(exponent, abs=1e-4),
        expected,
    )


def test_rejects_budget_exceeding_epoch_limit(spark):
    with pytest.raises(ValueError, match="epochs"):
        compute_quotas(spark, MixTarget(max_epochs=2, budget=20_001))


def test_fills_quotas_with_full_epochs_then_partial_epoch(spark):
    mix = mix_sources(documents(spark, ROWS), MixTarget(entropy=0.95), block_tokens=300)
    sampled_rows = mix.documents.collect()
    for source in mix.sources.collect():
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source.source),
            key=lambda row: row.position,
        )
        assert (
            0
            <= sum(row.n_tokens for row in source_rows) - source.quota
            < source_rows[-1].n_tokens
        )
        sample_counts = Counter(row.doc_id for row in source_rows)
        full_epochs = source.quota // source.tokens
        assert {sample_counts[row[0]] for row in ROWS if row[3] == source.source} == {
            full_epochs,
            full_epochs + 1,
        }
        offsets = [round(row.position * source.quota) for row in source_rows]
        assert offsets == [0] + [
            offset + row.n_tokens
            for offset, row in zip(offsets, source_rows[:-1], strict=False)
        ]


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_sample(rows, num_partitions, seed):
        mix = mix_sources(
            documents(spark, rows, num_partitions), block_tokens=300, seed=seed
        )
        return sorted(mix.documents.select("doc_id", "epoch", "position").collect())

    assert (
        collect_sample(ROWS, 1, seed=0)
        == collect_sample(ROWS[::-1], 4, seed=0)
        != collect_sample(ROWS, 1, seed=1)
    )


def test_proportional_mix_includes_each_row_with_tokens_once(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    mixed_df = mix_sources(docs, MixTarget(entropy=0), annotate=False).documents
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in edge_case_rows()[3:]
    )
    assert_columns_preserved(rows)
    assert mix_sources(documents(spark, [])).documents.collect() == []

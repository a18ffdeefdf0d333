"""Test near-duplicate groups against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    reference_near_duplicates,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.minhash import MinHashConfig
from timepoint.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def assert_matches_brute_force(spark, rows, **options):
    grouped_rows = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in grouped_rows
    )
    assert actual == reference_near_duplicates(rows)
    assert_columns_preserved(grouped_rows)
    return {row.doc_id: row.component_id for row in grouped_rows}


def test_handles_threshold_boundaries_short_texts_and_edge_case_rows(spark):
    texts = [
        numbered_words(0, 8),
        numbered_words(0, 7),
        numbered_words(100, 203),
        numbered_words(100, 178),
        "Two\tWords",
        " two \r\n words ",
        "two\N{NO-BREAK SPACE}words",
        "É",
        "é",
        *(
            numbered_words(1_000 + offset, 1_100 + offset)
            for offset in range(0, 200, 10)
        ),
    ]
    component_ids = assert_matches_brute_force(
        spark, [*enumerate(texts), (None, texts[0]), *edge_case_rows()]
    )
    assert [component_ids[doc_id] for doc_id in range(len(texts))] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ] + [9] * 20


def test_handles_cluster_outliers_and_boilerplate_with_small_cells(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    cluster = [replace_random_words(base_text, n, 1 + n % 6) for n in range(250)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(100 + n, 10 + n % 60)}" for n in range(200)
    ]
    sparse_clusters = [
        replace_random_words(generate_text(3 + n % 10, 100), n, 2) for n in range(200)
    ]
    assert_matches_brute_force(
        spark,
        list(
            enumerate(
                cluster + boilerplate_texts + sparse_clusters + [cluster[5]] * 300
            )
        ),
        cell_shingles=4_000,
    )


def test_half_key_collision_rate_matches_theory():
    config = MinHashConfig()
    rng = np.random.default_rng(1)
    shingle_sets = rng.integers(0, 2**64, (2_000, 80), np.uint64)
    collisions = np.array(
        [
            (config.half_keys(shingles[:70]) == config.half_keys(shingles[10:])).sum()
            for shingles in shingle_sets
        ]
    )
    assert collisions.mean() == pytest.approx(24 * 0.75**3, rel=0.02)
    assert collisions.var() == pytest.approx(24 * 0.75**3 * (1 - 0.75**3), rel=0.15)
    assert config.miss_probability(0.75) < 1 / 25_000


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (5, text, "bb"),
        (5, text, "aa"),
        (5, text + " more"),
        (6, text),
        (7, ""),
        (8, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [5, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_query_matches_reference_on_sample_data(spark, sample_dir):
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert Counter(row[:3] for row in actual) == reference_near_duplicates(docs)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)

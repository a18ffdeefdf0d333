"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    reference_component_ids,
    with_conflicting_columns,
)
from timepoint.llm.embedding_duplicates import RecallAudit, group_similar_embeddings
from timepoint.llm.neighbour_descent import NNDescentConfig

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def clusters(sizes_and_noise, dimensions=32):
    randn = np.random.default_rng(1).standard_normal
    return np.vstack(
        [
            randn(dimensions) + noise * randn((size, dimensions))
            for size, noise in sizes_and_noise
        ]
    )


def search(spark, vectors, *options):
    """Return the grouping result and the brute-force and actual ``(n_links, component_id)`` arrays."""
    vectors = vectors.astype(np.float32).astype(float)
    groups = group_similar_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), *options
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    expected = np.column_stack(
        [
            adjacency.sum(axis=1) - 1,
            reference_component_ids(
                range(len(adjacency)), np.argwhere(adjacency).tolist()
            ),
        ]
    )
    return (
        groups,
        expected,
        np.array(
            groups.rows.orderBy("vec_id").select("n_links", "component_id").collect()
        ),
    )


def test_finds_all_edges_for_pairs_full_neighbour_lists_and_large_clusters(spark):
    vectors = clusters(
        [(1, 0)] * 900
        + [(2, 0.3)] * 80
        + [(20, 0.1), (45, 0.3), (150, 0.27), (1_100, 0.05)]
    )
    groups, expected, actual = search(spark, vectors)
    assert actual.tolist() == expected.tolist()
    assert groups.recall == 1


def test_finds_all_edges_at_large_cluster_boundary(spark):
    randn = np.random.default_rng(2).standard_normal
    cluster = np.eye(32)[0] + 0.02 * randn((1_500, 32))
    orthogonal = randn((30, 31))
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    boundary_vectors = np.column_stack(
        [np.full(30, 0.897), math.sqrt(1 - 0.897**2) * orthogonal]
    )
    _, expected, actual = search(
        spark,
        np.vstack([cluster, boundary_vectors]),
        NNDescentConfig(trees=3, leaf_size=80),
    )
    assert actual[-30:, 0].sum() == expected[-30:, 0].sum()
    assert actual.tolist() == expected.tolist()


def test_merges_large_clusters_connected_by_single_edge(spark):
    angles = np.radians([0] * 1_999 + [45] * 1_999 + [10, 35])
    vectors = 0.002 * np.random.default_rng(3).standard_normal((4_000, 32))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    _, expected, actual = search(spark, vectors)
    assert len(set(actual[:, 1])) == 1
    assert actual.tolist() == expected.tolist()


def test_nn_descent_improves_audited_recall_over_trees_alone(spark):
    vectors = clusters([(25, 0.28)] * 30)
    single_attempt_audit = RecallAudit(max_attempts=1)
    with pytest.warns(UserWarning, match="recall"):
        baseline, expected, actual = search(
            spark,
            vectors,
            NNDescentConfig(trees=2, leaf_size=8, max_rounds=0),
            single_attempt_audit,
        )
    assert baseline.recall <= actual[:, 0].sum() / expected[:, 0].sum() < 0.7
    refined, expected, actual = search(
        spark, vectors, NNDescentConfig(trees=2, leaf_size=8), single_attempt_audit
    )
    assert (actual[:, 0] <= expected[:, 0]).all() and refined.recall > 0.97


def test_retries_with_more_trees_on_low_recall(spark):
    groups, _, _ = search(
        spark,
        clusters([(2, 0.2)] * 300),
        NNDescentConfig(trees=2, leaf_size=16, max_rounds=0),
    )
    assert groups.recall >= 0.95


def test_audit_expands_sample_until_it_finds_rare_edges(spark):
    vectors = clusters([(1, 0)] * 400 + [(2, 0.2)])
    zero_recall_config = NNDescentConfig(trees=1, leaf_size=1, max_rounds=0)
    with pytest.warns(UserWarning, match="recall"):
        groups, _, _ = search(
            spark, vectors, zero_recall_config, RecallAudit(queries=20, max_attempts=1)
        )
    assert groups.recall == 0


def test_recall_is_none_without_edges(spark):
    groups, _, _ = search(spark, np.eye(8), NNDescentConfig(max_rounds=0))
    assert groups.recall is None


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [math.inf, 1.0, 0.0],
    ]
    expected = [(n, vector, 0, n) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [3.0, 1.0, 0.0], 1, 20),
        (21, [3.0, 0.0, 1.0], 1, 20),
        (22, [-3.0, -1.0, 0.0], 0, 22),
        (23, [3.0, 1.0], 0, 23),
        (24, [0.0, 1e-30, 0.0], 2, 24),
        (24, [0.0, 1e-30, 0.0], 2, 24),
        (None, [0.0, 1e30, 0.0], 2, 24),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame([row[:2] for row in expected], EMBEDDINGS_SCHEMA)
    )
    rows = group_similar_embeddings(embeddings_df).rows.collect()
    actual = sorted(
        ((row.vec_id, row.n_links, row.component_id) for row in rows), key=repr
    )
    assert actual == sorted(((row[0], *row[2:]) for row in expected), key=repr)
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).rows.collect()
        == []
    )

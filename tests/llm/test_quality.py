"""Tests for the quality classifier on held-out documents. Low-quality samples are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from timepoint.llm.rows import sample_labelled_examples


def page(number):
    words = generate_text(number, 40 + number % 50).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words for _ in range(6)),
    ]
    return (
        (number, low_quality_texts[number % 3])
        if number % 4 == 0
        else (number, " ".join(words))
    )


def test_solver_finds_maximum_margin():
    rows = [(np.array([0]), np.array([value])) for value in (-3.0, -1.0, 1.0, 2.0)]
    weights = dual_coordinate_descent(rows, np.array([-1, -1, 1, 1]), width=1, cost=10)
    assert weights == pytest.approx([1, 0], abs=0.05)


@pytest.mark.parametrize("shard_features", [10_000, 10**7])
def test_detects_low_quality_text_with_single_or_multiple_shards(spark, shard_features):
    labels = [(n, int(n % 4 > 0), None) for n in range(300)] + [
        (1, 1, 0),
        (2, None, 0),
        (None, 0, 0),
        (9_000, 0, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(page, range(400)), *edge_case_rows()])
    )
    model = fit_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        shard_features=shard_features,
    )
    scored = score_quality(docs, model).collect()
    assert [row.predicted for row in scored[300:400]] == [
        int(n % 4 > 0) for n in range(300, 400)
    ]
    assert len(scored) == 400 + len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert scored[400].score == scored[401].score == scored[402].score
    assert_columns_preserved(scored, replaced=["score"])
    filtered_df = drop_low_quality(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(row.predicted for row in scored),
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(1, 1, 0)], 1), ([(1, 0, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, map(page, range(4)))
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert {row.predicted for row in score_quality(docs, model).collect()} == {
        predicted
    }
    assert score_quality(documents(spark, []), model).collect() == []


def test_sample_respects_max_examples_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 20, generate_text(n, 9)) for n in range(100)])
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20)], LABELS_SCHEMA)
    assert (
        sample_labelled_examples(docs, labels, "quality", max_examples=7).count() == 7
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.97

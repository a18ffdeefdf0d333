"""Test language identification on held-out documents."""

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.language import fit_language_model, gram_counts, identify_languages


def test_identifies_minority_languages_despite_class_imbalance(spark):
    langs = ["aa"] * 200 + ["bb", "cc"] * 3
    train_rows = [
        (n, generate_text(n, 50, lang), lang) for n, lang in enumerate(langs)
    ] + [(500, None, "aa"), *edge_case_rows()]
    model = fit_language_model(with_conflicting_columns(documents(spark, train_rows)))
    test_rows = [
        (n, generate_text(1_000 + n, 6, lang).upper(), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    non_alphabetic_rows = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 = 15 😀", "und"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(
            documents(spark, test_rows + non_alphabetic_rows + edge_case_rows())
        ),
        model,
    )
    predictions = predictions.collect()
    assert all(row.lang_pred == row.lang for row in predictions if row.lang)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    assert_columns_preserved(predictions, replaced=["score"])
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("words", [3, 30_000])
def test_counts_each_ngram_once(words):
    text = generate_text(1, words)
    assert gram_counts(text)[1].sum() == sum(
        len(text) + 3 - order for order in (1, 2, 3, 4)
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    assert identify_languages(docs, fit_language_model(docs)).first()[-2:] == (
        "aa",
        0.5,
    )


def test_empty_model_predicts_und_and_too_many_languages_raises(spark):
    docs = documents(spark, [(n, "word", f"l{n}") for n in range(3)])
    assert (
        identify_languages(docs, fit_language_model(documents(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(docs, max_languages=2)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98

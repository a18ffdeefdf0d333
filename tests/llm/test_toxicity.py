"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from itertools import product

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
from timepoint.llm.deobfuscation import (
    Deobfuscator,
    count_character_ngrams,
    build_lattice,
)
from timepoint.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity

DEOBFUSCATION_CASES = {
    "1d10t": "idiot",
    "you I D I O T!": "you idiot!",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "$ 7 u p 1 d": "stupid",
    "l0s3rrrr,": "loser,",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "g00d": "good",
    "Good,  hello!": "good, hello!",
    "1337 + 10": "1337 + 10",
    "good-hello": "good-hello",
}

SPLIT_WORD_CASES = {
    "id iot": "idiot",
    "you st u pid lo ser!": "you stupid loser!",
    "i dd ii o t": "idiot",
    "stuu uupid": "stupid",
    '"1d 10t", hello': '"idiot", hello',
    "you @$$!": "you ass!",
}
UNCHANGED_TEXTS = [
    "hello you good idiot",
    "xqzv idiot",
    "good 5 loser",
    "455 $455 $$$ !!!",
]


@pytest.fixture(scope="module")
def model(spark):
    toxic_phrase = "you stupid idiot loser"
    rows = [
        (
            n,
            f"{generate_text(n, 60)} hello you good {toxic_phrase * (n % 5 == 0)} {generate_text(-n, 20)}",
        )
        for n in range(200)
    ]
    labels = spark.createDataFrame(
        [(n, None, int(n % 5 == 0)) for n in range(200)] + [(None, 1, 1)], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, rows + edge_case_rows())), labels
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, enumerate(DEOBFUSCATION_CASES)), model.gram_counts
    )
    assert dict(restored_df.select("text", "restored").collect()) == DEOBFUSCATION_CASES


def test_restores_split_and_symbol_only_words(spark):
    texts = [
        f"{generate_text(n, 60)} hello you good stupid idiot loser ass"
        for n in range(200)
    ]
    decoder = Deobfuscator(
        count_character_ngrams(
            documents(spark, enumerate([*texts, *SPLIT_WORD_CASES, *UNCHANGED_TEXTS]))
        )
    )
    assert {
        text: decoder.restore(text) for text in SPLIT_WORD_CASES
    } == SPLIT_WORD_CASES
    assert [decoder.restore(text) for text in UNCHANGED_TEXTS] == UNCHANGED_TEXTS


@pytest.mark.parametrize("observed", ["1d10t", "h3ll0!!", "g.o.0.dd", "5tuu9-1d"])
def test_viterbi_matches_exhaustive_search(model, observed):
    decoder = Deobfuscator(model.gram_counts)

    def score_path(path):
        state, total = " ", 0.0
        for candidate, channel_score in (*path, (" ", 0.0)):
            state, model_score = decoder.advance(state, candidate)
            total += channel_score + model_score
        return total

    best_path = max(product(*build_lattice(observed)), key=score_path)
    assert decoder.restore(observed) == "".join(candidate for candidate, _ in best_path)


def test_decoding_is_cached_for_shared_obfuscated_substrings(model, monkeypatch):
    decoder = Deobfuscator(model.gram_counts)
    calls = []
    original_best_path = decoder._best_path
    monkeypatch.setattr(
        decoder,
        "_best_path",
        lambda *args: calls.append(args) or original_best_path(*args),
    )
    for prefix, suffix in product(["super", "hyper", "wider"], ["ity", "itys"]):
        assert decoder.restore(f"{prefix}stup1d{suffix}") == f"{prefix}stupid{suffix}"
    assert len(calls) == 1


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic_rows = [
        (1, f"{generate_text(701, 50)} 5tup1d i d i o t"),
        (2, f"{generate_text(702, 5_000)} stupid 1d10t looooser"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*toxic_rows, (3, generate_text(703, 80)), *edge_case_rows()])
    )
    scored = score_toxicity(docs, model).collect()
    assert [row.predicted for row in scored] == [1, 1, 0] + [0] * len(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    assert_columns_preserved(scored, replaced=["score"])


def test_score_equals_prior_without_training_data(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(
        documents(spark, [(1, "1d10t")]), untrained_model
    ).first().score == pytest.approx(0.1)
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_f1_score_on_sample_data(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.7

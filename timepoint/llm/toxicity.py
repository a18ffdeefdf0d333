"""Toxicity scoring for deobfuscated text.

A few words can make a text of any length toxic, so the model uses a lexicon of words and stems that occur
mostly in toxic examples. Logistic regression converts a text's summed term weights into a probability,
accounting for incidental matches in long, non-toxic texts.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, log, log1p, zeroifnull

from timepoint.llm.batches import sigmoid, text_udf
from timepoint.llm.deobfuscation import Deobfuscator, count_character_ngrams
from timepoint.llm.rows import sample_labelled_examples, text_or_empty
from timepoint.workspace import materialize, scratch_scope

_WORD = re.compile(r"[^\W\d_]{1,64}")
_STEM_LENGTHS = range(3, 9)
# Cap on the number of times a word is counted per text.
_MAX_REPEATS = 3
# Log-likelihood ratio above which a term's association with the label is considered significant.
_MIN_SIGNIFICANCE = 12.0
_RIDGE_PENALTY = 0.1
_NUM_FEATURES = 4


@dataclass(frozen=True)
class Lexicon:
    """Term weights for words and stems. Stems are marked with a trailing hyphen."""

    weights: dict[str, float]

    def measures(self, text: str) -> list[float]:
        """Return features of a deobfuscated text: intercept and log-scaled total weight, density and length."""
        total_weight = sum(
            max(self.weights.get(term, 0.0) for term in _extract_terms(word))
            * min(count, _MAX_REPEATS)
            for word, count in Counter(self._words_starting_with_cues(text)).items()
        )
        num_words = text.count(" ")
        return [
            1.0,
            *np.log1p(
                [total_weight, 100 * total_weight / (num_words + 20), num_words / 1000]
            ),
        ]

    def _words_starting_with_cues(self, text: str) -> list[str]:
        starts = (
            {last + 1 - length for last, length in self._matcher.iter(text)}
            if self.weights
            else ()
        )
        return [
            _WORD.match(text, pos)[0]
            for pos in sorted(starts)
            if not text[pos - 1 : pos].isalpha()
        ]

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.weights:
            matcher.add_word(term.removesuffix("-"))
        matcher.make_automaton()
        return matcher


@dataclass(frozen=True)
class ToxicityModel:
    """Character n-gram counts for deobfuscation, the lexicon, and one regression coefficient per feature."""

    gram_counts: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Count character n-grams over all documents, then fit the lexicon and classifier on labelled ones.

    ``labels`` marks documents as 1 (toxic) or 0. Up to ``max_examples`` of them are used, and the lexicon
    keeps the ``max_terms`` most significant terms. With no training examples, every text scores 0.1.
    """
    ngram_counts = count_character_ngrams(docs)
    with scratch_scope():
        examples = sample_labelled_examples(docs, labels, label_col, max_examples)
        examples = materialize(
            deobfuscate_texts(examples, ngram_counts).select("restored", "label")
        )
        lexicon = _learn_lexicon(examples, max_terms)

        def extract_features(texts: list[str]) -> pa.Array:
            return pa.array([lexicon.measures(text) for text in texts])

        train_rows = examples.select(
            text_udf(extract_features, "array<double>")("restored"), "label"
        ).collect()
    return ToxicityModel(
        ngram_counts, lexicon, _fit_logistic_regression(sorted(train_rows))
    )


def deobfuscate_texts(docs: DataFrame, ngram_counts: np.ndarray) -> DataFrame:
    """Add ``restored``: the lowercased text with leetspeak, spacing and repeated letters normalized."""
    deobfuscator = _broadcast_deobfuscator(docs, ngram_counts)

    def deobfuscate(texts: list[str]) -> pa.Array:
        return pa.array([deobfuscator.value.restore(text) for text in texts])

    return docs.withColumn("restored", text_udf(deobfuscate, "string")(text_or_empty()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the deobfuscated text is toxic, and a ``predicted`` label.

    ``predicted`` is 1 when ``score >= threshold``. Empty texts score like short ones with no lexicon matches.
    """
    deobfuscator = _broadcast_deobfuscator(docs, model.gram_counts)
    lexicon = model.lexicon
    coefficients = model.coefficients

    def toxicity_score(texts: list[str]) -> pa.Array:
        features = np.array(
            [lexicon.measures(deobfuscator.value.restore(text)) for text in texts]
        )
        return pa.array(sigmoid((features * coefficients).sum(axis=1)))

    score = text_udf(toxicity_score, "double")(text_or_empty())
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _broadcast_deobfuscator(docs: DataFrame, ngram_counts: np.ndarray) -> Broadcast:
    """Broadcast the deobfuscator so that workers reuse it, and its cache of decoded words, across tasks."""
    return docs.sparkSession.sparkContext.broadcast(Deobfuscator(ngram_counts))


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Select terms associated with the label using a G-test, weighted by their odds of being in toxic text."""

    def count_words(texts: list[str]) -> pa.Array:
        counts = [list(Counter(_WORD.findall(text)).items()) for text in texts]
        return pa.array(counts, pa.map_(pa.string(), pa.int32()))

    def get_terms(words: list[str]) -> pa.Array:
        return pa.array([_extract_terms(word) for word in words])

    count = least("times", lit(_MAX_REPEATS))
    word_counts = text_udf(count_words, "map<string, int>")("restored")
    word_stats = materialize(
        examples.select("label", explode(word_counts).alias("word", "times"))
        .groupBy("word")
        .agg(
            F.sum(count * col("label")).alias("toxic"),
            F.sum(count * (1 - col("label"))).alias("clean"),
        )
    )
    total_toxic, total_clean = word_stats.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return Lexicon({})

    toxic, clean = col("toxic"), col("clean")
    toxic_rate = toxic / (toxic + clean)
    base_rate = total_toxic / (total_toxic + total_clean)
    significance = toxic * log(toxic_rate / base_rate) + zeroifnull(
        clean * log((1 - toxic_rate) / (1 - base_rate))
    )
    terms = (
        word_stats.select(
            explode(text_udf(get_terms, "array<string>")("word")).alias("cue"),
            toxic,
            clean,
        )
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic > _MAX_REPEATS)
            & (toxic_rate > max(0.5, base_rate))
            & (significance > _MIN_SIGNIFICANCE)
        )
        .orderBy(significance.desc(), "cue")
        .limit(max_terms)
    )
    return Lexicon(
        dict(terms.select("cue", log1p(toxic / (clean + 2)) / _MAX_REPEATS).collect())
    )


def _fit_logistic_regression(train_rows: list[tuple[list[float], int]]) -> np.ndarray:
    """Fit logistic regression by Newton's method, L2-regularized towards a prior that scores every text 0.1."""
    features = np.array([row for row, _ in train_rows]).reshape(-1, _NUM_FEATURES)
    labels = np.array([label for _, label in train_rows])
    prior = np.log(0.1 / 0.9) * np.eye(_NUM_FEATURES)[0]
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - _RIDGE_PENALTY * (
            coefficients - prior
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        # Damp the update because a full Newton step overshoots when the classes are separable.
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients

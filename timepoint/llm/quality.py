"""A quality classifier: a support vector machine over n-grams scaled by naive Bayes ratios (NB-SVM).

The features follow Wang and Manning, "Baselines and Bigrams" (2012), and the solver Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, size, xxhash64

from timepoint.llm.batches import (
    flatten_lists,
    ngram_hashes,
    to_list_array,
    run_starts,
    sigmoid,
    text_udf,
    word_hashes,
)
from timepoint.llm.rows import sample_labelled_examples, text_or_empty
from timepoint.workspace import materialize, scratch_scope

_BUCKET_BITS = 20
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_EPOCHS = 40
_TOLERANCE = 0.01
# A document on the margin gets a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0


def _char_shape(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("x")
    return ord(
        "X" if character.isupper() else "9" if character.isdigit() else character
    )


_CHAR_SHAPE_TABLE = bytes(map(_char_shape, range(256)))


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: a log-count ratio and weight per n-gram hash bucket (8 MB in total), and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, text: str) -> float:
        """Return a text's signed distance from the decision boundary; positive means high quality."""
        buckets = ngram_buckets(text)
        return (
            float(self.weights[buckets] @ _scale_features(buckets, self.ratios))
            + self.bias
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 30_000,
    cost: float = 1.0,
    shard_features: int = 4_000_000,
) -> QualityModel:
    """Train on up to ``max_examples`` documents that ``labels`` marks 1 (high quality) or 0.

    Log-count ratios are computed over all examples, which are then hash-partitioned into shards of about
    ``shard_features`` indicator features. Each task fits its shard with the hinge loss weighted by ``cost``,
    and the weights are averaged. With only one class in the training data, the model always predicts that
    class. With no examples, every text scores 0.5.
    """
    buckets_udf = text_udf(_gram_slot_lists, "array<int>")
    with scratch_scope():
        examples = materialize(
            sample_labelled_examples(docs, labels, label_column, max_examples).select(
                xxhash64("text", "label").alias("draw"),
                "label",
                buckets_udf("text").alias("slots"),
            )
        )
        feature_counts = dict(
            examples.groupBy("label").agg(F.sum(size("slots"))).collect()
        )
        if len(feature_counts) < 2:
            zeros = np.zeros(_NUM_BUCKETS, np.float32)
            return QualityModel(
                zeros, zeros, sum(2.0 * label - 1 for label in feature_counts)
            )
        ratios = _log_count_ratios(examples)
        num_shards = math.ceil((sum(feature_counts.values()) + 1) / shard_features)
        weights = _fit_averaged_svm(examples, ratios, num_shards, cost)
    return QualityModel(ratios, weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, from 0 to 1 with the decision boundary at 0.5, and ``predicted``.

    ``predicted`` is 1 when ``score >= threshold``. A text without words is scored by the bias alone.
    """
    score = _score(model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at or above the threshold, leaving the schema unchanged."""
    return docs.filter(_score(model) >= threshold)


def ngram_buckets(text: str) -> np.ndarray:
    """Return the distinct hash buckets of a text's word unigrams and bigrams and word-shape 1- to 3-grams.

    A shape encodes a word's length, case, digits and symbols, and whether it repeats the previous word.
    This captures all-caps text, menus and repeated words regardless of vocabulary.
    """
    data = text.encode()
    words = word_hashes(data.lower().split())
    shapes = ~word_hashes(data.translate(_CHAR_SHAPE_TABLE).split())
    shapes[1:] += words[1:] == words[:-1]
    ngrams = np.concatenate([*ngram_hashes(words, 2), *ngram_hashes(shapes, 3)])
    buckets = np.sort((ngrams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32))
    return buckets[run_starts(buckets)]


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    width: int,
    cost: float,
) -> np.ndarray:
    """Minimise half the squared norm plus ``cost`` times the hinge losses. The last weight is the bias.

    Each row is a sparse vector of distinct feature indices and their values; each label is 1 or -1.
    """
    weights = np.zeros(width + 1)
    duals = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    permute = np.random.default_rng(0).permutation
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in permute(len(rows)):
            indices, values = rows[row]
            gradient = labels[row] * (weights[indices] @ values + weights[-1]) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * labels[row] * values
                weights[-1] += step * labels[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _score(model: QualityModel) -> Column:
    def quality_score(texts: list[str]) -> pa.Array:
        return pa.array(
            sigmoid(_SCORE_SLOPE * np.array([model.margin(text) for text in texts]))
        )

    return text_udf(quality_score, "double")(text_or_empty())


def _gram_slot_lists(texts: list[str]) -> pa.Array:
    return to_list_array([ngram_buckets(text) for text in texts])


def _scale_features(buckets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale indicator features by their ratios and L2-normalise, so long and short texts are comparable."""
    values = ratios[buckets]
    return values / (math.sqrt(values @ values) or 1.0)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each bucket's log ratio of relative frequency in positive to negative examples; 0 if unseen."""
    bucket_counts = (
        examples.select("label", explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(
            F.sum("label").cast("int").alias("good"),
            F.sum(1 - col("label")).cast("int").alias("bad"),
        )
        .toArrow()
    )
    pos_counts = bucket_counts["good"].to_numpy()
    neg_counts = bucket_counts["bad"].to_numpy()
    totals = max(pos_counts.sum(), 1), max(neg_counts.sum(), 1)
    # Add-one smoothing for the smaller class, scaled proportionally for the larger class.
    smoothing = 1 / min(totals)
    ratios = np.zeros(_NUM_BUCKETS, np.float32)
    ratios[bucket_counts["slot"].to_numpy()] = np.log(
        (pos_counts / totals[0] + smoothing) / (neg_counts / totals[1] + smoothing)
    )
    return ratios


def _fit_averaged_svm(
    examples: DataFrame, ratios: np.ndarray, num_shards: int, cost: float
) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        buckets, offsets = flatten_lists(shard["slots"])
        rows = [
            (row, _scale_features(row, ratios))
            for row in np.split(buckets, offsets[1:-1])
        ]
        weights = dual_coordinate_descent(
            rows, 2.0 * shard["label"].to_numpy() - 1, _NUM_BUCKETS, cost
        )
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    weight_sums = (
        examples.withColumn("shard", pmod("draw", lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot bigint, weight double")
        .groupBy("slot")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    avg_weights = np.zeros(_NUM_BUCKETS + 1)
    avg_weights[weight_sums["slot"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return avg_weights

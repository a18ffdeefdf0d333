"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from timepoint.llm.batches import ngram_hashes, text_udf
from timepoint.llm.rows import text_or_empty

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SEGMENT_LENGTH = 1 << 16
_ASCII_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram bucket log probabilities (0.5 MB per language)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.01, max_languages: int = 256
) -> LanguageModel:
    """Fit the model on n-gram counts from documents with a non-null ``lang``. Rows are not deduplicated.

    Counts are pre-aggregated per partition, so a dominant language does not cause skew. ``smoothing`` is the
    fraction of probability mass spread uniformly over all buckets, which treats small and large languages
    alike. To bound the model size, more than ``max_languages`` distinct languages raises ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    lang_ids = {lang: lang_id for lang_id, lang in enumerate(doc_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"], strict=True
            ):
                buckets, counts = gram_counts(text.as_py())
                totals[lang_ids[lang]][buckets] += counts
        for lang_id, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {"cell": lang_id * _NUM_BUCKETS + buckets, "grams": total[buckets]}
            )

    sparse_counts = (
        labelled.mapInArrow(count_ngrams, "cell bigint, grams bigint")
        .groupBy(col("cell").cast("int").alias("cell"))
        .agg(F.sum("grams").cast("float").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), _NUM_BUCKETS), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["grams"].to_numpy()
    counts *= (1 - smoothing) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(
        list(doc_counts), np.log(priors), np.log(counts + smoothing / _NUM_BUCKETS)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language, and ``score``, its posterior probability.

    Ties go to the first language in sort order. The prediction is ``und`` with score 0 if the text is null
    or contains no letters, or if the model has no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)

    def predict_language(texts: list[str]) -> pa.Array:
        log_joint = (
            _sparse_product([gram_counts(text) for text in texts], log_probs_bc.value)
            + log_priors
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.where(
            has_letters, languages[log_joint.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [labels, posterior * has_letters], ["lang_pred", "score"]
        )

    prediction = text_udf(predict_language, "lang_pred string, score double")(
        text_or_empty()
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's character n-grams and their counts. Never empty.

    Text is lowercased, and each run of non-alphabetic ASCII characters is collapsed to a single space.
    """
    words = text.lower().encode().translate(_ASCII_NON_ALPHA_TO_SPACE).split()
    codepoints = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), np.uint32
    )
    if len(codepoints) <= _SEGMENT_LENGTH:
        return np.unique(_segment_ngram_buckets(codepoints), return_counts=True)
    segments = (
        codepoints[start : start + _SEGMENT_LENGTH + _NGRAM_ORDER - 1]
        for start in range(0, len(codepoints), _SEGMENT_LENGTH)
    )
    counts = sum(
        np.bincount(_segment_ngram_buckets(segment), minlength=_NUM_BUCKETS)
        for segment in segments
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _segment_ngram_buckets(codepoints: np.ndarray) -> np.ndarray:
    """Return the hash buckets of n-grams that start in this segment; they may end in the next one."""
    ngrams = np.concatenate(
        [
            hashes[:_SEGMENT_LENGTH]
            for hashes in ngram_hashes(codepoints.astype(np.uint64), _NGRAM_ORDER)
        ]
    )
    return (ngrams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _sparse_product(
    rows: list[tuple[np.ndarray, np.ndarray]], matrix: np.ndarray
) -> np.ndarray:
    """Compute ``rows @ matrix.T`` for sparse count rows and a dense matrix. Each row must be non-empty."""
    indices, counts = (
        np.concatenate(arrays, dtype=np.intp) for arrays in zip(*rows, strict=True)
    )
    offsets = np.cumsum([0, *(len(row_indices) for row_indices, _ in rows[:-1])])
    return np.column_stack(
        [np.add.reduceat(weights[indices] * counts, offsets) for weights in matrix]
    )

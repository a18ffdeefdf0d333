"""Named queries that run the corpus operators on a dataset directory.

The directory holds ``documents``, ``labels`` and ``embeddings`` as Parquet. Queries that train a model hold
out a fold of the ids, and flag it so that accuracy can be measured on documents the model has not seen.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from timepoint.llm import bpe, language, mixing, quality, secret_scan, toxicity
from timepoint.llm.embedding_duplicates import group_similar_embeddings
from timepoint.llm.near_duplicates import group_near_duplicates
from timepoint.llm.repeated_spans import remove_repeated_spans
from timepoint.llm.rows import text_or_empty
from timepoint.operators.partitioning import spread
from timepoint.sources.dataset import Dataset

TOKENIZER_FILE = "byte_bpe_50k.json"

# Holdout folds as (fold index, number of folds). An id's fold is its checksum modulo the number of folds.
TOXICITY_FOLD = (2, 4)
QUALITY_FOLD = (1, 3)
LANGUAGE_FOLD = (0, 5)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(Dataset(spark, data_dir).path(table))


def held_out(fold: tuple[int, int]) -> Column:
    """Return whether a row's id belongs to the given fold. Null ids belong to no fold."""
    fold_index, num_folds = fold
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold_index)
        .alias("held_out")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential candidates, counted by kind and listed as ``kind:start:end``.

    ``base_sha256`` is the hash of the candidate list. ``spans`` also lists each verdict as a separate span.
    """
    kinds = [pattern.kind for pattern in secret_scan.PATTERNS]
    verdicts = [secret_scan.LIVE, secret_scan.EXAMPLE, secret_scan.PLACEHOLDER]

    def count_secrets(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda secret: secret[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def build_spans(field: str) -> Column:
        def to_sortable_span(secret: Column) -> Column:
            rank = array_position(lit(kinds + verdicts), secret[field])
            label = concat_ws(":", secret[field], secret["start"], secret["end"])
            return struct(
                secret["start"].alias("start"), rank.alias("rank"), label.alias("label")
            )

        return transform("secrets", to_sortable_span)

    all_spans = sort_array(concat(build_spans("kind"), build_spans("verdict")))
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in kinds),
        sha2(array_join(build_spans("kind")["label"], ","), 256).alias("base_sha256"),
        array_join(array_distinct(all_spans["label"]), ",").alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in verdicts),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in repeated 400-byte substrings, and a hash of the remaining bytes."""
    num_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on three quarters of the labels."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(TOXICITY_FOLD)
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    return scored.select("doc_id", held_out(TOXICITY_FOLD), "score", "predicted")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_id_lists
            ]
        )

    vocabulary = bpe.load_vocabulary(TOKENIZER_FILE, tokenizer_dir)
    encoded = bpe.encode_documents(_read_documents(spark, data_dir), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(QUALITY_FOLD))
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, train_labels))
    return scored.select("doc_id", held_out(QUALITY_FOLD), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four fifths of the ``lang`` labels."""
    docs = _read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~held_out(LANGUAGE_FOLD)))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", held_out(LANGUAGE_FOLD), "lang_pred", "score")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity 0.9, group, ``kept`` flag and the audited recall."""
    groups = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    recall = lit(groups.recall).cast("double").alias("audited_recall")
    return groups.rows.select(
        "vec_id", "n_links", "component_id", _is_representative("vec_id"), recall
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group at Jaccard similarity 0.75, and whether it is the group's representative."""
    grouped = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", _is_representative("doc_id")
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a corpus-sized mix that balances the sources, subject to a four-epoch cap on the smallest."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).documents


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _is_representative(id_column: str) -> Column:
    return col(id_column).eqNullSafe(col("component_id")).alias("kept")

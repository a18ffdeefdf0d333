"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the last
preserve the input schema. Nulls, empty texts and duplicate rows are handled as documented by the
operators in ``timepoint.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from timepoint.llm import bpe, mixing, near_duplicates, quality, secret_scan
from timepoint.llm.queries import QUALITY_FOLD, TOKENIZER_FILE, held_out, read_table
from timepoint.workspace import materialize_and_release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the dataset's labels; no-op without labels."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out(QUALITY_FOLD))
    return quality.drop_low_quality(docs, quality.fit_quality_model(docs, train_labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear in few sources and recompute ``n_chars``. No rows are dropped."""
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return secret_scan.redact_secrets(docs).withColumns(updated_columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting a row each time a document is sampled."""
    return mixing.mix_sources(docs, annotate=False).documents


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode_documents(docs, bpe.load_vocabulary(TOKENIZER_FILE)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_live_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs

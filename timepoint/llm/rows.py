"""Helpers for keying document rows and joining results back to them."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    substr,
    transform,
    xxhash64,
)

ROW_KEY = ["id_hash", "text_hash"]


def row_key() -> list[Column]:
    """Return a 128-bit join key hashed from a row's ID and text, deterministic across task retries.

    IDs alone are not enough because they may be null or duplicated. Identical texts with different IDs
    get different keys, so even a large group of duplicates does not skew a join.
    """
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def apply_to_text_bytes(function: Callable[[Column], Column]) -> Column:
    """Apply a column function to the text's UTF-8 bytes, bound to a lambda variable to evaluate them once.

    Unlike character offsets, byte offsets allow taking many slices of a long text in linear time.
    """
    return transform(array(text_or_empty().cast("binary")), function)[0]


def between(data: Column, start: Column, end: Column) -> Column:
    """Return the bytes in the zero-based range ``[start, end)``."""
    return substr(data, (start + 1).cast("int"), (end - start).cast("int"))


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of ``df``."""
    existing = {name.lower() for name in df.columns}
    return [
        next(name for n in count() if (name := f"_{base}{n}") not in existing)
        for base in base_names
    ]


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which must have at most one row per ``ROW_KEY``, to the documents."""
    join_keys = unique_column_names(docs, *ROW_KEY)
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, row_key(), strict=True))).drop(
        *result_columns
    )
    results = results.withColumnsRenamed(dict(zip(ROW_KEY, join_keys, strict=True)))
    return keyed_docs.join(results, join_keys, how).drop(*join_keys)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return distinct ``text`` and ``label`` pairs for a uniform sample of up to ``max_examples`` labelled IDs.

    Labels other than 0 and 1, and labels with no matching document, are ignored. An ID with both labels
    yields one example per label. An ID with multiple texts uses the lexicographically smallest.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .select("doc_id", col(label_col).cast("int").alias("label"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )

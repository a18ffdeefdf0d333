"""Document fingerprints from Lempel-Ziv phrases.

Texts that would compress well together are parsed into many of the same dictionary phrases, so the overlap
of their phrase sets is a proxy for compression distance (Raff and Nicholas, "An Alternative to NCD for Large
Sequences, Lempel-Ziv Jaccard Distance", 2017). A fingerprint is a bottom-k sketch of the phrase set.
"""

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)
from xxhash import xxh32_intdigest

from timepoint.llm.batches import run_starts, slice_by_size

SIGNATURE_SIZE = 128

_SLICE_BYTES = 1 << 22


def fingerprint_documents(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add a ``fingerprint`` of ``text``, or one per entry in ``columns`` (output name to text column).

    A fingerprint is the ``size`` smallest phrase hashes, or all if there are fewer, as eight hex digits each.
    Null or empty text gets an empty fingerprint. Identical texts have identical fingerprints, and duplicates
    within the same chunk of a batch are parsed only once.
    """
    columns = columns or {"fingerprint": "text"}

    @arrow_udf("array<string>")
    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            row_bytes = (
                pc.binary_length(batch.flatten())
                .to_numpy()
                .reshape(-1, len(columns))
                .sum(axis=1)
            )
            for chunk in slice_by_size(row_bytes, _SLICE_BYTES):
                get_fingerprint = cache(
                    lambda text: compute_signature(extract_phrases(text.encode()), size)
                )
                yield pa.array(
                    [
                        list(map(get_fingerprint, texts))
                        for texts in batch[chunk].to_pylist()
                    ]
                )

    fingerprints = fingerprint_texts(
        array(*(coalesce(text_col, lit("")) for text_col in columns.values()))
    )
    return docs.withColumns(
        {name: fingerprints[index] for index, name in enumerate(columns)}
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from fingerprints of the given size.

    The smallest hashes of the union are a uniform sample of it, and the estimate is the fraction of them
    present in both sets. Returns 1 for two empty texts, and null if either fingerprint is null.
    """
    hashes = [
        regexp_extract_all(fingerprint, lit(".{8}"), 0) for fingerprint in (left, right)
    ]

    def compute_similarity(pair: Column) -> Column:
        sample = F.slice(sort_array(array_union(pair[0], pair[1])), 1, size)
        shared = array_intersect(pair[0], pair[1])
        sample_size = least(
            F.size(pair[0]) + F.size(pair[1]) - F.size(shared), lit(size)
        )
        return when(sample_size == 0, 1.0).otherwise(
            array_size(array_intersect(sample, shared)) / sample_size
        )

    # Bind the pair to a lambda variable so each fingerprint is split into hashes only once.
    return transform(array(array(*hashes)), compute_similarity)[0]


def extract_phrases(data: bytes) -> set[bytes]:
    """Build the Lempel-Ziv phrase set by repeatedly taking the shortest unseen phrase, left to right."""
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if (phrase := data[start:end]) not in phrases:
            phrases.add(phrase)
            start = end
    return phrases


def compute_signature(phrases: set[bytes], size: int) -> str:
    """Return the ``size`` smallest distinct phrase hashes as a hex string."""
    hashes = np.sort(
        np.fromiter(map(xxh32_intdigest, phrases), np.uint32, len(phrases))
    )
    return hashes[run_starts(hashes)[:size]].astype(">u4").tobytes().hex()

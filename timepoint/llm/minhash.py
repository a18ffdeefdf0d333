"""Word shingling and tensored MinHash LSH bucket keys.

Standard banding needs separate minhashes for every hash table. Tensoring computes ``halves`` small groups of
minhashes (half keys) and uses each pair as one table's key (Andoni and Indyk, 2006; Christiani, "Fast
Locality-Sensitive Hashing Frameworks for Approximate Near Neighbor Search", 2019).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, sort_array, transform, xxhash64
from xxhash import xxh3_128_digest

from timepoint.llm.batches import (
    ngram_hashes,
    to_list_array,
    run_starts,
    mix_bits,
    text_udf,
    word_hashes,
)

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are the distinct n-grams of
    ``shingle_words`` words; a shorter text is a single shingle. By default 72 minhashes give 276 tables with
    six minhashes per key. The false negative rate is 1 in 28,000 at the threshold and 1 in a million at 0.8.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    halves: int = 24
    hashes_per_half: int = 3

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share fewer than two half keys."""
        p_match = similarity**self.hashes_per_half
        return (1 - p_match) ** self.halves + self.halves * p_match * (1 - p_match) ** (
            self.halves - 1
        )

    def shingles(self, text: str) -> set[bytes]:
        """Return the text's unhashed shingle set, for exact comparison."""
        words = text.encode().lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold, using exact arithmetic."""
        overlap = len(left & right)
        union_size = len(left) + len(right) - overlap
        return (
            overlap > 0
            and overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def shingle_hashes(self, text: str) -> np.ndarray:
        """Return the text's shingles as sorted, distinct 64-bit hashes."""
        words = word_hashes(text.encode().lower().split())
        hashes = np.sort(ngram_hashes(words, min(self.shingle_words, len(words)))[-1])
        return hashes[run_starts(hashes)]

    def half_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Compute one half key per group of minhashes. Keys from different groups are independent."""
        minhashes = np.full(len(self._multipliers), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                self._multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        return mix_bits(minhashes).reshape(self.halves, -1).sum(axis=1).view(np.int64)

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's size (``n_shingles``), 128-bit ``digest`` and ``halves``."""

        def sketch_texts(texts: list[str]) -> pa.Array:
            shingle_sets = [self.shingle_hashes(text) for text in texts]
            columns = {
                "n_shingles": pa.array([len(hashes) for hashes in shingle_sets]),
                "digest": pa.array(
                    [xxh3_128_digest(hashes) for hashes in shingle_sets]
                ),
                "halves": to_list_array(
                    [self.half_keys(hashes) for hashes in shingle_sets]
                ),
            }
            return pa.record_batch(columns).to_struct_array()

        return text_udf(
            sketch_texts, "n_shingles bigint, digest binary, halves array<bigint>"
        )(text)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix_bits(
            np.arange(self.halves * self.hashes_per_half, dtype=np.uint64)
        ) | np.uint64(1)


def lsh_bucket_keys(half_keys: Column | str) -> Column:
    """Return one LSH bucket key for every pair of half keys."""
    sorted_keys = sort_array(half_keys)

    def hash_with_preceding(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice(sorted_keys, 1, index),
            lambda preceding: xxhash64(preceding, half_key),
        )

    return flatten(transform(sorted_keys, hash_with_preceding))

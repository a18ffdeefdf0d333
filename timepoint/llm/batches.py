"""Running numpy code over batches of texts inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 1 << 18


def text_udf(
    function: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Make a column function of one that maps a list of texts, none of them null, to an Arrow array."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_size(pc.binary_length(texts).to_numpy()):
                yield function(texts[part].to_pylist())
        # The worker lives on for other tasks, and Arrow would hold on to its largest buffers.
        pa.default_memory_pool().release_unused()

    over_slices.__name__ = function.__name__
    return arrow_udf(over_slices, return_type)


def slice_by_size(sizes: np.ndarray, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into slices that exceed ``limit`` by one item at most, to keep working memory small."""
    offsets = np.cumsum(sizes + 1) - (sizes + 1)
    for start, end in pairwise([*run_starts(offsets // limit).tolist(), len(sizes)]):
        yield slice(start, end)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more numpy arrays of a common type as an Arrow list column."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def flatten_lists(
    lists: pa.Array | pa.ChunkedArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column, and the offsets at which its lists begin and end."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).fill_null(null).to_numpy(), np.append(
        0, np.cumsum(lengths)
    )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(symbols: np.ndarray, order: int) -> list[np.ndarray]:
    """64-bit hashes of all runs of 1, 2, ... ``order`` consecutive 64-bit symbols, an array per length."""
    grams = [mix_bits(symbols)]
    for length in range(1, order):
        grams.append(mix_bits(grams[-1][:-1] + symbols[length:]))
    return grams


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over the result."""
    # The odd number closest to 2**64 divided by the golden ratio.
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    values = (values + np.uint64(1)) * multiplier
    return (values ^ (values >> np.uint64(32))) * multiplier


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)

"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for a single shard.

SA-IS follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009). PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
A suffix is *S-type* if it is smaller than the suffix starting one symbol later, and *L-type* if it is
larger. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from timepoint.llm.batches import concat_ranges

# Markers for slots that stay empty during the current pass and slots that it has yet to fill.
_EMPTY, _AWAITED = -1, -2
_MIN_BLOCK_SIZE = 128
_MAX_BLOCK_SIZE = 1 << 15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    symbols = np.zeros(len(text) + 1, np.int16)
    symbols[:-1] = text.astype(np.int16) + 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in ``order``.

    If both suffixes are preceded by the same byte, the value is the previous position's value minus
    one. Only the remaining, irreducible values require a comparison.
    """
    size = len(text)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[order[1:]] = order[:-1]
    prev_byte = np.append(np.int16(-1), text)
    irreducible = np.flatnonzero(prev_byte[:-1] != prev_byte[prev_suffix]).astype(
        np.int32
    )
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``symbols``, which must end with a unique zero sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    initial_order = _induced_sort(symbols, is_s_type, bucket_sizes, lms_positions)
    ranks = _rank_lms_substrings(
        symbols, lms_positions, initial_order[is_lms[initial_order]]
    )
    return _induced_sort(
        symbols, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(ranks)]
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The symbol after a run of equal symbols determines the run's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """From the LMS suffixes, induce L-type suffixes in a forward pass and S-type in a backward pass."""
    l_counts = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    bucket_ends = np.cumsum(bucket_sizes)
    sub_bucket_sizes = np.column_stack([l_counts, bucket_sizes - l_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    def get_prev_buckets(mask: np.ndarray) -> np.ndarray:
        # The padding handles lookups for the first suffix and the two negative markers.
        return np.pad(np.where(mask, symbols, -1)[:-1], (1, 2), constant_values=-1)

    order = np.where(is_s_slot, np.int32(_EMPTY), np.int32(_AWAITED))
    _append_to_buckets(
        order,
        lms_positions,
        symbols[lms_positions],
        bucket_ends - bucket_sizes + l_counts,
    )
    _induction_pass(order, get_prev_buckets(~is_s_type), bucket_ends - bucket_sizes)
    order[1:][is_s_slot[1:]] = _AWAITED
    _induction_pass(order[::-1], get_prev_buckets(is_s_type), len(order) - bucket_ends)
    return order


def _induction_pass(
    order: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``order`` once, appending each suffix's predecessor in the text to its bucket, if it has one.

    All slots before the next ``_AWAITED`` marker are final, so they are processed as a vectorized block.
    Falls back to a scalar loop when blocks are too short to benefit, such as in a long run of one symbol.
    """
    order_view = memoryview(order)
    buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    pos, block_size = 0, _MIN_BLOCK_SIZE
    while pos < len(order):
        lookahead = order[pos : pos + min(4 * block_size, _MAX_BLOCK_SIZE)]
        block_size = int((lookahead == _AWAITED).argmax()) or len(lookahead)
        if block_size >= _MIN_BLOCK_SIZE:
            buckets = prev_buckets[lookahead[:block_size]]
            valid_indices = np.flatnonzero(buckets >= 0)
            _append_to_buckets(
                order, lookahead[valid_indices] - 1, buckets[valid_indices], heads
            )
        else:
            block_size = _MIN_BLOCK_SIZE
            for suffix in order_view[pos : pos + block_size]:
                if (bucket := buckets_view[suffix]) >= 0:
                    order_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
        pos += block_size


def _append_to_buckets(
    order: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, heads: np.ndarray
) -> None:
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets[sort_indices]
    targets = heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    order[targets] = suffixes[sort_indices]
    np.add.at(heads, buckets, 1)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the rank of each LMS substring, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[lms_indices]
    differs = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    left, right = (
        symbols[concat_ranges(sorted_lms[pairs + shift], lengths[pairs])]
        for shift in (0, 1)
    )
    differs[np.repeat(pairs, lengths[pairs])[left != right]] = True
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_indices[1:]] = np.cumsum(differs)
    return ranks


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, doubling the comparison width on each iteration."""
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int32)
    active, width = np.arange(len(left)), 16
    while len(active):
        windows = sliding_window_view(np.pad(text, (0, width)), width)
        differs = (
            windows[left[active] + lengths[active]]
            != windows[right[active] + lengths[active]]
        )
        steps = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        lengths[active] = np.minimum(lengths[active] + steps, max_lengths[active])
        active = active[(steps == width) & (lengths[active] < max_lengths[active])]
        width = 2 * width
    return lengths

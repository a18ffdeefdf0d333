"""Pre-tokenization: split texts into the words within which a byte-level tokenizer applies merges.

A word is a contraction, or a run of letters, numbers, other symbols or whitespace. The last whitespace
character before a word is split off, unless it is a space, which becomes the word's prefix. These rules
depend only on neighbouring characters, so a whole batch is split with a few vectorized operations.
"""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Control characters that Arrow classifies as whitespace but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)


def split_words(texts: list[str], protected_pattern: re.Pattern) -> pa.ListArray:
    """Split each text into words as UTF-8 bytes.

    A match of ``protected_pattern`` is kept as one word, and the preceding text is split as if it ended there.
    """
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    protected_spans = [
        [start + match.start(), start + match.end()]
        for start, text in zip(text_offsets[:-1], texts, strict=True)
        for match in protected_pattern.finditer(text)
    ]
    hard_boundaries = np.zeros(len(joined) + 1, bool)
    hard_boundaries[np.concatenate([text_offsets, *protected_spans])] = True
    word_boundaries = _word_boundary_mask(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), hard_boundaries
    )
    for start, end in protected_spans:
        word_boundaries[start + 1 : end] = False
    word_offsets = np.flatnonzero(word_boundaries)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets),
        _pieces(joined.encode(), word_offsets),
    )


def _word_boundary_mask(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a word boundary flag before each code point and after the last. No word spans a hard boundary."""
    char_classes = _code_point_classes()[code_points]
    word_boundaries = hard_boundaries.copy()
    word_boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    space_before_word = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_boundaries[1:-1]
    )
    word_boundaries[space_before_word] = True
    word_boundaries[space_before_word + 1] = code_points[space_before_word] != ord(" ")

    apostrophes = np.flatnonzero(word_boundaries[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        word_boundaries[matches + 1] = False
        word_boundaries[matches + 1 + len(suffix)] = True
    return word_boundaries


def _pieces(data: bytes, char_offsets: np.ndarray) -> pa.Array:
    """Return the slices of UTF-8 data between consecutive offsets, which are measured in code points."""
    is_leading_byte = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    byte_offsets = np.flatnonzero(np.append(is_leading_byte, True))[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(char_offsets) - 1, buffers)


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, one Unicode plane at a time."""
    planes = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 1 << 16)
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    char_classes = np.empty(planes.size, np.uint8)
    for code_points in planes:
        data = code_points.tobytes().decode("utf-32-le", errors="replace").encode()
        characters = _pieces(data, np.arange(len(code_points) + 1)).cast(
            pa.large_string()
        )
        class_masks = [
            predicate(characters).to_numpy(zero_copy_only=False)
            for predicate in predicates
        ]
        char_classes[code_points] = np.select(
            class_masks, [_LETTER, _NUMBER, _SPACE], _SIGN
        )
    char_classes[_SEPARATORS] = _SIGN
    return char_classes

"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (van Antwerpen and Neubeck, 2024). Instead of replaying merges, the encoder therefore picks
the longest matching token that is compatible with the previous one, and backtracks when there is none.
No position is entered twice, so encoding takes linear time even for words that are megabytes long.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from timepoint.llm.batches import flatten_lists, concat_ranges, slice_by_size, text_udf
from timepoint.llm.pretokenizer import split_words
from timepoint.llm.rows import text_or_empty

_PAIR_CACHE_SIZE = 150_000
_WORD_CACHE_SIZE = 150_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by id, ``(left, right, result)`` merges by rank, and added tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file in ``tokenizers`` format from ``directory`` (default: ``TOKENIZER_DIR``).

    Truncation and padding are ignored. Any other setting that would change the token ids, such as a
    normalizer, raises ``ValueError``.
    """
    path = Path(
        os.environ["TOKENIZER_DIR"] if directory is None else directory, filename
    )
    config = json.loads(path.read_text("utf-8"))
    if not _is_supported_byte_level_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = _byte_level_char_map()
    tokens = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocab.items()
    }
    tokens |= {token_id: content.encode() for content, token_id in added_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return Vocabulary(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        merges,
        added_tokens,
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text produces no tokens.

    Text that matches an added token, such as an end-of-text marker, is encoded as that token.
    """
    token_ids = text_udf(BacktrackingEncoder(vocabulary).encode_texts, "array<int>")(
        text_or_empty()
    )
    return docs.withColumns(
        {"token_ids": token_ids, "n_tokens": size(token_ids).cast("long")}
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    token_bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
    offsets = np.cumsum([0, *map(len, vocabulary.tokens), 0])
    unknown_id = len(vocabulary.tokens)

    def decode_slice(id_lists: pa.Array) -> Iterator[str]:
        ids, list_offsets = flatten_lists(id_lists, null=unknown_id)
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        lengths = offsets[ids + 1] - offsets[ids]
        data = token_bytes[concat_ranges(offsets[ids], lengths)]
        for text_bytes in np.split(
            data, np.append(0, np.cumsum(lengths))[list_offsets[1:-1]]
        ):
            yield text_bytes.tobytes().decode(errors="replace")

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [text for chunk in chunks for text in decode_slice(id_lists[chunk])],
            pa.string(),
        )

    return encoded_docs.withColumn("decoded", decode_ids("token_ids"))


class BacktrackingEncoder:
    """BPE encoder whose output is identical to repeatedly merging the lowest-ranked, leftmost pair."""

    def __init__(self, vocabulary: Vocabulary):
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._lengths = [len(token) for token in vocabulary.tokens]

        # Map each token to the (rank, left, right) merge that produces it. Single bytes need no merge.
        self._origins = {
            token_id: (-1, -1, -1)
            for token_id, length in enumerate(self._lengths)
            if length == 1
        }
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged_id) in enumerate(vocabulary.merges):
            # Skip unreachable merges, whose inputs can never be adjacent.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[merged_id] = rank, left, right
                self._ranks[left, right] = rank

        token_to_id = {
            vocabulary.tokens[token_id].decode("latin-1"): token_id
            for token_id in self._origins
        }
        if not all(chr(byte) in token_to_id for byte in range(256)):
            raise ValueError("the vocabulary lacks a token for some byte")
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter: list[int | None] = [None] * len(self._lengths)
        for token_text, token_id in token_to_id.items():
            self._matcher.add_word(token_text, token_id)
            prefixes = (
                token_text[:length] for length in range(len(token_text) - 1, 0, -1)
            )
            self._shorter[token_id] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), None
            )
        self._matcher.make_automaton()
        self._reach = max(map(len, token_to_id))
        self._compatibility_table: dict[int, bool] = {}
        self._known_words = {
            text.encode(): _pack_ids([token_id])
            for text, token_id in vocabulary.added.items()
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a single text."""
        return self.encode_texts([text]).values.to_numpy()

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text, encoding each distinct word only once."""
        words = split_words(texts, self._added_pattern)
        dict_encoded = words.values.dictionary_encode()
        get_cached = self._known_words.get
        packed_ids = [
            get_cached(word) or self._learn(word)
            for word in np.asarray(dict_encoded.dictionary)
        ]
        id_buffer = np.frombuffer(b"".join(packed_ids), np.int32)
        counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // id_buffer.itemsize
        )
        word_indices = dict_encoded.indices.to_numpy()
        ids = id_buffer[
            concat_ranges(
                (np.cumsum(counts) - counts)[word_indices], counts[word_indices]
            )
        ]
        offsets = np.append(0, np.cumsum(counts[word_indices]))
        return pa.ListArray.from_arrays(offsets[words.offsets.to_numpy()], ids)

    def _learn(self, word: bytes) -> bytes:
        packed_ids = _pack_ids(self._encode_word(word))
        # No cache eviction: frequent words tend to appear early, so the first entries are the most useful.
        if (
            len(self._known_words) < _WORD_CACHE_SIZE
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known_words[word] = packed_ids
        return packed_ids

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode by depth-first search. Each prefix has one valid encoding, so one path leads to a position."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._compatibility_table
        text = word.decode("latin-1")
        longest_matches = self._matcher.iter_long
        max_token_length = self._reach
        token_ids, position = [], 0
        while position < len(text):
            _, token_id = next(
                longest_matches(text[position : position + max_token_length])
            )
            while token_ids:
                pair_key = token_ids[-1] * len(lengths) + token_id
                if (
                    pair_cache[pair_key]
                    if pair_key in pair_cache
                    else self._judge(pair_key)
                ):
                    break
                while prefix_ids[token_id] is None:
                    token_id = token_ids.pop()
                    position -= lengths[token_id]
                token_id = prefix_ids[token_id]
            token_ids.append(token_id)
            position += lengths[token_id]
        return token_ids

    def _judge(self, pair_key: int) -> bool:
        """Check pair compatibility and cache it lazily, since a full table would have billions of entries."""
        is_compatible = self._stay_apart(*divmod(pair_key, len(self._lengths)))
        if len(self._compatibility_table) < _PAIR_CACHE_SIZE:
            self._compatibility_table[pair_key] = is_compatible
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens can be built without a merge crossing their boundary.

        Undoes their merges in reverse order. At each step, the two subtokens at the boundary must not
        have a merge that takes priority over the one just undone.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # On a rank tie, the cross-boundary merge takes priority because it is further left.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_supported_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )


def _byte_level_char_map() -> dict[int, int]:
    """Map code points from 256 up to the invisible Latin-1 bytes they represent in vocabulary files."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible_bytes, start=256))

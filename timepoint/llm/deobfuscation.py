"""Restore words obfuscated with leetspeak, spacing or repeated letters.

An obfuscated word is modelled as a plain word passed through a noisy channel. The candidates for each
character form a lattice, and Viterbi decoding finds the most likely path under the channel model and a
character language model trained on the corpus.

Adjacent tokens share a lattice when one of them looks like a word fragment. They are merged if that is more
likely than keeping them separate and produces a *known* word: one whose n-grams all occur in the corpus.
"""

import math
import re
import string
import unicodedata
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import cached_property, lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.rows import text_or_empty

# Maps leetspeak digits and symbols to the letters they can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted between letters to break up a word.
SEPARATORS = " ._-*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Channel model log probabilities.
_SUBSTITUTION_LOG_PROB = math.log(0.02)
_SEPARATOR_LOG_PROB = math.log(0.05)
_WORD_SPLIT_LOG_PROB = math.log(0.02)
_DOUBLING_LOG_PROB = math.log(0.002)
_ELONGATION_LOG_PROB = math.log(0.5)
_LITERAL_DIGIT_LOG_PROB = math.log(0.01)
_LITERAL_SYMBOL_LOG_PROB = math.log(0.1)

_NGRAM_ORDER = 5
_NUM_BUCKETS = 1 << 21
_BACKOFF_WEIGHT = 2.0
_UNSEEN_LETTER_PROB = 1e-3
_WORD_START = " "
_CONTEXT_MARK = "?"
_MAX_WORD_LENGTH = 64
_CACHE_SIZE = 1 << 17
# A token is a likely fragment if its prefix or suffix is at a word boundary at most this fraction of the time.
_RARE_EDGE_THRESHOLD = 0.05
_OPEN_START, _OPEN_END, _ONLY_SIGNS, _DISGUISED, _SEALED = 1, 2, 4, 8, 16
_FEATURE_BITS = 5
_FEATURE_BUCKETS = 1 << 22

_SYMBOL = rf"[\w{re.escape(''.join(LEETSPEAK))}]"
_SPACED_OUT = re.compile(rf" [\"'“‘\[]?{_SYMBOL}(?: {_SYMBOL}(?!\w)){{2,}}")
_UNAMBIGUOUS_PREFIX = re.compile(r"(?:([^\W\d_])(?=[^\W\d_])(?!\1))*+")
_CLOSING_PUNCTUATION = "".join(char for char in string.punctuation if char not in LEETSPEAK)
_OPENING_PUNCTUATION = "\"'“‘[("
_TRAILING_PUNCTUATION = _CLOSING_PUNCTUATION + "!”’"
_TOKEN_END = re.compile(rf"(?<! )[{re.escape(_TRAILING_PUNCTUATION)}]*(?![^ ])")
_AMBIGUOUS_CHARS = re.escape("".join(LEETSPEAK) + SEPARATORS)
# Matches a symbol that can be neither decoded to a letter nor dropped, so it always ends a word.
_BARRIER = re.compile(rf"[^\w{_AMBIGUOUS_CHARS}]")
# Matches an optional space, then either a run of unambiguous (non-repeating) letters or a single character.
_TEXT_SEGMENT = re.compile(r"( ?)(?:((?:([^\W\d_])(?<!\3\3)(?<!\3 \3))+)|.)")
_LAST_AMBIGUITY = re.compile(rf".*(?:[{_AMBIGUOUS_CHARS}]|(.)\1)")
_REPEAT = re.compile(r"(.)\1")
_NUMBER = re.compile(r"\(?[$€+]?\d+[$€+]?")


def count_character_ngrams(docs: DataFrame) -> np.ndarray:
    """Count within-word character n-grams and their contexts across all documents in an 8 MB hash table.

    Word counts are aggregated first, so n-grams are extracted only once per distinct word.
    """
    single_line_text = F.replace(text_or_empty(), F.lit("\n"), F.lit(" "))
    tokens = docs.select(F.explode(F.split(single_line_text, " ")).alias("token"))
    letter_runs = F.regexp_extract_all(F.lower("token"), F.lit(rf"\p{{L}}{{1,{_MAX_WORD_LENGTH}}}"), 0)
    word_counts = (
        tokens.groupBy("token")
        .count()
        .select(F.explode(letter_runs).alias("word"), "count")
        .groupBy(F.concat(F.lit(" "), "word", F.lit(" ")).alias("word"))
        .agg(F.sum("count").alias("count"))
    )
    longest_ngram_counts = (
        word_counts.selectExpr("word", "count", "explode(sequence(2, length(word))) AS last")
        .groupBy(F.expr(f"right(left(word, last), {_NGRAM_ORDER})").alias("longest"))
        .agg(F.sum("count").alias("count"))
    )
    bucket_counts = (
        longest_ngram_counts.withColumn("size", F.expr("explode(sequence(1, length(longest)))"))
        .withColumn("gram", F.expr("right(longest, size)"))
        .withColumn("entry", F.expr(f"explode(array(gram, left(gram, size - 1) || '{_CONTEXT_MARK}'))"))
        .groupBy((F.crc32("entry") % _NUM_BUCKETS).cast("int").alias("slot"))
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_BUCKETS, np.float32)
    counts[bucket_counts["slot"].to_numpy()] = bucket_counts["count"].to_numpy()
    return counts


class _BoundedCache(dict):
    """Memoization cache that is cleared when full, so a cache hit is just a dict lookup."""

    __slots__ = ("_function", "_size")

    def __init__(self, func: Callable, max_size: int = _CACHE_SIZE):
        self._function, self._size = func, max_size

    def __missing__(self, key: Hashable):
        if len(self) >= self._size:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Deobfuscator:
    """Decodes text with a character language model built from ``count_character_ngrams`` output."""

    def __init__(self, ngram_counts: np.ndarray):
        self._gram_counts = ngram_counts

    def restore(self, text: str) -> str:
        """Return the most likely plain text, lowercased and single-spaced. Numbers are left unchanged."""
        tokens = unicodedata.normalize("NFKC", text).lower().split()
        joined, num_runs = _SPACED_OUT.subn(lambda run: " " + self._decode(run[0][1:]), " " + " ".join(tokens))
        tokens = joined.split() if num_runs else tokens
        flags, words = self._traits_of_all(tokens), tokens.copy()
        for i in (flags & _DISGUISED).nonzero()[0].tolist():
            words[i] = self._decode_token(tokens[i])
        for i, word in self._rejoin(tokens, flags):
            words[i] = self._decode_token(word)
        return " ".join(filter(None, words))

    def advance(self, state: str, candidate: str) -> tuple[str, float]:
        """Return the next state and the candidate's log probability. Any non-letter ends the word."""
        if candidate.isalpha():
            return (state + candidate)[1 - _NGRAM_ORDER :], math.log(self._probabilities[state + candidate])
        if not candidate or state == _WORD_START:
            return state, 0.0
        return _WORD_START, math.log(self._probabilities[state + " "])

    def _rejoin(self, tokens: list[str], flags: np.ndarray) -> Iterator[tuple[int, str]]:
        """Yield ``(index, replacement)`` pairs that decode all-leetspeak tokens and merge word fragments."""
        for i in (flags & _ONLY_SIGNS).nonzero()[0].tolist():
            tokens[i] = self._spell_signs(tokens[i])
            yield i, tokens[i]
        mergeable = np.zeros(len(tokens) + 1, bool)
        mergeable[1:-1] = ((flags[:-1] & _OPEN_END | flags[1:] & _OPEN_START) > 0) & (flags[:-1] < _SEALED)
        spans = (mergeable[:-1] != mergeable[1:]).nonzero()[0].reshape(-1, 2)
        for first, last in spans.tolist():
            fragments = tuple(tokens[first : last + 1])
            replacements = self._regrouped[fragments] if len(fragments) == 2 else self._regroup(fragments)
            for i, word in replacements:
                yield first + i, word

    def _traits_of_all(self, tokens: list[str]) -> np.ndarray:
        """Return each token's feature flags, cached in the low bits of its hash so millions fit in 32 MB."""
        keys = np.fromiter(map(hash, tokens), np.int64, len(tokens)) >> _FEATURE_BITS
        buckets = keys & (_FEATURE_BUCKETS - 1)
        entries = self._trait_table[buckets]
        if len(misses := (entries >> _FEATURE_BITS != keys).nonzero()[0]):
            flag_cache = _BoundedCache(self._traits)
            entries[misses] = keys[misses] << _FEATURE_BITS | [flag_cache[tokens[i]] for i in misses.tolist()]
            self._trait_table[buckets[misses]] = entries[misses]
        return entries & ((1 << _FEATURE_BITS) - 1)

    def _traits(self, token: str) -> int:
        """Compute flags for which sides of a token may merge with a neighbour and whether it is all leetspeak.

        A ``_SEALED`` token cannot merge with the next. Only a ``_DISGUISED`` one can change when decoded alone.
        """
        stripped, flags = token, _DISGUISED * (len(token) > _MAX_WORD_LENGTH)
        if is_ambiguous := not token.isalpha() or _REPEAT.search(token):
            stripped = token.lstrip(_OPENING_PUNCTUATION).rstrip(_TRAILING_PUNCTUATION)
            flags = flags or _DISGUISED * (self._decode_token(token) != token)
            flags |= _SEALED if _BARRIER.search(token, 1) else 0
        if not 0 < len(stripped) <= _MAX_WORD_LENGTH:
            return flags
        if not stripped.isalpha():
            return flags | _OPEN_START | _OPEN_END | _ONLY_SIGNS * (self._spell_signs(token) != token)
        if is_ambiguous and self._decoded[stripped] != stripped:
            return flags | _OPEN_START | _OPEN_END
        return flags | self._head_traits[stripped[: _NGRAM_ORDER - 1]] | self._tail_traits[stripped[1 - _NGRAM_ORDER :]]

    def _head_trait(self, letters: str) -> int:
        prefix = (letters + " ")[: _NGRAM_ORDER - 1]
        return _OPEN_START * self._is_rare(" " + prefix, prefix)

    def _tail_trait(self, letters: str) -> int:
        suffix = (" " + letters)[1 - _NGRAM_ORDER :]
        return _OPEN_END * self._is_rare(suffix + " ", suffix)

    def _is_rare(self, boundary_ngram: str, ngram: str) -> bool:
        # Exclude the token's own occurrence, which is not evidence that it is a word.
        return self._count(boundary_ngram) - 1 <= _RARE_EDGE_THRESHOLD * self._count(ngram)

    def _spell_signs(self, token: str) -> str:
        """Decode an all-leetspeak token to a known word, skipping numbers and runs of a single symbol."""
        stripped = token.rstrip(_TRAILING_PUNCTUATION)
        chars = set(stripped)
        if len(stripped) > 2 and len(chars) > 1 and chars <= LEETSPEAK.keys() and not _NUMBER.fullmatch(stripped):
            for length, _, word in self._known_words(stripped, len(stripped)):
                if len(word) > 2:
                    return word + token[length:]
        return token

    def _regroup(self, fragments: tuple[str, ...]) -> tuple[tuple[int, str], ...]:
        """Return the best merges as replacements: a word replaces its first fragment and blanks the rest."""
        gains, choices = [0.0] * (len(fragments) + 1), list(enumerate(fragments, 1))
        # Cache merge candidates, since repetitive input produces the same ones many times.
        merge_cache = _BoundedCache(self._joins, _MAX_WORD_LENGTH)
        for start in reversed(range(len(fragments) - 1)):
            gains[start] = gains[start + 1]
            for num_merged, gain, word in merge_cache[fragments[start : start + _MAX_WORD_LENGTH]]:
                if (gain := gain + gains[start + num_merged]) > gains[start]:
                    gains[start], choices[start] = gain, (start + num_merged, word)
        replacements, start = [], 0
        while gains[start] > 0:
            stop, word = choices[start]
            if stop > start + 1:
                replacements += (start, word), *((i, "") for i in range(start + 1, stop))
            start = stop
        return tuple(replacements)

    def _joins(self, fragments: tuple[str, ...]) -> list[tuple[int, float, str]]:
        """Return ``(num_merged, gain, word)`` for known words that outscore the unmerged leading fragments."""
        text, merges = " ".join(fragments), []
        for start in range(1 + (text[0] in _OPENING_PUNCTUATION)):
            for length, score, word in self._known_words(text[start:], len(fragments[0]) + 1 - start):
                prefix = text[: start + length]
                num_merged = prefix.count(" ") + 1
                unmerged_score = sum(map(self._scores.__getitem__, fragments[:num_merged]))
                if (gain := _WORD_SPLIT_LOG_PROB + score - unmerged_score) > 0 and any(map(str.isalpha, prefix)):
                    merges.append((num_merged, gain, text[:start] + word + _TOKEN_END.match(text, len(prefix))[0]))
                # Prune: any longer word would score below the one that starts at this last fragment.
                elif score < unmerged_score and self._sets_state(fragments[num_merged - 1], fragments[num_merged - 2][-1]):
                    break
        return merges

    def _sets_state(self, fragment: str, prev_char: str) -> bool:
        """Return whether the fragment can start a known word and all paths through it end in the same state."""
        is_long_enough = len(fragment.removeprefix(prev_char)) >= _NGRAM_ORDER - 1
        is_unambiguous = is_long_enough and fragment.isalpha() and not _REPEAT.search(fragment)
        return is_unambiguous and self._known_heads[fragment[: _NGRAM_ORDER - 1]]

    def _is_known_head(self, prefix: str) -> bool:
        return all(self._count(_WORD_START + prefix[:end]) for end in range(1, _NGRAM_ORDER))

    def _known_words(self, observed: str, min_length: int) -> Iterator[tuple[int, float, str]]:
        """Yield ``(length, score, word)`` wherever the leading tokens decode to a single known word.

        Only matches that consume at least ``min_length`` characters are yielded.
        """
        transitions, paths = self._known_steps, {_WORD_START: (0.0, "")}
        for segment in _TEXT_SEGMENT.finditer(observed):
            space, letters, _ = segment.groups()
            length, next_paths = segment.end(), {}
            candidates = [(letters, 0.0)] if letters else _in_word_candidates(observed, length - 1)
            for state, (prev_score, word) in paths.items():
                prev_score += _SEPARATOR_LOG_PROB if space else 0.0
                for candidate, channel_score in candidates:
                    next_state, score = state, prev_score + channel_score
                    for letter in candidate:
                        if not (transition := transitions[next_state + letter]):
                            break
                        next_state, score = transition[0], score + transition[1]
                    else:
                        if next_state not in next_paths or score > next_paths[next_state][0]:
                            next_paths[next_state] = score, word + candidate
            if not (paths := next_paths):
                return
            if length >= min_length and _TOKEN_END.match(observed, length):
                final_paths = [
                    (score + transition[1], word)
                    for state, (score, word) in paths.items()
                    if (transition := transitions[state + " "])
                ]
                if final_paths:
                    yield length, *max(final_paths)

    def _advance_known(self, ngram: str) -> tuple[str, float] | None:
        """Call ``advance`` on the n-gram's last character. Return None for a digit, symbol or unseen n-gram."""
        state, candidate = ngram[:-1], ngram[-1]
        if not ((candidate.isalpha() or candidate == " ") and self._count(ngram)):
            return None
        return self.advance(state, candidate)

    def _score(self, token: str) -> float:
        """Return the best-path score of a token in isolation. Tokens without letters score zero."""
        stripped = token.lstrip(_OPENING_PUNCTUATION).rstrip(_TRAILING_PUNCTUATION)
        if not stripped.isalpha() or _REPEAT.search(stripped):
            return self._best_path(stripped)[0] if any(map(str.isalpha, stripped)) else 0.0
        transitions, state, score = self._steps, _WORD_START, 0.0
        for character in stripped + " ":
            state, model_score = transitions[state + character]
            score += model_score
        return score

    def _decode_token(self, token: str) -> str:
        stripped = token.rstrip(_CLOSING_PUNCTUATION)
        decoded = self._decoded[stripped] if len(stripped) <= _MAX_WORD_LENGTH else self._decode(stripped)
        return decoded + token[len(stripped) :]

    def _decode(self, observed: str) -> str:
        """Return the best path's text, decoding only the ambiguous span so words can share cached results.

        All paths converge once ``_NGRAM_ORDER - 1`` unambiguous letters follow the last ambiguous character.
        """
        if not any(map(str.isalpha, observed)) or not (last_ambiguity := _LAST_AMBIGUITY.match(observed)):
            return observed
        prefix_end, end = _UNAMBIGUOUS_PREFIX.match(observed).end(), last_ambiguity.end() + _NGRAM_ORDER - 1
        start = max(0, prefix_end + 1 - _NGRAM_ORDER)
        span = observed[start:end], observed[start:prefix_end]
        _, decoded = self._best_paths[span] if end - start <= _MAX_WORD_LENGTH else self._best_path(*span)
        return observed[:start] + decoded + observed[end:]

    def _best_path(self, observed: str, prefix: str = "") -> tuple[float, str]:
        """Return the score and text of the Viterbi path. The unambiguous ``prefix`` is not scored.

        A state holds the most recent letters, which are the only context the language model uses.
        """
        transitions = self._steps
        # Store paths as (score, backpointer, last candidate) so they can be extended without copying.
        paths = {(_WORD_START + prefix)[1 - _NGRAM_ORDER :]: (0.0, None, prefix)}
        for candidates in build_lattice(observed[len(prefix) :]):
            next_paths = {}
            for state, path in paths.items():
                for candidate, channel_score in candidates:
                    next_state, model_score = transitions[state + candidate] if candidate else (state, 0.0)
                    score = path[0] + channel_score + model_score
                    if next_state not in next_paths or score > next_paths[next_state][0]:
                        next_paths[next_state] = score, path, candidate
            paths = next_paths
        final_scores = {state: path[0] + transitions[state + " "][1] for state, path in paths.items()}
        path, backtrace = paths[max(final_scores, key=final_scores.get)], []
        while path:
            _, path, candidate = path
            backtrace.append(candidate)
        return max(final_scores.values()), "".join(reversed(backtrace))

    def _probability(self, ngram: str) -> float:
        """Return the last character's conditional probability, smoothed towards the next lower order."""
        backoff_prob = self._probabilities[ngram[1:]] if len(ngram) > 1 else _UNSEEN_LETTER_PROB
        context_count = self._count(ngram[:-1] + _CONTEXT_MARK)
        # Hash collisions can make an n-gram appear more frequent than its context.
        return (min(self._count(ngram), context_count) + _BACKOFF_WEIGHT * backoff_prob) / (context_count + _BACKOFF_WEIGHT)

    def _count(self, entry: str) -> float:
        return self._gram_counts.item(crc32(entry.encode()) % _NUM_BUCKETS)

    @cached_property
    def _decoded(self) -> _BoundedCache:
        return _BoundedCache(self._decode, _CACHE_SIZE // 4)

    @cached_property
    def _best_paths(self) -> _BoundedCache:
        return _BoundedCache(lambda span: self._best_path(*span), 2 * _CACHE_SIZE)

    @cached_property
    def _trait_table(self) -> np.ndarray:
        return np.zeros(_FEATURE_BUCKETS, np.int64)

    @cached_property
    def _head_traits(self) -> _BoundedCache:
        return _BoundedCache(self._head_trait)

    @cached_property
    def _tail_traits(self) -> _BoundedCache:
        return _BoundedCache(self._tail_trait)

    @cached_property
    def _known_heads(self) -> _BoundedCache:
        return _BoundedCache(self._is_known_head)

    @cached_property
    def _regrouped(self) -> _BoundedCache:
        return _BoundedCache(self._regroup)

    @cached_property
    def _scores(self) -> _BoundedCache:
        return _BoundedCache(self._score)

    @cached_property
    def _known_steps(self) -> _BoundedCache:
        return _BoundedCache(self._advance_known, 2 * _CACHE_SIZE)

    @cached_property
    def _steps(self) -> _BoundedCache:
        return _BoundedCache(lambda ngram: self.advance(ngram[:-1], ngram[-1]), 2 * _CACHE_SIZE)

    @cached_property
    def _probabilities(self) -> _BoundedCache:
        return _BoundedCache(self._probability)


def build_lattice(observed: str) -> Iterator[Sequence[tuple[str, float]]]:
    """Yield each character's candidates (literal, letter substitution or deletion) with channel scores."""
    prev_char, run_length, last_index = "", 0, len(observed) - 1
    for position, character in enumerate(observed):
        if character == " ":
            # A run of repeated letters may continue after a space.
            yield [(character, _LITERAL_SYMBOL_LOG_PROB), ("", _SEPARATOR_LOG_PROB)]
            continue
        prev_char, run_length = character, run_length + 1 if character == prev_char else 1
        yield _char_candidates(character, run_length, 0 < position < last_index)


@lru_cache(1 << 12)
def _char_candidates(character: str, run: int, inside: bool) -> tuple[tuple[str, float], ...]:
    """Return scored candidates for a character's ``run``-th consecutive occurrence, with the literal first."""
    if character.isalpha():
        candidates = [(character, 0.0)]
    else:
        literal_score = _LITERAL_DIGIT_LOG_PROB if character.isdigit() else _LITERAL_SYMBOL_LOG_PROB if run == 1 else _ELONGATION_LOG_PROB
        candidates = [(character, literal_score)]
        candidates += [(letter, _SUBSTITUTION_LOG_PROB) for letter in LEETSPEAK.get(character, "")]
        if character in SEPARATORS and inside:
            candidates.append(("", _SEPARATOR_LOG_PROB))
    if run > 1 and (character.isalpha() or character in LEETSPEAK):
        candidates.append(("", _DOUBLING_LOG_PROB if run == 2 else _ELONGATION_LOG_PROB))
    return tuple(candidates)


def _in_word_candidates(observed: str, position: int) -> Sequence[tuple[str, float]]:
    """Return a character's candidates that do not end the word. Run lengths of three or more are equivalent."""
    character, window = observed[position], observed[max(0, position - 4) : position + 1].replace(" ", "")
    run_length = len(window) - len(window.rstrip(character))
    candidates = _char_candidates(character, run_length, 0 < position < len(observed) - 1)
    return candidates if character.isalpha() else candidates[1:]

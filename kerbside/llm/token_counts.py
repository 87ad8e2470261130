"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a word changes its tokenization, so prefix counts can't be derived from the encoding of
the full text. However, dropping the last token of a byte-pair encoding (BPE) gives the encoding of
the remaining text, and exactly one of the tokens ending at a given position is compatible with the
token before it. The recurrence

    count(prefix) = count(prefix without its last token) + 1

therefore covers all prefixes in one pass. Truncation and token budget queries become lookups.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    element_at,
    get,
    least,
    lit,
    make_valid_utf8,
    reverse,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.expressions import let, expand_struct
from kerbside.llm.vocabulary import WordCache, read_tokenizer
from kerbside.llm.workers import WorkerCache

# Characters with the Unicode White_Space property.
_WHITESPACE_PATTERN = re.compile(
    "([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+)"
)
# Maximum number of token-pair compatibility results cached per worker.
_CACHED_PAIRS = 1_000_000


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `prefix_tokens` (element i is the token count of the first i code points).

    Counts match the `tokenizers` library with no special tokens added; a special token that appears
    in the text counts as one token. The tokenizer must be a BPE model that has an end-of-word
    suffix and drops whitespace.

    Each row is processed independently and in full, without a shuffle. Null text is treated as
    empty and has the counts `[0]`. Existing columns with the same names are overwritten.
    """
    definition = read_tokenizer(tokenizer_path)
    _check_supported(definition)
    cache = WorkerCache(docs.sparkSession, _build_word_cache, definition)

    @arrow_udf("array<int>")
    def count_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for deltas, offsets in cache.get().convert(texts):
                yield _cumulative_counts(deltas, offsets)

    def build_struct(counts: Column) -> Column:
        total = element_at(counts, -1).cast("long")
        return struct(total.alias("n_tokens"), counts.alias("prefix_tokens"))

    return expand_struct(
        docs, let(count_prefixes(make_valid_utf8(text_column)), build_struct)
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or the whole text if shorter."""
    return get(
        "prefix_tokens", least(lit(n_chars), F.size("prefix_tokens") - 1).cast("int")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens.

    The result is null for a negative budget. Counts are not monotonic (completing a word can lower
    them), so the prefix may extend past the first position that exceeds the budget.
    """
    counts = col("prefix_tokens")
    pos_from_end = array_position(
        transform(reverse(counts), lambda n: n <= budget), True
    )
    within_budget = col("n_tokens") <= budget
    return F.size(counts) - when(within_budget, 1).when(lit(budget) >= 0, pos_from_end)


def _check_supported(definition: str) -> None:
    tokenizer = Tokenizer.from_str(definition)
    eow_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    symbols = {
        byte + suffix
        for byte in ByteLevel.alphabet()
        for suffix in ("", eow_suffix or "")
    }
    whitespace_ids = tokenizer.encode(" \n", add_special_tokens=False).ids
    if not eow_suffix or whitespace_ids or not symbols <= tokenizer.get_vocab().keys():
        raise ValueError(
            "prefix counts need a byte-pair model with word ends and no white space"
        )


def _build_word_cache(definition: str) -> WordCache:
    counter = PrefixCounter(definition)
    return WordCache(
        lambda words: list(map(counter.changes, words.to_pylist())), pa.int16()
    )


def _cumulative_counts(deltas: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the cumulative sum of each text's deltas, with a leading zero."""
    starts = offsets + np.arange(len(offsets), dtype=np.int32)
    counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
    counts -= np.repeat(counts[starts[:-1]], np.diff(starts))
    return pa.ListArray.from_arrays(starts, counts)


class PrefixCounter:
    """Counts tokens per prefix, using the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._word_end = config["model"]["end_of_word_suffix"]
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._closed_model = tokenizer.model
        # Same merges without the end-of-word suffix, for encoding incomplete words.
        config["model"]["end_of_word_suffix"] = None
        self._open_model = Tokenizer.from_str(json.dumps(config)).model
        special_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._special = re.compile(special_pattern or "(?!)")

        # Each token string caches which tokens it can follow, both mid-word and word-finally.
        vocabulary = config["model"]["vocab"]
        self._tokens = ahocorasick.Automaton()
        self._n_pairs = 0
        for token in {entry.removesuffix(self._word_end) for entry in vocabulary}:
            variants = token, token + self._word_end
            mid_cache, end_cache = (
                {} if variant in vocabulary else None for variant in variants
            )
            self._tokens.add_word(token, (token, len(token), mid_cache, end_cache))
        self._tokens.make_automaton()

    def changes(self, text: str) -> list[int]:
        """Return the change in the prefix token count at each code point."""
        deltas = []
        for i, part in enumerate(_WHITESPACE_PATTERN.split(text)):
            if i % 2:
                deltas += [0] * len(part)
            elif part:
                counts = self._with_specials(part)
                deltas += map(sub, counts[1:], counts)
        return deltas

    def _with_specials(self, word: str) -> list[int]:
        """Return the token count of every prefix of `word`, starting with the empty prefix.

        An incomplete special token is counted as plain text.
        """
        counts, pos = [0], 0
        for match in self._special.finditer(word):
            base, plain_counts = counts.pop(), self._of_plain(
                word[pos : match.end() - 1]
            )
            counts += [
                base + n for n in (*plain_counts, plain_counts[match.start() - pos] + 1)
            ]
            pos = match.end()
        tail_counts = self._of_plain(word[pos:])
        return (
            counts + [counts[-1] + n for n in tail_counts[1:]] if pos else tail_counts
        )

    def _of_plain(self, word: str) -> list[int]:
        normalized = self._normalise(word)
        normalized_counts = self._of_normal(normalized)
        if len(normalized) == len(word) and unicodedata.is_normalized("NFC", word):
            return normalized_counts
        # Normalization can merge or split code points, but never across grapheme clusters.
        starts = [0, 0, *(start for _, (start, _) in self._split(normalized))]
        counts, pos, piece_idx = [0], 0, 0
        for grapheme in regex.findall(r"\X", word):
            while piece_idx + 2 < len(starts) and starts[piece_idx + 2] < pos:
                piece_idx += 1
            for size in range(1, len(grapheme) + 1):
                part = self._normalise(grapheme[:size])
                if normalized.startswith(part, pos):
                    counts.append(normalized_counts[pos + len(part)])
                else:
                    tail = normalized[starts[piece_idx] : pos] + part
                    counts.append(
                        normalized_counts[starts[piece_idx]] + self._encoded_size(tail)
                    )
            pos += len(part)
        return counts

    def _of_normal(self, normalized: str) -> list[int]:
        counts = [0]
        for piece, (start, end) in self._split(normalized):
            base, text = counts[-1], normalized[start:end]
            piece_counts = self._of_piece(piece, base)
            if len(piece) > len(text):
                # A code point ends where the next byte is not a UTF-8 continuation byte.
                piece_counts = [
                    n
                    for n, byte in zip(piece_counts, text.encode()[1:] + b" ")
                    if byte >> 6 != 2
                ]
            if len(text) == 3 and text[0] == "'":
                # A prefix of a contraction such as 'll is pre-tokenized differently.
                piece_counts[1] = base + self._encoded_size(text[:2])
            counts += piece_counts
        return counts

    def _of_piece(self, piece: str, base: int) -> list[int]:
        """Return the running token count after each byte of `piece`, as if the word ended there."""
        size = len(piece)
        last_token = [""] + [None] * size
        mid_counts = [base] * (size + 1)
        counts = [0] * size
        for pos, (token, length, mid_cache, end_cache) in self._tokens.iter(piece):
            start = pos + 1 - length
            previous = last_token[start]
            if mid_cache is not None and last_token[pos + 1] is None:
                valid = mid_cache.get(previous)
                if (
                    valid
                    or valid is None
                    and self._learn(mid_cache, previous, token, "")
                ):
                    last_token[pos + 1], mid_counts[pos + 1] = (
                        token,
                        mid_counts[start] + 1,
                    )
            if end_cache is not None and not counts[pos]:
                valid = end_cache.get(previous)
                if (
                    valid
                    or valid is None
                    and self._learn(end_cache, previous, token, self._word_end)
                ):
                    counts[pos] = mid_counts[start] + 1
        return counts

    def _learn(
        self, cache: dict[str, bool], previous: str, token: str, eow_suffix: str
    ) -> bool:
        """Check whether `token` can follow `previous`, and cache the result.

        A pair is compatible if and only if its concatenation encodes to the same two tokens.
        """
        self._n_pairs += 1
        if self._n_pairs % _CACHED_PAIRS == 0:
            for _, _, *token_caches in self._tokens.values():
                for token_cache in filter(None, token_caches):
                    token_cache.clear()
        model = self._closed_model if eow_suffix else self._open_model
        encoded = [tok.value for tok in model.tokenize(previous + token)]
        cache[previous] = encoded == [previous, token + eow_suffix][not previous :]
        return cache[previous]

    def _encoded_size(self, normalized: str) -> int:
        return sum(
            len(self._closed_model.tokenize(piece))
            for piece, _ in self._split(normalized)
        )

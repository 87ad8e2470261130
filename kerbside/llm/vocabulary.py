"""Tokenizer file loading, and a per-worker cache that avoids reprocessing repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import binary_array, texts_to_buffers, text_slices

# Word cache capacity per worker. Affects speed and memory usage, but never results.
CACHED_WORDS = 1_000_000
# Each lookup scans the whole cache, so a batch should contain about as many words as the cache.
LOOKUP_BYTES = 6 * 1024**2


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a `tokenizers` JSON file.

    The file is only needed on the driver, and its size depends only on the model.
    """
    return Path(path).read_text(encoding="utf-8")


class WordCache:
    """Converts texts to integer lists word by word, caching results for the most frequent words.

    A word is a run of non-whitespace characters plus its leading whitespace. The supported
    tokenizers never look across these boundaries. `compute` takes a batch of words and returns a
    list of integers for each. Texts must be valid UTF-8.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array | list[list[int]]],
        value_type: pa.DataType,
        capacity: int = CACHED_WORDS,
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._numbers = pa.array([], pa.list_(value_type))
        self._uses = np.zeros(0, np.int64)

    def convert(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened values and per-text offsets for each slice of `texts`."""
        for batch in text_slices(texts, LOOKUP_BYTES):
            data, offsets = texts_to_buffers(texts[batch])
            boundaries = find_word_boundaries(data, offsets)
            cache_indices = self._enter(binary_array(data, boundaries))
            word_offsets = np.searchsorted(boundaries, offsets)
            for rows in text_slices(texts[batch]):
                starts = word_offsets[rows.start : rows.stop + 1]
                results = self._numbers.take(cache_indices[starts[0] : starts[-1]])
                yield results.values.to_numpy(), results.offsets.to_numpy()[
                    starts - starts[0]
                ]
            self._evict()
            # Each lookup replaces the cache arrays, and Arrow's pool would retain the freed memory.
            pa.default_memory_pool().release_unused()

    def _enter(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, computing and inserting entries for cache misses."""
        encoded = words.dictionary_encode()
        # Build the hash table on the batch's distinct words, a much smaller set than the cache.
        matches = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = [
            pa.array(self._compute(misses[chunk].cast(pa.string())), self._numbers.type)
            for chunk in text_slices(misses, 64 * 1024)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._numbers = pa.concat_arrays([self._numbers, *computed])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += np.bincount(encoded.indices)
        return cache_indices[encoded.indices]

    def _evict(self) -> None:
        """Evict the least frequently used words, weighted by size, when over capacity."""
        slots = pc.binary_length(self._words).to_numpy() // 32 + 1
        if slots.sum() > self._capacity:
            order = np.argsort(slots / self._uses)
            retained = np.sort(order[np.cumsum(slots[order]) <= self._capacity])
            self._words, self._numbers = self._words.take(retained), self._numbers.take(
                retained
            )
            self._uses = self._uses[retained]


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces or line feeds that follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    # Detect non-ASCII whitespace by its second-to-last byte. A missed boundary is harmless.
    is_boundary[
        non_ascii[np.isin(data[non_ascii - 1], [0x80, 0x81, 0x9A, 0xA0, 0xC2])] + 1
    ] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

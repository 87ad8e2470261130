"""Executor-side routines for near-duplicate detection: shingling, weighted MinHash and LSH."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from kerbside.llm.arrays import enumerate_runs, mix64, sizes_to_offsets
from kerbside.llm.words import NORMALISATION_TABLE

# Prevents rounding error in summed weights from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9
# Shingles are sampled in blocks small enough to fit in the CPU cache.
_BLOCK_SHINGLES = 128


class Shingles(NamedTuple):
    """Distinct shingle `hashes`, and their sparse `count` per `doc` and `index` into `hashes`."""

    hashes: np.ndarray
    doc: np.ndarray
    index: np.ndarray
    count: np.ndarray


def count_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> Shingles:
    """Count shingles of `size` words in UTF-8 texts. A shorter, non-empty text is one shingle."""
    word_hashes, word_offsets = _word_hashes(data, offsets)
    n_words = np.diff(word_offsets)
    doc, positions = enumerate_runs(
        np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    )
    positions += word_offsets[doc]
    word_hashes = np.pad(word_hashes, (0, size))
    doc_lengths = n_words[doc]
    hashes = np.zeros(len(doc), np.uint64)
    for step in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[positions + step] * (step < doc_lengths)
    hashes, index = np.unique(mix64(hashes), return_inverse=True)
    packed_keys, count = np.unique(doc << 32 | index, return_counts=True)
    return Shingles(hashes, packed_keys >> 32, packed_keys & 0xFFFFFFFF, count)


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and each text's offset into those hashes."""
    normalised = np.insert(
        np.frombuffer(NORMALISATION_TABLE, np.uint8)[data], offsets, ord(" ")
    )
    boundaries = np.flatnonzero(np.diff(normalised != ord(" "))) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_blocks = (ends - starts + 7) >> 3
    word_idx, block_idx = enumerate_runs(n_blocks)
    positions = starts[word_idx] + 8 * block_idx
    blocks = np.ndarray(
        len(normalised), "<u8", np.pad(normalised, (0, 7)), strides=(1,)
    )[positions]
    blocks <<= 8 * np.maximum(positions + 8 - ends[word_idx], 0).astype(np.uint64)
    block_hashes = mix64(mix64(blocks) + block_idx.view(np.uint64))
    hashes = np.add.reduceat(block_hashes, sizes_to_offsets(n_blocks)[:-1])
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def weighted_samples(
    hashes: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a MinHash signature by improved consistent weighted sampling (Ioffe, 2010).

    Each sample matches between two weighted sets with probability equal to their weighted Jaccard
    similarity. The names r, c, beta, t and a follow the paper.
    """
    seeds = mix64(np.arange(1, 5 * n_samples + 1, dtype=np.uint64)).reshape(
        5, 1, n_samples
    )
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(hashes), _BLOCK_SHINGLES):
        block = slice(start, start + _BLOCK_SHINGLES)
        u = _hash_to_uniform(hashes[block, None], seeds)
        r = -np.log(u[0] * u[1])
        c = -np.log(u[2] * u[3])
        beta = u[4]
        t = np.floor(np.log(weights[block, None]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        samples = hashes[block][min_idx] + t[min_idx, sample_idx].astype(np.int64).view(
            np.uint64
        )
        signature = np.where(log_a[min_idx, sample_idx] < min_log_a, samples, signature)
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return signature


def _hash_to_uniform(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Map each hash and seed to a deterministic uniform value strictly between 0 and 1."""
    shift = np.uint64(32)
    bits = (hashes.astype(np.uint32) ^ seeds.astype(np.uint32)) * np.uint32(0x7FEB352D)
    bits ^= bits >> np.uint32(15)
    bits += (hashes >> shift).astype(np.uint32)
    bits *= (seeds >> shift).astype(np.uint32) | np.uint32(1)
    bits ^= bits >> np.uint32(16)
    bits *= np.uint32(0x846CA68B)
    odd = (bits >> np.uint32(8)).view(np.int32) | 1
    return odd.astype(np.float32) * np.float32(2**-24)


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed hash for each LSH band of samples. Different bands get different keys."""
    sample_hashes = mix64(mix64(samples) + np.arange(len(samples), dtype=np.uint64))
    return sample_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def merge_similar_labels(
    labels: np.ndarray,
    probe_mask: np.ndarray,
    total_weights: np.ndarray,
    hashes: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    threshold: float,
) -> np.ndarray:
    """Link probes to similar documents and return the minimum label of each document's component.

    Each document is given as its total weight and the shingles it may share with others. Pairs are
    skipped if they are already connected or have too little shareable weight to reach `threshold`.
    """
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    offsets = sizes_to_offsets(sizes)
    shareable_weights = np.array([w.sum() for w in weights])
    unique_hashes, columns = np.unique(np.concatenate(hashes), return_inverse=True)
    values = np.concatenate(weights)
    labels = labels.copy()
    dense = np.zeros(len(unique_hashes))
    for probe in np.flatnonzero(probe_mask):
        # For an overlap m, the weighted Jaccard similarity is m / (total_a + total_b - m).
        min_overlap = (total_weights + total_weights[probe]) * (
            threshold / (1 + threshold) - TOLERANCE
        )
        can_match = (
            np.minimum(shareable_weights, shareable_weights[probe]) >= min_overlap
        )
        candidates = np.flatnonzero(can_match & (labels != labels[probe]))
        probe_columns = columns[offsets[probe] : offsets[probe + 1]]
        dense[probe_columns] = weights[probe]
        rows, positions = enumerate_runs(sizes[candidates])
        positions += offsets[candidates][rows]
        overlaps = np.bincount(
            rows,
            np.minimum(dense[columns[positions]], values[positions]),
            len(candidates),
        )
        dense[probe_columns] = 0
        to_merge = np.append(
            labels[candidates[overlaps >= min_overlap[candidates]]], labels[probe]
        )
        labels[np.isin(labels, to_merge)] = to_merge.min()
    return labels

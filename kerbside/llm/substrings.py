"""Exact substring deduplication using longest previous factors (LPF) over sorted suffixes.

A suffix array of the whole corpus is too large for one machine, so the work is partitioned such
that matching substrings always land in the same partition:

1. The *anchor* (minimizer) of a `min_bytes`-byte window is the minimum hash of its k-grams. Equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. Anchors are counted across the corpus. A segment with a unique anchor cannot have a match.
3. The remaining segments are shuffled by anchor. Each task sorts their suffixes and finds each
   suffix's longest earlier match from its nearest neighbours with a smaller document id.
4. The matches are shuffled back to their source shards and removed from the documents.

Hashes are only used for partitioning. Every match is found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from kerbside.llm.arrays import (
    batch_bounds,
    binary_array,
    enumerate_runs,
    mix64,
    sizes_to_offsets,
    run_starts,
)
from kerbside.llm.previous_factors import END, longest_previous_factors
from kerbside.llm.shards import (
    PACKETS_SCHEMA,
    SHARD_BYTES,
    ShuffleChannel,
    Shard,
    ShardedCorpus,
    records,
    unpack_totals,
    unpack,
)

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_MATCH_DTYPE = np.dtype([("shard", "i4"), ("start", "u4"), ("length", "u2")])
_MAX_ID = np.iinfo(np.int64).max
# Text is hashed in blocks small enough to fit in the CPU cache.
_BLOCK_BYTES = 32 * 1024


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a lower-id document.

    Matches are computed on the original input and never span documents. A substring repeated within
    one document is kept unless it also occurs in an earlier document.

    Null text is treated as empty. Each input row produces one output row. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Other columns are ignored.

    Returns:
        The id column, `n_bytes`, `removed` (maximal byte ranges, end exclusive), `kept` (the
        remaining bytes) and `text` (`kept` decoded, with U+FFFD for partially removed characters).
    """
    if not 1 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 1 to 1000")
    corpus = ShardedCorpus(docs, id_column, text_column, shard_bytes)
    search = _SubstringSearch(min_bytes, corpus.n_shards, shard_bytes)

    def find_matches(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return search.match_segments(key[0].as_py(), batches)

    anchor_totals = corpus.count_keys(search.count_anchors)
    segments = search.outward.route(
        corpus.deliver(anchor_totals, search.send_segments, PACKETS_SCHEMA)
    )
    matches = search.homeward.route(segments.applyInArrow(find_matches, PACKETS_SCHEMA))
    deduped = corpus.deliver(
        matches, _remove_matched_ranges, _RESULT_SCHEMA
    ).withColumnRenamed("doc_id", id_column)
    return deduped.withColumn("text", make_valid_utf8(col("kept").cast("string")))


class _SubstringSearch:
    """Executor-side stages of the substring search and their shared size settings."""

    def __init__(self, min_bytes: int, n_shards: int, shard_bytes: int) -> None:
        self.min_bytes = min_bytes
        self.n_shards = n_shards
        # Longer anchors are less likely to repeat by chance, but produce shorter segments.
        self.anchor_bytes = max(1, min_bytes * 3 // 5)
        self.most_windows = min_bytes - self.anchor_bytes + 1
        self.width = min_bytes + self.most_windows
        self.layout = np.dtype(
            [
                *_MATCH_DTYPE.descr,
                ("key", "u8"),
                ("doc_id", "i8"),
                ("bytes", "u1", (self.width,)),
            ]
        )
        self.outward = ShuffleChannel(self.layout, n_shards)
        self.homeward = ShuffleChannel(_MATCH_DTYPE, n_shards)
        self.suffixes_at_once = max(1, 2 * shard_bytes // self.width)
        self.hot_count = max(2, self.suffixes_at_once // self.most_windows)

    def count_anchors(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct anchors and the segment count for each."""
        return np.unique(self._segments(shard)[0], return_counts=True)

    def send_segments(self, shard: Shard, anchor_totals: pa.Table) -> pa.Table:
        """Pack candidate duplicate segments for the shuffle by anchor.

        Duplicates within the shard are matched map-side, so even the most frequent passage is sent
        only once. To limit skew, segments with a hot anchor are split into individual windows and
        partitioned by a hash of the whole window.
        """
        keys, starts, lengths = self._segments(shard)
        order = np.argsort(keys)
        group_starts = run_starts(keys[order])
        totals = unpack_totals(anchor_totals)
        hot_keys = keys[order[group_starts[totals > self.hot_count]]]
        candidates = order[
            np.repeat(totals > 1, np.diff(group_starts, append=len(order)))
        ]

        byte_windows = sliding_window_view(
            np.pad(shard.data, (0, self.width)), self.width
        )
        doc_ids = shard.ids.fill_null(_MAX_ID).to_numpy()
        to_send = [np.empty(0, self.layout)]
        matches = [np.empty(0, _MATCH_DTYPE)]
        for batch_start in range(0, len(candidates), self.suffixes_at_once):
            indices = candidates[batch_start : batch_start + self.suffixes_at_once]
            segments = records(
                self.layout,
                key=keys[indices],
                shard=shard.number,
                start=starts[indices],
                length=lengths[indices],
                doc_id=doc_ids[
                    np.searchsorted(shard.offsets, starts[indices], "right") - 1
                ],
                bytes=_terminate_rows(byte_windows[starts[indices]], lengths[indices]),
            )
            segments = self._without_copies(segments, matches)
            is_hot = np.isin(segments["key"], hot_keys)
            to_send.append(segments.compress(~is_hot))
            to_send.extend(self._single_windows(segments.compress(is_hot), matches))
        outgoing = self.outward.pack(shard.number, np.concatenate(to_send))
        local_matches = self.homeward.pack(
            shard.number, np.concatenate(matches), held=True
        )
        return pa.concat_tables([outgoing, local_matches])

    def match_segments(
        self, task_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find matches among one task's segments and pack them for their source shards."""
        segments, matches = np.empty(0, self.layout), []
        capacity = self.suffixes_at_once
        for batch in batches:
            resolved = batch.filter(batch["held"])
            yield resolved.drop_columns("held").append_column(
                "held", pc.invert(resolved["held"])
            )
            incoming = unpack(batch.filter(pc.invert(batch["held"])), self.layout)
            segments = np.concatenate([segments, incoming])
            if len(segments) > 2 * capacity:
                segments = self._without_copies(segments, matches)
                capacity = max(capacity, len(segments))
        for candidates in self._contested(self._without_copies(segments, matches)):
            suffixes = self._suffixes(candidates)
            matches.append(
                _build_match_records(suffixes, self._previous_factors(suffixes))
            )
        yield from self.homeward.pack(task_id, np.concatenate(matches)).to_batches()

    def _segments(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor key, start offset and length of every segment in a shard."""
        sizes = np.diff(shard.offsets)
        n_windows = np.maximum(sizes - self.min_bytes + 1, 0)
        in_bounds = _alternating_mask(
            np.column_stack([n_windows, sizes - n_windows]).ravel()
        )
        results = [
            (np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint16))
        ]
        for block_start in range(0, len(shard.data) - self.min_bytes + 1, _BLOCK_BYTES):
            block = shard.data[
                block_start : block_start + _BLOCK_BYTES + self.min_bytes - 1
            ]
            anchors = _rolling_min(
                _rolling_hashes(block, self.anchor_bytes), self.most_windows
            )
            # Zero marks windows that cross a document boundary.
            anchors = (anchors | np.uint64(1)) * in_bounds[
                block_start : block_start + len(anchors)
            ]
            starts = run_starts(anchors)
            run_lengths = np.diff(starts, append=len(anchors)) * (anchors[starts] > 0)
            # Periodic text can repeat one anchor indefinitely, so split long runs into chunks.
            run, chunk = enumerate_runs(-(-run_lengths // self.most_windows))
            shifts = chunk * self.most_windows
            lengths = (
                np.minimum(run_lengths[run] - shifts, self.most_windows)
                + self.min_bytes
                - 1
            )
            offsets = (block_start + starts[run] + shifts).astype(np.uint32)
            results.append(
                (self._keys(anchors[starts[run]]), offsets, lengths.astype(np.uint16))
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Mix hashes and truncate to the partition bits plus 32. Collisions only cost time."""
        unused_bits = np.uint64(32 - self.n_shards.bit_length())
        return mix64(hashes) >> unused_bits << unused_bits

    def _previous_factors(self, suffixes: np.ndarray) -> np.ndarray:
        return longest_previous_factors(
            suffixes["bytes"], suffixes["doc_id"], self.min_bytes
        )

    def _without_copies(
        self, segments: np.ndarray, matches: list[np.ndarray]
    ) -> np.ndarray:
        """Drop segments that match an earlier document in full and record them in `matches`.

        Only one suffix per segment is sorted. Dropping a duplicate is safe because anything that
        matches it also matches the original.
        """
        match_lengths = self._previous_factors(segments)
        is_duplicate = match_lengths == segments["length"]
        matches.append(_build_match_records(segments, match_lengths * is_duplicate))
        return segments.compress(~is_duplicate)

    def _single_windows(
        self, segments: np.ndarray, matches: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        for start, end in batch_bounds(
            self._n_windows(segments), self.suffixes_at_once
        ):
            windows = self._suffixes(segments[start:end])
            windows["length"] = self.min_bytes
            windows["bytes"][:, self.min_bytes :] = END
            multipliers = mix64(np.arange(1, self.width + 1, dtype=np.uint64))
            windows["key"] = self._keys(
                np.einsum("ij,j->i", windows["bytes"], multipliers)
            )
            yield self._without_copies(windows, matches)

    def _contested(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of segments whose anchor occurs in multiple documents.

        Segments with the same anchor are never split across batches.
        """
        if not len(segments):
            return
        order = np.argsort(segments["key"])
        group_starts = run_starts(segments["key"][order])
        ids = segments["doc_id"][order]
        is_shared = np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(
            ids, group_starts
        )
        sizes = np.diff(group_starts, append=len(order))
        n_suffixes = np.add.reduceat(self._n_windows(segments)[order], group_starts)[
            is_shared
        ]
        order = order[np.repeat(is_shared, sizes)]
        offsets = sizes_to_offsets(sizes[is_shared])
        for start, end in batch_bounds(n_suffixes, self.suffixes_at_once):
            yield segments.take(order[offsets[start] : offsets[end]])

    def _n_windows(self, segments: np.ndarray) -> np.ndarray:
        return segments["length"].astype(np.int64) - self.min_bytes + 1

    def _suffixes(self, segments: np.ndarray) -> np.ndarray:
        """Expand segments into all their suffixes of at least `min_bytes` bytes."""
        indices, shifts = enumerate_runs(self._n_windows(segments))
        padded = np.pad(
            segments["bytes"], [(0, 0), (0, self.most_windows)], constant_values=END
        )
        suffixes = segments.take(indices)
        suffixes["start"] = suffixes["start"] + shifts
        suffixes["length"] = suffixes["length"] - shifts
        suffixes["bytes"] = sliding_window_view(padded, self.width, axis=1)[
            indices, shifts
        ]
        return suffixes


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _terminate_rows(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    rows[np.arange(rows.shape[1], dtype=lengths.dtype) >= lengths[:, None]] = END
    return rows


def _alternating_mask(run_lengths: np.ndarray) -> np.ndarray:
    """Build a boolean mask of alternating runs, starting with True."""
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)


def _build_match_records(suffixes: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
    matched = np.flatnonzero(match_lengths)
    shards = suffixes["shard"][matched]
    starts = suffixes["start"][matched]
    return records(
        _MATCH_DTYPE, shard=shards, start=starts, length=match_lengths[matched]
    )


def _remove_matched_ranges(shard: Shard, packets: pa.Table) -> pa.Table:
    """Merge a shard's matches into maximal byte ranges and remove them from its documents."""
    matches = unpack(packets, _MATCH_DTYPE)
    matches = matches.take(np.argsort(matches["start"]))
    starts = matches["start"].astype(np.int64)
    ends = np.maximum.accumulate(starts + matches["length"])
    doc_idx = np.searchsorted(shard.offsets, starts, "right") - 1
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    doc_idx = doc_idx[is_start]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(shard.data)]]
    )
    retained = shard.data[_alternating_mask(np.diff(boundaries))]
    range_offsets = np.searchsorted(doc_idx, np.arange(len(shard.offsets)))
    doc_starts = shard.offsets[doc_idx]
    ranges = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": shard.ids,
            "n_bytes": np.diff(shard.offsets),
            "removed": pa.ListArray.from_arrays(
                pa.array(range_offsets, pa.int32()), ranges
            ),
            "kept": binary_array(
                retained, shard.offsets - sizes_to_offsets(ends - starts)[range_offsets]
            ),
        }
    )

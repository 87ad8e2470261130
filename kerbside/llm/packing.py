"""Bin packing of tokenised documents into as few training sequences as possible, with minimal splits.

Spark computes a histogram of piece lengths, `packing_plan` builds a packing plan from it, and each
piece is assigned a slot in the plan by its rank among the pieces of the same length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from kerbside.llm.arrays import (
    binary_array,
    texts_to_buffers,
    enumerate_runs,
    sizes_to_offsets,
)
from kerbside.llm.packing_plan import BinBatch, plan_bins
from kerbside.llm.vocabulary import WordCache, read_tokenizer, find_word_boundaries
from kerbside.llm.workers import WorkerCache
from kerbside.operators.ranking import with_position
from kerbside.sources.scratch import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = ("length", "first", "end", "each", "first_sequence", "first_offset")
# Covers the whitespace edge cases that tokenizers handle differently.
_TOKENIZER_PROBE_TEXT = "It's  a test,\n\n \tof 12 <|endoftext|> words \n"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `eos_token_id`, and split it only if it exceeds `capacity`.

    Every piece except a document's first has exactly `capacity` tokens. Null text is treated as
    empty and yields a one-token piece. Duplicate rows produce duplicate pieces, and other columns
    are ignored. Requires a byte-level tokenizer.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
        encoded as little-endian unsigned 32-bit integers.
    """
    definition = read_tokenizer(tokenizer_path)
    per_word_ids, _ = next(
        _build_word_cache(definition).convert(pa.array([_TOKENIZER_PROBE_TEXT]))
    )
    if (
        per_word_ids.tolist()
        != _load_tokenizer(definition)
        .encode(_TOKENIZER_PROBE_TEXT, add_special_tokens=False)
        .ids
    ):
        raise ValueError(
            "packing needs a byte-level tokenizer whose tokens stay within words"
        )
    cache = WorkerCache(docs.sparkSession, _build_word_cache, definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids, offsets in cache.get().convert(batch["text"]):
                doc_lengths = np.diff(offsets).astype(np.int64) + 1
                yield _pieces(
                    doc_ids,
                    np.insert(token_ids, offsets[1:], eos_token_id),
                    doc_lengths,
                    capacity,
                )
                doc_ids = doc_ids[len(doc_lengths) :]

    rows = docs.select(col(id_column).cast("long"), make_valid_utf8(text_column))
    return rows.toDF("doc_id", "text").mapInArrow(tokenize_batches, PIECES_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int = 1024,
    n_groups: int = 256,
    small_thresholds: Sequence[float] = (1 / 5, 1 / 4, 1 / 3),
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps.

    `pieces` must have a `length` from 1 to `capacity`; other values or nulls raise a ValueError.
    Other columns are passed through and break ties between pieces of equal length, so the result is
    deterministic. Duplicate rows each get a slot. Output columns overwrite any of the same name.

    See `packing_plan.plan_bins` for the last two arguments. The best cutoff between small and large
    pieces depends on the length distribution, so all `small_thresholds` are tried and the best is used.
    """
    row = struct("*").alias("row")
    rows = materialize(pieces.drop("sequence_id", "offset").select("length", row))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    plans = (
        plan_bins(histogram, capacity, n_groups, threshold)
        for threshold in small_thresholds
    )
    slots = _build_slot_table(
        min(plans, key=lambda batches: sum(batch.count for batch in batches))
    )

    slot_index_sql = "(position - 1 - first)"
    ranked = with_position(
        rows.withColumn("tie", xxhash64("row")), ["tie"], by=["length"]
    )
    joined = ranked.join(broadcast(rows.sparkSession.createDataFrame(slots)), "length")
    return joined.filter("position > first AND position <= end").select(
        "row.*",
        expr(f"first_sequence + {slot_index_sql} DIV each").alias("sequence_id"),
        expr(f"first_offset + {slot_index_sql} % each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            expr("aggregate(parts.ids, X'', (ids, more) -> ids || more)").alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    # Each Spark task has one core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_cache(definition: str) -> WordCache:
    tokenizer = _load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab()
    token_sizes = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(np.int64)

    def encode(words: pa.Array) -> pa.Array:
        """Encode words, concatenating those whose boundaries are preserved to halve encoding time."""
        data, offsets = texts_to_buffers(words)
        split_offsets = np.setdiff1d(offsets, find_word_boundaries(data, offsets[:0]))
        texts = binary_array(data, split_offsets).cast(pa.string()).to_pylist()
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(token_sizes[ids]), offsets
        ).clip(max=len(ids))
        return pa.ListArray.from_arrays(token_offsets, ids)

    return WordCache(encode, pa.uint32())


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_index, piece_index = enumerate_runs(-(-doc_lengths // capacity))
    ends = (doc_lengths[doc_index] - 1) % capacity + 1 + piece_index * capacity
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(
                token_ids.astype("<u4").view(np.uint8),
                4 * sizes_to_offsets(ends - starts),
            ),
        }
    )


def _build_slot_table(batches: Sequence[BinBatch]) -> pa.Table:
    """Build a lookup table that places pieces of a `length` ranked `first` to `end`, `each` per sequence.

    Each length and configuration splits only a few batches, so the capacity bounds the table size.
    """
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for batch in batches:
        offset = 0
        for length, group in groupby(sorted(batch.lengths, reverse=True)):
            per_sequence = len(list(group))
            start = assigned_counts[length]
            assigned_counts[length] += per_sequence * batch.count
            slots.append(
                (
                    length,
                    start,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += batch.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T), _SLOT_FIELDS
    )

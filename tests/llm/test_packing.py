"""Test that packing preserves document tokens exactly and uses a near-minimal sequence count."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.llm.packing import assemble_sequences, tokenize_and_split, pack
from kerbside.llm.packing_plan import plan_bins
from kerbside.llm.vocabulary import resolve_tokenizer_path
from tests.comparison import assert_rows, assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_adversarial_text,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def n_bins(histogram, capacity, n_groups=128, small_share=1 / 8):
    """Return the planned bin count after checking that the plan packs exactly the given items."""
    batches = plan_bins(histogram, capacity, n_groups, small_share)
    packed_counts = Counter()
    for batch in batches:
        assert batch.lengths and batch.count > 0
        assert capacity - sum(batch.lengths) == batch.free >= 0
        for length in batch.lengths:
            packed_counts[length] += batch.count
    assert packed_counts == histogram
    return sum(batch.count for batch in batches)


def assert_gapless(chunks, capacity):
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_valid_for_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 10, 100])
    max_count = rng.choice([1, 5, 10**11])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randrange(40))
    }
    bin_count = n_bins(
        histogram, capacity, rng.choice([1, 7, 128]), rng.choice([0, 0.125, 0.5, 1])
    )
    assert (
        bin_count
        <= 2 * sum(length * n for length, n in histogram.items()) / capacity + 1
    )


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    scale = 10**9
    assert (
        n_bins({51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}, 100, 5)
        == 9 * scale
    )


def test_padding_is_under_one_percent_for_realistic_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 200_000).astype(int) % 1024 + 1
    )
    assert n_bins(Counter(lengths.tolist()), 1024) < 1.01 * lengths.sum() / 1024


def test_chunks_match_reference_token_ids(spark, path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_adversarial_text(rng, rng.randrange(40)) for _ in range(1500)),
    ]
    texts += [" a" * 63, " a" * 64, " a" * 127, generate_prose(rng, 30_000)]
    rows = [*enumerate(texts), (4, "one"), (None, "one")]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(token_ids), 0, -64))[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            chunk_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            expected.append((doc_id, chunk_idx, start, end - start, chunk_bytes))
    assert_rows(
        tokenize_and_split(
            with_conflicting_columns(documents(spark, rows)), path, 2, 64
        ),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_assembled_sequences_match_layout(request, session, path):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    rows = [(i, generate_prose(rng, rng.randrange(40))) for i in range(400)] + [
        (7, "the same row")
    ] * 200
    packed_df = pack(tokenize_and_split(documents(spark, rows), path, 2, 64), 64)
    chunks = packed_df.collect()
    assert_gapless(chunks, 64)
    assert sum(chunk.piece == 0 for chunk in chunks) == len(rows)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_layout_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr("id", "id * id % 9 + 1 AS length")
    assert_same_table(pack(chunks_df, 10), pack(chunks_df.repartition(5), 10))


def test_empty_input_conflicting_columns_and_invalid_arguments(spark, path):
    assert pack(tokenize_and_split(documents(spark, []), path, 2)).count() == 0
    chunks_df = (
        with_conflicting_columns(spark.range(3))
        .drop("length")
        .selectExpr("*", "4 AS length")
    )
    packed_df = pack(chunks_df, 8).select("position", "row", "offset")
    assert_rows(packed_df, [("mine", "mine", offset) for offset in (0, 0, 4)])
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"), 2
        )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(0,), (9,), (None,), (8,)], "length long"), 8)

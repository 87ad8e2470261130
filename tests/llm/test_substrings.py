"""Test substring deduplication and the longest previous factor (LPF) array against brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from kerbside.llm.previous_factors import END, longest_previous_factors
from kerbside.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def deduplicate_substrings_brute_force(rows, min_bytes):
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, data in sorted(ranked_texts):
        for i in range(len(data) - min_bytes + 1):
            first_rank.setdefault(data[i : i + min_bytes], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if first_rank[data[i : i + min_bytes]] < rank:
                removal_mask[i : i + min_bytes] = b"\x01" * min_bytes
        ranges = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield doc_id, len(data), ranges, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_brute_force(docs, rows, min_bytes=50, **options):
    results = remove_repeated_substrings(docs, min_bytes, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_substrings_brute_force(rows, min_bytes), key=repr
    )


@pytest.mark.parametrize("seed", range(20))
def test_longest_previous_factors_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(0, 200))
    min_length = int(rng.integers(1, 4))
    suffixes = rng.integers(0, 1 + seed % 3, (n, 7)).astype(np.uint8)
    suffixes[np.arange(7) >= rng.integers(1, 7, (n, 1))] = END
    doc_ids = rng.integers(-5, 5 + seed**2, n)
    matches = (suffixes[:, None] == suffixes[None]) & (suffixes[:, None] != END)
    max_lcp = (matches.argmin(axis=2) * (doc_ids[None] < doc_ids[:, None])).max(
        axis=1, initial=0
    )
    expected = np.where(max_lcp >= min_length, max_lcp, 0)
    assert (
        longest_previous_factors(suffixes, doc_ids, min_length).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize(
    ("shard_bytes", "fan_out"), [(4096, 4), (4096, 100), (2**23, 100)]
)
def test_duplicates_frequent_passages_and_edge_case_rows(
    spark, monkeypatch, shard_bytes, fan_out
):
    monkeypatch.setattr("kerbside.llm.shards.FAN_OUT", fan_out)
    rng = random.Random(1)
    original = generate_prose(rng, 300)
    passage = generate_prose(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 50,
        original,
        original,
        passage * 3,
    ]
    texts += [replace_random_words(rng, original, 20) for _ in range(10)]
    excerpts = [passage[: rng.randrange(200)] for _ in range(200)]
    texts += [
        f"{generate_prose(rng, 9)} {excerpt} {generate_prose(rng, 9)}"
        for excerpt in excerpts
    ]
    rng.shuffle(texts)
    duplicate = generate_prose(rng, 40)
    rows = [
        *enumerate(texts, -20),
        (900, duplicate),
        (900, duplicate),
        (900, original),
        (None, duplicate),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=shard_bytes)


@pytest.mark.parametrize("size", [1, 7, 16])
def test_highly_repetitive_texts_over_binary_alphabet(spark, size):
    rng = random.Random(size)
    rows = [(i, "".join(rng.choices("a\x00", k=rng.randrange(400)))) for i in range(60)]
    assert_matches_brute_force(documents(spark, rows), rows, size, shard_bytes=2048)


def test_very_long_texts(spark):
    rng = random.Random(2)
    text = generate_prose(rng, 40_000)
    rows = [
        (1, text),
        (2, replace_random_words(rng, text, 3000)),
        (3, "ab" * 100_000),
        (4, "ba" * 100_000),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, shard_bytes=65536)


def test_splitting_multibyte_character_yields_valid_text(spark):
    docs = documents(spark, [(1, "abcé"), (2, "abcè!")])
    result = remove_repeated_substrings(docs, 4).filter("doc_id = 2").first()
    assert (bytes(result.kept), result.text) == (b"\xa8!", "\ufffd!")


def test_empty_input_and_conflicting_columns(spark):
    assert_matches_brute_force(documents(spark, []), [])
    rows = [(1, "y" * 60), (2, "y" * 70), (3, None)]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, rows)), rows)

"""Test that prefix token counts match tokenizing each prefix independently."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbside.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    tokens_in_prefix,
    with_prefix_counts,
)
from kerbside.llm.vocabulary import WordCache, read_tokenizer, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_adversarial_text,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_for_adversarial_texts_with_frequent_cache_eviction(path, count):
    counter = PrefixCounter(read_tokenizer(path))
    rng = random.Random(1)
    cache = WordCache(
        lambda words: list(map(counter.changes, words.to_pylist())), pa.int16(), 20
    )
    for _ in range(1500):
        text = generate_adversarial_text(rng, rng.randrange(12))
        ((deltas, _),) = cache.convert(pa.array([text]))
        expected = [count(text[: n + 1]) for n in range(len(text))]
        assert deltas.cumsum().tolist() == expected, ascii(text)


def test_total_counts_for_edge_case_duplicate_and_very_long_rows(spark, path, count):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 300_000),
        generate_prose(rng, 20_000).replace(" ", ""),
        "one",
        "one",
    ]
    rows = [(i // 2, text) for i, text in enumerate(texts)]
    result_df = with_prefix_counts(documents(spark, rows), path)
    assert_rows(
        result_df.selectExpr("doc_id", "n_tokens", "size(prefix_tokens)"),
        [(doc_id, count(text), len(text or "") + 1) for doc_id, text in rows],
    )


def test_token_budget_lookups_use_stored_prefix_counts(spark, path, count):
    text = "An extraordinarily unbelievable 🙂 misunderstanding"
    counts = [count(text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    budgets = range(-1, 12)
    prefix_lengths = [0, 9, 18, 10**10]
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), path)
    result_df = counts_df.select(
        *map(longest_prefix_within, budgets), *map(tokens_in_prefix, prefix_lengths)
    )
    max_lengths = [
        max((i for i, n in enumerate(counts) if n <= b), default=None) for b in budgets
    ]
    assert list(result_df.first()) == max_lengths + [
        count(text[:length]) for length in prefix_lengths
    ]


def test_empty_input_conflicting_columns_and_unsupported_tokenizer(spark, path):
    assert with_prefix_counts(documents(spark, []), path).count() == 0
    docs = with_conflicting_columns(documents(spark, [(None, None)]))
    docs = docs.withColumnRenamed("ids", "N_TOKENS")
    result_df = with_prefix_counts(docs, path).select(
        "n_tokens", "prefix_tokens", "count"
    )
    assert_rows(result_df, [(0, [0], "mine")])
    with pytest.raises(ValueError, match="word ends"):
        with_prefix_counts(docs, resolve_tokenizer_path("byte_bpe_50k.json"))

"""Test decontamination against a brute-force reference. All questions and answers are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from kerbside.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        n = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("automaton_bytes", [300, 2**19])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_noise(n):
        return "".join(rng.choices(["a ", "A,", "b\n", "é ", "É_", "ab-"], k=n))

    items = [
        *((i, generate_noise(rng.randrange(4, 25))) for i in range(20)),
        (7, "one"),
        (7, "one"),
    ]
    items += [(None, "la la"), (30, None), (31, "?!")]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + [generate_noise(rng.randrange(200)) for _ in range(100)]
        ),
        (4, "one"),
    ]
    rows += [(None, f"{generate_prose(rng, 30_000)} {items[3][1]}")]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        6,
        automaton_bytes=automaton_bytes,
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (doc_id, *find_contamination_brute_force(text, items, 6))
            for doc_id, text in rows
        ],
    )


def test_hit_offsets_refer_to_original_text(spark):
    item = "q1", "Who keeps bees?", "Old Zoë"
    benchmark_df = spark.createDataFrame([item], ["key", "asked", "answer"])
    text = "🙂🙂 -- WHO,  keeps\nbees!? Not bold Zoë, but (old Zoë)."
    result = find_contamination(
        documents(spark, [(1, text)]),
        benchmark_df,
        item_column="key",
        item_texts=["asked", "answer"],
    ).first()
    assert [text[hit.start : hit.end] for hit in result.hits] == [
        "WHO,  keeps\nbees",
        "old Zoë",
    ]
    assert [(hit.first_word, hit.end_word) for hit in result.hits] == [(1, 4), (8, 10)]
    assert result.item_ids == ["q1"]


def test_empty_input_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a leak"), (2, "clean"), (3, None)])
    )
    benchmark_df = benchmark(spark, [(1, "Leak")])
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3
    assert (
        drop_contaminated(docs, benchmark_df).collect()
        == docs.filter("doc_id > 1").collect()
    )
    result_df = find_contamination(docs, with_conflicting_columns(benchmark_df)).select(
        "n_words", "found", "row"
    )
    assert_rows(result_df, [(n, "mine", "mine") for n in (2, 1, 0)])

"""Test quality rules against hand-computed and brute-force counts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from kerbside.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_quality_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randrange(300))) for _ in range(150)
    ]
    long_text = generate_prose(rng, 60_000) + " a b c d e" * 2
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, long_text]),
        (0, None),
        (None, "a a a a a a"),
    ]
    result_df = assess_quality(documents(spark, rows)).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        result_df, [(doc_id, *compute_quality_counts(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_only_targeted_documents(spark):
    rng = random.Random(2)
    words = generate_prose(rng, 60).split()
    lines = [generate_prose(rng, 12) for _ in range(6)]
    # Synthetic texts, each deliberately corrupted to fail one rule.
    texts_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_wording": " ".join(words + words[:20]),
        "odd_word_length": " ".join(word * 5 for word in words[:20]),
        "symbols": " ".join(words) + " #######",
        "no_stop_words": " ".join(f"{word}s" for word in words),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "mostly_digits": " ".join(str(n) for n in range(1000, 1020)),
        "repeated_lines": "\n".join(f"{line}\nyes\nyes\nno" for line in lines),
        "only_bullets": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    docs = documents(spark, enumerate([*texts_by_rule.values(), "\n".join(lines)]))
    results = (
        assess_quality(docs).orderBy("doc_id").select("failed_rules", "kept").collect()
    )
    assert list(map(tuple, results)) == [
        *(([name], False) for name in texts_by_rule),
        ([], True),
    ]


def test_threshold_is_inclusive(spark):
    ngram = "a1 b1 c1 d1 the "
    unique_words = [f"word{chr(97 + i % 26)}{i}" for i in range(40)]
    texts = [ngram + " ".join(unique_words[:n]) + f" {ngram}" for n in (40, 39)]
    result_df = assess_quality(documents(spark, enumerate(texts)))
    expected = [(50, 10, True), (49, 10, False)]
    assert_rows(result_df.select("n_words", "n_repeat_words", "kept"), expected)


def test_skips_stop_word_rule_for_unsupported_languages(spark):
    text = " ".join(f"sana{i}a" for i in range(60))
    docs = spark.createDataFrame(
        [(text, "fi"), (text, "en"), (text, None)], ["text", "lang"]
    )
    result_df = assess_quality(docs, language_column="lang").select("lang", "kept")
    assert_rows(result_df, [("fi", True), ("en", False), (None, False)])


def test_supports_custom_rules(spark):
    docs = documents(spark, enumerate(["a", "a b", "a b c", None]))
    assert_rows(
        filter_by_quality(docs, rules=[QualityRule("size", "n_words", 2, 2)]),
        [(1, "a b")],
    )
    assert filter_by_quality(docs, rules=[]).count() == 4
    with pytest.raises(ValueError, match="needs one of the measures"):
        assess_quality(docs, [QualityRule("typo", "n_wrods", least=1)])


def test_empty_input_and_conflicting_columns(spark):
    assert assess_quality(documents(spark, [])).count() == 0
    docs = with_conflicting_columns(
        documents(spark, [(1, generate_prose(random.Random(3), 30)), (2, "")])
    )
    result_df = assess_quality(docs).select("n_words", "kept", "row", "`a.b`")
    assert_rows(result_df, [(30, True, "mine", "mine"), (0, False, "mine", "mine")])
    assert filter_by_quality(docs).collect() == docs.filter("doc_id = 1").collect()


def test_filter_avoids_shuffles_and_python_udfs_and_splits_text_once(spark, sample_dir):
    plan = get_physical_plan(
        filter_by_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(") == 1

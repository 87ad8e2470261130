"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kerbside.llm.expressions import let, null_to_empty, expand_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Length, in words, of the n-grams used to detect repetition within a text.
REPEAT_WINDOW = 5

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have",
    "de": "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als",
    "es": "de la que el en y los las se del un por con no una su para es al lo",
    "fr": "de la le et les en des un du une que est pour par dans avec qui pas sur au",
}

# Maps each ratio to its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds on a count or ratio, applied to texts of at least `from_words` words."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_wording", "repeat_word_ratio", most=0.2),
    QualityRule("odd_word_length", "mean_word_length", least=2, most=15),
    QualityRule("symbols", "symbol_ratio", most=0.1),
    QualityRule("no_stop_words", "stop_word_ratio", least=0.02, from_words=50),
    QualityRule("doubled_words", "doubled_word_ratio", most=0.35),
    QualityRule("shouting", "capital_ratio", most=0.5),
    QualityRule("mostly_digits", "digit_ratio", most=0.6),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("only_bullets", "bullet_line_ratio", most=0.9, from_words=50),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    language_column: str | None = None,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `_compute_text_counts` counts, `RATIOS`, `failed_rules` (in rule order) and `kept`.

    Each row is evaluated independently on its full text, without a shuffle. Null text is treated
    as empty. A null metric never fails a rule: this covers ratios with a zero denominator, and stop
    word metrics when `language_column` names a language with no stop word list. Added columns
    overwrite existing columns of the same name.
    """
    is_supported = lit(True)
    if language_column:
        is_supported = coalesce(
            col(language_column).isin(list(stop_words)), is_supported
        )
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )
    text = null_to_empty(text_column)
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        parts,
        lambda p: _compute_text_counts(
            text, p["words"], p["lines"], all_stop_words, is_supported
        ),
    )
    names = docs.select(counts).schema[0].dataType.names
    return expand_struct(
        docs, let(counts, lambda c: _evaluate_rules({n: c[n] for n in names}, rules))
    )


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `assess_quality` with these options, with columns unchanged."""
    input_columns = [options.get("text_column", "text"), options.get("language_column")]
    input_df = docs.select(*filter(None, input_columns), struct("*").alias("_row"))
    return assess_quality(input_df, **options).filter("kept").select("_row.*")


def _compute_text_counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Sequence[str],
    is_supported: Column,
) -> Column:
    """Return a struct of word, character and line counts. Lines without words are not counted."""
    n_stop_words = size(F.filter(words, lambda word: lower(word).isin(stop_words)))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_stop_words": when(is_supported, n_stop_words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, including its first occurrence."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + i) for i in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("wording"), start.alias("start")
        )

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + step)["wording"] for step in (-1, 1)
            )
            return (entry["wording"] == prev_ngram) | (entry["wording"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(offsets: Column) -> Column:
        deltas = transform(
            offsets, lambda pos, i: F.least(pos - get(offsets, i - 1), ngram_size)
        )
        return aggregate(deltas, lit(0), lambda total, n: total + n)

    ngram_size = lit(REPEAT_WINDOW)
    # Fast path: most texts have no repeats, so skip sorting the n-grams if all hashes are distinct.
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_entry)), find_repeats),
                count_covered,
            )
        )
    )


def _evaluate_rules(
    counts: Mapping[str, Column], rules: Sequence[QualityRule]
) -> Column:
    """Evaluate the rules and return a struct of the counts, ratios, `failed_rules` and `kept`."""
    ratios = {name: try_divide(counts[a], counts[b]) for name, (a, b) in RATIOS.items()}
    metrics = {**counts, **ratios}
    violations = []
    for rule in rules:
        if rule.measure not in metrics:
            raise ValueError(
                f"rule {rule.name!r} needs one of the measures {list(metrics)}"
            )
        in_bounds = metrics[rule.measure].between(lit(rule.least), lit(rule.most))
        violations.append(
            when(~in_bounds & (counts["n_words"] >= rule.from_words), rule.name)
        )
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    columns = {**metrics, "failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    return struct(*(column.alias(name) for name, column in columns.items()))

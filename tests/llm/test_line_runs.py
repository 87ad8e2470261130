"""Test the suffix array, LCP array and line deduplication against brute-force references."""

from __future__ import annotations

import math
import os
import random

import pytest

from kerbside.llm.line_runs import remove_repeated_lines
from kerbside.llm.suffix_array import build_suffix_array, with_lcp
from tests.comparison import assert_rows
from tests.llm.corpora import documents, with_conflicting_columns


def deduplicate_line_runs_brute_force(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(lines), len(removed_indices)


def test_suffix_ranks_and_lcp_match_brute_force(large_scale):
    rng = random.Random(1)
    sequences = [rng.choices(range(2), k=rng.randrange(1, 12)) for _ in range(30)] + [
        [0] * 14
    ] * 2
    sorted_suffixes = sorted(
        ((*symbols[offset:], -1 - seq_id), seq_id, offset)
        for seq_id, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    )
    expected = [
        (
            seq_id,
            offset,
            rank,
            rank and len(os.path.commonprefix([suffix, sorted_suffixes[rank - 1][0]])),
        )
        for rank, (suffix, seq_id, offset) in enumerate(sorted_suffixes)
    ]
    sequences_df = large_scale.createDataFrame(
        enumerate(sequences), "sequence long, symbols array<long>"
    )
    assert_rows(with_lcp(build_suffix_array(sequences_df), sequences_df), expected)


@pytest.mark.parametrize(
    ("session", "min_lines", "min_chars"),
    [("spark", 5, 12), ("spark", 1, 99), ("large_scale", 3, 9)],
)
def test_line_deduplication_matches_brute_force(request, session, min_lines, min_chars):
    spark = request.getfixturevalue(session)
    rng = random.Random(min_lines)
    common_lines = ["}", "x", "four", "a hot line", "another long line"]

    def generate_line():
        return (
            rng.choice(common_lines) if rng.random() < 0.85 else f"own {rng.random()}"
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 14)))
        for _ in range(120)
    ]
    texts += [*texts[:20], *[texts[0]] * 60, "\n".join(["y"] * 15)]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5), (None, texts[0])]
    result_df = remove_repeated_lines(documents(spark, rows), min_lines, min_chars)
    assert_rows(
        result_df, deduplicate_line_runs_brute_force(rows, min_lines, min_chars)
    )


def test_defaults_remove_short_duplicate_runs_regardless_of_document_frequency(spark):
    rows = [(n, f"own {n}\nShare this page\nend {n}") for n in range(12)]
    rows += [
        (12, "Home\nMenu\na\n}"),
        (13, "b\nHome\nMenu\nc\n}"),
        (14, "Menu\nx\nd\nx"),
    ]
    expected = [
        (*rows[0], 3, 0),
        *((n, f"own {n}\nend {n}", 3, 1) for n in range(1, 12)),
    ]
    expected += [(*rows[12], 4, 0), (13, "b\nc", 5, 3), (14, "x\nd", 4, 2)]
    assert_rows(remove_repeated_lines(documents(spark, rows)), expected)


def test_blank_lines_nulls_duplicate_rows_and_conflicting_columns(spark):
    notice = "This made-up notice is long enough to count as a run by itself."
    rows = [
        (1, f"\n{notice}\n\nok"),
        (2, f" \nfirst\r\n  {notice}\r\n\nlast\nok"),
        (3, notice),
    ]
    rows += [(1, rows[0][1]), (4, None), (5, ""), (6, "\n \n"), (7, "\n \n")]
    result_df = remove_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    expected = [(*rows[0], 2, 0)] * 2 + [(2, " \nfirst\r\nlast", 4, 2), (3, "", 1, 1)]
    expected += [(*row, 0, 0) for row in rows[4:]]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines", "line", "row"),
        [(*row, "mine", "mine") for row in expected],
    )


def test_very_long_texts_and_duplicate_ids(spark):
    lines = [f"line {n}" for n in range(2000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["new", *lines[5:]])),
        (3, "again\n" * 2000),
    ]
    rows += [(4, f"{'z' * 500_000}\n{last_line}") for last_line in "ab"]
    result_df = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "n_removed_lines"
    )
    assert_rows(result_df, [(1, 0), (2, 1995), (3, 1999), (4, 0), (4, 1)])


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0

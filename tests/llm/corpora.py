"""Small corpora for testing the text operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ner sol tu vé ñor ßa 語 pri den".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "a\x00b \x00",
    "tab\tvertical\x0bfeed\x0creturn\r\nend ",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "🙂🙂 👩\u200d👩\u200d👧 İstanbul ΟΔΟΣ e\u0301",
    "x" * 3000,
    "la " * 700,
]

# Tokenizer edge cases: whitespace, contractions, combining marks and special tokens.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u180e\u2000\u2028\u205f\u3000\u200b\u200d'!<|>7Eaé語🙂İΣà",
    *"\u0301\u0323\u0338\u030c\u1112\u1161\u11ab\u0958\u212b\u0344\u3099かJ\u0b47\u0b3e",
    *[
        " ",
        "  ",
        "'re",
        "'ll",
        "'S",
        "the",
        "ing",
        "international",
        "<|endoftext|>",
        "<|start",
    ],
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row _row found shard hits n_words kept rank next offset length count line lines position
    sequence start end kind spans ids piece digest class_id keep content payload _salt _slice
""".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random words that rarely repeat, interspersed with stop words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(["the", "of"]) if i % 6 == 2 else w for i, w in enumerate(words)
    )


def generate_adversarial_text(rng: random.Random, n_fragments: int) -> str:
    """Concatenate randomly sampled `FRAGMENTS`."""
    return "".join(rng.choices(FRAGMENTS, k=n_fragments))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each of `CONFLICTING_COLUMN_NAMES`, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )

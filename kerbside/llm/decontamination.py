"""Benchmark contamination detection using an Aho-Corasick automaton.

The automaton indexes every word n-gram of the normalised benchmark questions and answers. Each
document is normalised the same way and scanned once, map-side, with no shuffle. Matches are then
mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from kerbside.llm.words import NORMALISATION_TABLE, WORD_PATTERN
from kerbside.llm.workers import WorkerCache
from kerbside.sources.scratch import materialize

# Bytes of benchmark text per automaton. Each worker needs about 600 times this much memory.
AUTOMATON_BYTES = 512 * 1024

_HIT_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(_HIT_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_FINDINGS_SQL = """struct<
    n_words: long,
    hits: array<struct<first_word: long, end_word: long, start: long, end: long>>,
    item_ids: array<string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with spans that match `window` consecutive words of a benchmark item.

    Item texts shorter than `window` must match in full. Null text is treated as empty in both
    inputs. Items that share an id count as one, and a null id becomes the empty string. Each
    document row is scanned independently. Output columns overwrite existing ones of the same name.

    Args:
        item_texts: benchmark text columns, such as question and answer. N-grams never span columns.
        automaton_bytes: larger benchmarks are split by item into chunks, with one scan per chunk.

    Returns:
        The documents with `n_words`, `item_ids` (sorted strings), `n_hit` (matched word count),
        `contaminated` and `hits`. Each hit is a maximal run of matched words, given as a word range
        (`first_word`, `end_word`) and a code point range in the original text (`start`, `end`).
        Ranges are zero-based with exclusive ends.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = docs.select(
        struct("*").alias("row"),
        col(text_column).cast("string").alias("text"),
        lit(None).cast(_FINDINGS_SQL).alias("found"),
    )
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, item_column, item_texts, automaton_bytes)
    ):
        automaton_cache = WorkerCache(
            docs.sparkSession, partial(_build_automaton, window=window), items
        )
        # Materialize between scans so that a worker never holds several automata at once.
        rows = (materialize(rows) if chunk_index else rows).withColumn(
            "found", _scan(automaton_cache)
        )

    findings = col("found")
    hit_lengths = transform(
        findings["hits"], lambda hit: hit["end_word"] - hit["first_word"]
    )
    row = col("row")
    for name in _FINDINGS_TYPE.names:
        row = row.withField(name, findings[name])
    row = row.withField(
        "n_hit", aggregate(hit_lengths, lit(0).cast("long"), lambda acc, x: acc + x)
    )
    row = row.withField("contaminated", size(findings["hits"]) > 0)
    return rows.select(inline(array(row)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input columns."""
    rows = docs.select(col(text_column).alias("text"), struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, item_column: str, item_texts: Sequence[str], chunk_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield the benchmark's (id, text) pairs in chunks, sized before collecting to the driver."""
    items = benchmark.select(
        coalesce(col(item_column).cast("string"), lit("")).alias("item_id"),
        explode(array(*item_texts).cast("array<string>")).alias("text"),
    )
    items = items.filter("text != ''").distinct()
    n_bytes = items.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[
        0
    ]
    n_chunks = max(1, math.ceil((n_bytes or 0) / chunk_bytes))
    item_chunk = pmod(xxhash64("item_id", "text"), lit(n_chunks))
    for chunk_index in range(n_chunks):
        yield [
            tuple(item) for item in items.filter(item_chunk == chunk_index).collect()
        ]


def _join_and_pad(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Decodes one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Sequence[tuple[str, str]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and the items containing it."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.encode().translate(NORMALISATION_TABLE).split()
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            item_ids_by_ngram[_join_and_pad(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids)))
    automaton.make_automaton()
    return automaton


def _scan(automaton_cache: WorkerCache) -> Column:
    """Scan the `text` column and merge the results with the previous findings in `found`."""

    @arrow_udf(_FINDINGS_SQL)
    def scan(texts: pa.Array, previous_findings: pa.Array) -> pa.Array:
        automaton = automaton_cache.get()
        pairs = zip(texts.cast(pa.large_binary()), previous_findings.to_pylist())
        findings = [
            _scan_text(automaton, text.as_py() or b"", previous)
            for text, previous in pairs
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    return scan("text", "found")


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes, previous_findings: dict | None
) -> dict:
    words = text.translate(NORMALISATION_TABLE).split()
    findings = previous_findings or {"n_words": len(words), "hits": [], "item_ids": []}
    matches = list(automaton.iter(_join_and_pad(words))) if len(automaton) else []
    if not matches:
        return findings

    # A match ends on the space after its last word.
    space_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = (
        np.searchsorted(space_offsets, [offset for offset, _ in matches]) + 1
    ).tolist()
    word_ranges = [
        (end - n_words, end) for end, (_, (n_words, _)) in zip(ends, matches)
    ]
    word_ranges += [(hit["first_word"], hit["end_word"]) for hit in findings["hits"]]
    spans = [
        word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    hits = [
        {
            "first_word": start,
            "end_word": end,
            "start": spans[start][0],
            "end": spans[end - 1][1],
        }
        for start, end in _merge_ranges(word_ranges)
    ]
    item_ids = set(findings["item_ids"]).union(
        *{matched_ids for _, (_, matched_ids) in matches}
    )
    return {"n_words": len(words), "hits": hits, "item_ids": sorted(item_ids)}


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping and adjacent ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged

"""Test query entry points on the sample tables against SQL, tokenizers and quality labels."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kerbside.llm import queries, queries_sql
from kerbside.llm.vocabulary import resolve_tokenizer_path
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.llm import test_credentials, test_packing, test_substrings


@pytest.fixture(scope="module")
def texts(small_sample_dir):
    table = pq.read_table(f"{small_sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def encode_texts(tokenizer_name, texts):
    return Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)).encode_batch(
        texts, add_special_tokens=False
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archive_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.contamination_report, queries_sql.CONTAMINATION_REPORT_SQL),
    ],
    ids=["archives", "contamination"],
)
def test_result_matches_sql(spark, small_sample_dir, query, sql):
    expected = run_sql(small_sample_dir, sql, ["documents", "pages", "benchmark"])
    assert_same_table(query(spark, small_sample_dir), expected)


def test_quality_rules_reject_low_quality_documents_without_extra_false_positives(
    spark, sample_dir
):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    report_pdf = (
        queries.quality_report(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    too_repetitive = 100 * report_pdf.n_repeat_words > 20 * report_pdf.n_words
    assert (report_pdf.base_failed == (report_pdf.n_words < 10) | too_repetitive).all()
    assert (
        report_pdf.kept == (report_pdf.quality == 1) & ~report_pdf.base_failed
    ).all()


def test_substring_report_matches_brute_force(spark, small_sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(ranges),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, ranges, retained in test_substrings.deduplicate_substrings_brute_force(
            list(texts.items()), 50
        )
    ]
    assert_rows(queries.repeated_substring_report(spark, small_sample_dir), expected)


def test_token_counts_match_reference_tokenizer(spark, small_sample_dir, texts):
    counts = map(len, encode_texts(queries.COUNTING_TOKENIZER, list(texts.values())))
    expected = [
        (i, len(text.encode()), n, n > 2048)
        for (i, text), n in zip(texts.items(), counts)
    ]
    report_df = queries.token_count_report(spark, small_sample_dir)
    assert_rows(report_df.drop("chars_within_limit"), expected)


def test_packing_layout_preserves_tokens_and_is_near_optimal(
    spark, small_sample_dir, texts
):
    encodings = encode_texts(queries.PACKING_TOKENIZER, list(texts.values()))
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks = queries.packing_layout(spark, small_sample_dir).collect()
    test_packing.assert_gapless(chunks, 1024)
    assert all(
        zlib.crc32(token_ids[c.doc_id][c.start :][: c.length]) == c.ids_crc32
        for c in chunks
    )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= math.ceil(
        1.01 * n_tokens / 1024
    )


def test_credential_report_matches_brute_force(spark, small_sample_dir, texts):
    for row in queries.credential_report(spark, small_sample_dir).collect():
        matches = test_credentials.find_credentials_brute_force(texts[row.doc_id])
        spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        strong_spans = ",".join(
            span for span in spans if span.startswith(("assign", "access", "hex"))
        )
        counts = [strong_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:] == (
            *counts,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            ",".join(spans),
        )

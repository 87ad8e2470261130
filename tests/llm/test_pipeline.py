"""Test that each corpus pipeline stage removes exactly the documents it targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from kerbside.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic benchmark question.
QUESTION = generate_prose(random.Random(0), 14)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def create_corpus_df(spark, rows):
    null_string = lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(
        documents(spark, rows).withColumns(metadata_columns)
    )


def test_each_stage_removes_only_targeted_documents(spark, data_dir):
    rng = random.Random(1)
    original = generate_prose(rng, 300)
    notice = generate_prose(rng, 12)
    unique_text = generate_prose(rng, 40)
    texts = [
        original,
        f"{generate_prose(rng, 40)}\n{notice}",
        f"{notice}\n{unique_text}",
        generate_prose(rng, 30_000),
    ]
    texts += [
        f"{generate_prose(rng, 30)} {QUESTION}",
        replace_random_words(rng, original, 2),
        original,
        original.upper(),
        None,
    ]
    docs = create_corpus_df(spark, [*enumerate(texts), (0, original)])
    expected_ids_by_stage = [[0, *range(7)], [0, *range(6)], range(5), range(4)]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        assert_rows(result_df.select("doc_id"), zip(expected_ids))
        docs = result_df
    deduplicated_df = docs.filter("doc_id = 2").select(
        "text", "n_chars", "row", "`a.b`"
    )
    assert_rows(deduplicated_df, [(unique_text, len(unique_text), "mine", "mine")])


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([0, 6, 5, 6, 6])))
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, data_dir, number, n_rows
):
    docs = create_corpus_df(
        spark, [(1, None), (2, ""), (3, " \n"), (4, "twice"), (4, "twice"), (None, "a")]
    )
    _, stage = corpus_pipeline.STAGES[number]
    assert len(stage(spark, docs, data_dir).collect()) == n_rows


@pytest.mark.parametrize("n_docs", [0, 20])
def test_end_to_end_run_packs_clean_documents(spark, data_dir, n_docs):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_prose(rng, 60) if doc_id % 2 else "junk")
        for doc_id in range(n_docs)
    ]
    create_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id"), zip(range(1, n_docs, 2))
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.line_runs import remove_repeated_lines
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.quality import filter_by_quality
from kerbside.llm.queries import build_packing_layout, read_corpus_table
from kerbside.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return filter_by_quality(
        docs, language_column="lang" if "lang" in docs.columns else None
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    `n_chars` is recomputed when the text changes. Documents that start with no lines are kept.
    """
    metadata = struct("*").dropFields("text").alias("rest")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    is_modified = col("n_removed_lines") > 0
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(
        ~is_modified | (col("n_removed_lines") < col("n_lines"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Empty texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only the EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

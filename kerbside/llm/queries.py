"""Entry points that each apply one operator to a directory of input tables and return a report.

Reports contain counts and digests; call the operators directly for the texts, spans and files.
Tokenizers are loaded from `tokenizer_dir`, falling back to the directory set in `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    struct,
    transform,
)

from kerbside.llm import (
    chat,
    credentials,
    decontamination,
    line_runs,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_counts,
    warc,
)
from kerbside.llm.expressions import expand_struct
from kerbside.llm.vocabulary import resolve_tokenizer_path
from kerbside.sources.scratch import create_scratch_folder
from kerbside.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it passes the quality rules, and any it fails."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.assess_quality(docs, language_column="lang").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_wording')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing 50-byte substrings seen in earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substrings.remove_repeated_substrings(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return a per-page payload index."""
    warc_dir = output_dir or create_scratch_folder(spark)
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    index = warc.index_payloads(warc.read_warc(spark, warc_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in benchmark 10-grams, and the items they match."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the one to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clusters = near_duplicates.near_duplicate_classes(docs)
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS kept")


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the 1,024-token training sequences."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token IDs with a checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_split(docs, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_audit(records: DataFrame) -> DataFrame:
    """Format each `conv_id`'s chat `record`, parse it back, and report counts and digests."""
    formatted = chat.apply_chat_template(
        chat.with_turns(records.select("conv_id", "record"))
    )
    turns = chat.parse_formatted("formatted").alias("turns")
    loss_text = array_join(chat.extract_loss_texts(), "").alias("loss")
    parsed = expand_struct(formatted, struct(turns, loss_text))
    return parsed.selectExpr(
        "conv_id",
        "bigint(array_size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256)"
        " AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
        "layout",
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and how many code points fit within 2,048 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    docs_with_size = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    return token_counts.with_prefix_counts(docs_with_size, path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix_within(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with a count for each high-confidence kind."""
    high_confidence_kinds = [
        detector.kind for detector in credentials.DETECTORS if not detector.needs
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return credentials.find_credentials(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines; return each document's text and removed line count."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_runs.remove_repeated_lines(docs)

"""Writer and splittable reader for web archives (WARC 1.1, one gzip member per record).

Tasks open archives with PyArrow, so any filesystem that PyArrow supports can be used.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arrays import SLICE_BYTES, text_slices
from kerbside.llm.expressions import null_to_empty
from kerbside.llm.warc_format import RECORD_SCHEMA, encode_record, records_in_range
from kerbside.operators.joins import join_lookup, ensure_size_estimate
from kerbside.sources import files
from kerbside.sources.scratch import materialize

SPLIT_BYTES = 32 * 1024**2


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one WARC record per row to a new or empty folder and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is
    written as a response, and its duplicates as revisits that refer to it and have no payload. Rows
    tied for the largest id are all written as responses, and null ids sort first.

    Null HTML is treated as empty, a null URL becomes `about:blank`, and other columns are ignored.
    Each task writes one archive atomically; a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    df = pages.select(
        col(id_column).cast("long").alias("page_id"),
        coalesce(url_column, lit("about:blank")).alias("url"),
        null_to_empty(html_column).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    eligible = df.where(octet_length("payload") >= min_revisit_bytes)
    counts = eligible.groupBy("content").agg(
        F.max("page_id").alias("stored"), count("*").alias("n")
    )
    df = join_lookup(
        df,
        ensure_size_estimate(counts.where("n > 1")),
        ["content"],
        spread_by="page_id",
    )
    is_revisit = col("stored").isNotNull() & ~col("stored").eqNullSafe(col("page_id"))
    records = df.select(
        "page_id",
        "url",
        "payload",
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("stored")).alias("refers_to"),
    )
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write = partial(
        _write_archive,
        files.qualify_path(spark, folder),
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
    )
    return records.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all `*.warc.gz` files under `path` into a DataFrame with `warc_format.RECORD_SCHEMA`.

    Files are divided into splits of `split_bytes`; no index is required. Each task scans its split
    for the first gzip member that is a valid record, then reads all records that start in the
    split, so the result doesn't depend on `split_bytes`. A corrupt archive raises an error.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    archives = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .where("length > 0")
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.select("path", explode(starts).alias("start"))
    partitioned = splits.repartitionByRange(max(1, splits.count()), "path", "start")
    return partitioned.mapInArrow(
        partial(_read_ranges, split_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def index_payloads(records: DataFrame) -> DataFrame:
    """Return the size, SHA-1 digest and location of the full payload of each response and revisit.

    A revisit takes these values from the response it references, whose page id is returned as
    `refers_to`. They are null if that response is missing from `records`.
    """
    metadata = materialize(
        records.where("record_type IN ('response', 'revisit')").select(
            "page_id",
            "url",
            "record_type",
            expr("if(record_type = 'revisit', refers_to, record_id)").alias("holder"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "archive",
            "offset",
        )
    )
    payload_columns = ["payload_bytes", "payload_digest", "archive", "offset"]
    responses = metadata.where("record_type = 'response'")
    response_lookup = responses.groupBy("holder").agg(
        F.min(struct(*payload_columns, col("page_id").alias("refers_to"))).alias(
            "response"
        )
    )
    revisits = metadata.where("record_type = 'revisit'").drop(*payload_columns)
    resolved = join_lookup(
        revisits, response_lookup.select("holder", "response.*"), ["holder"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _record_id(id_column: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can derive its response's record id."""
    digest = md5(concat_ws(":", "content", id_column))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop path, percent-encoding it because PyArrow expects a URI."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, folder = _resolve_filesystem(folder)
    fs.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}.pending"
    n_records = 0
    with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as archive:
        for batch in chain([first_batch], batches):
            n_records += len(batch)
            for rows in text_slices(batch["payload"]):
                for page in batch[rows].to_pylist():
                    archive.write(encode_record(date=date, **page))
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"n": [n_records]})


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as archive:
            byte_range = range(split["start"], split["start"] + split_bytes)
            for record in records_in_range(archive, split["path"], byte_range):
                buffer.append(record)
                buffered_bytes += record["length"] + len(record["payload"])
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

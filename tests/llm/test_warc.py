"""Test that WARC archives round-trip exactly for any split size. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from kerbside.llm.warc import index_payloads, read_warc, write_warc
from kerbside.llm.warc_format import GZIP_MAGIC, records_in_range
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def resource(payload, level=0):
    """Build a resource record as a third-party writer might. Gzip level 0 stores it uncompressed."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n  b\r\nContent-Length: %d\r\n\r\n"
    return gzip.compress(header % len(payload) + payload + b"\r\n\r\n", level)


def read_in_ranges(data, split_bytes):
    splits = (
        range(start, start + split_bytes) for start in range(0, len(data), split_bytes)
    )
    reader = pa.BufferReader(data)
    return [
        record for split in splits for record in records_in_range(reader, "", split)
    ]


@pytest.mark.parametrize("split_bytes", [5000, 2**25])
def test_round_trip_preserves_page_bytes(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", generate_prose(rng, 50_000)]
    texts += [generate_prose(rng, rng.randrange(1, 300)) for _ in range(50)]
    rows = [
        (i, f"https://example.org/{i}?a=%20", text) for i, text in enumerate(texts, -3)
    ]
    output_dir = str(tmp_path / "an archive 100%")
    edge_case_rows = [(None, None, "a"), (99, "http://é.example/\r\nX: y", "b")]
    assert (
        write_warc(
            with_conflicting_columns(pages(spark, rows + edge_case_rows)), output_dir
        )
        == len(rows) + 2
    )
    expected = [(i, url, (text or "").encode()) for i, url, text in rows]
    expected += [
        (None, "about:blank", b"a"),
        (99, "http://%C3%A9.example/%0D%0AX:%20y", b"b"),
    ]
    assert_rows(
        read_warc(spark, output_dir, split_bytes).select("page_id", "url", "payload"),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_large_duplicates_become_revisit_records_referencing_max_id(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    large_html, small_html = "é" * 500, "x" * 999
    page_ids = [*range(200), None, 300, 300]
    rows = [(i, "u", large_html) for i in page_ids] + [
        (401, "u", small_html),
        (402, "u", small_html),
    ]
    write_warc(pages(spark, rows), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()

    def build_expected_row(page_id, _, html):
        type_and_ref = ("response", None) if (page_id or 0) >= 300 else ("revisit", 300)
        return (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            *type_and_ref,
        )

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_rows(
        index_payloads(records_df).select(columns),
        [build_expected_row(*row) for row in rows],
    )


@pytest.mark.parametrize("step", [1, 2, 3, 50, 333, 10**6])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(step):
    nested_archive = resource(b"inner", 6) * 3
    payloads = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"WARC/ no record"),
        b"last",
        nested_archive,
    ]
    records = read_in_ranges(b"".join(map(resource, payloads)), step)
    assert [record["payload"] for record in records] == payloads
    assert dict(records[0]["headers"])["note"] == "a b"


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(2)
    payloads = [
        b"first",
        b"".join(resource(rng.randbytes(900)) for _ in range(200)),
        b"last",
    ]
    records = read_in_ranges(b"".join(map(resource, payloads)), 30_000)
    assert [record["payload"] for record in records] == payloads


@pytest.mark.parametrize("step", [70, 500, 10**6])
def test_corrupt_archive_raises_regardless_of_split_boundaries(step):
    data = b"".join(resource(b"page %d" % n) for n in range(20))
    # Deliberately corrupted: modified bytes, a truncated end, and a truncated start.
    for corrupt_data in (data.replace(b"page 11", b"page XX"), data[:-3], data[1:]):
        with pytest.raises(ValueError, match="damaged"):
            read_in_ranges(corrupt_data, step)


def test_empty_input_and_non_empty_output_directory(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)) == 0
    assert index_payloads(read_warc(spark, str(tmp_path))).count() == 0
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path))

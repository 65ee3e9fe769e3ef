"""Test WARC round trips across split sizes, nested archives and corrupt records."""

import datetime as dt
import gzip
import random

import pyarrow as pa
import pytest

from cratewise.llm import plans, warc
from cratewise.llm.definitions import ARCHIVED_PAGES_SQL
from cratewise.llm.warc_records import ArchiveReader, encode_record
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_by_id,
    random_text,
    table,
    write_corpus,
)
from tests.rows import collect_records

# Synthetic pages: one mimics a WARC record, and one URL attempts header injection.
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "<p>same</p>",
    "<p>same</p>",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    random_text(9000, 1),
]
URLS = [
    None,
    "http://example.com/é a\r\nWARC-Type: request",
    "https://example.com/?q=1#top",
]
PAGES = [
    {"page_id": 5 - n, "url": URLS[n % 3], "html": html}
    for n, html in enumerate(HTML_SAMPLES)
]


def make_resource_record(page_id: int, block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{page_id}>",
        "WARC-Date": "2031-01-01T00:00:00Z",
    }
    return encode_record(headers | {"Page-ID": str(page_id)}, block)


@pytest.mark.parametrize("split_bytes", [1777, 1 << 20])
def test_pages_round_trip(spark, tmp_path, split_bytes):
    pages_df = spark.createDataFrame(table("pages", PAGES))
    write_summary_df = warc.write_archives(
        pages_df,
        str(tmp_path),
        dt.datetime(2031, 2, 3, tzinfo=dt.UTC),
        min_revisit_bytes=11,
    )
    assert sum(row["records"] for row in collect_records(write_summary_df)) == len(
        PAGES
    )
    actual = collect_by_id(
        warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path), split_bytes), "payload"
        ),
        "page_id",
    )
    assert {n: row["payload"].decode() for n, row in actual.items()} == {
        p["page_id"]: p["html"] or "" for p in PAGES
    }
    assert {
        n: row["refers_to"]
        for n, row in actual.items()
        if row["record_type"] != "response"
    } == {-1: -2, -3: -4}
    assert [actual[n]["url"] for n in (5, 4, 3)] == [
        "about:blank",
        "http://example.com/%C3%A9%20a%0D%0AWARC-Type:%20request",
        URLS[2],
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2031-02-03T00:00:00Z\r\n") == len(PAGES)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))


def test_each_record_is_read_exactly_once_for_any_split_offset():
    blocks = [b"", b"\x1f\x8b\x08" + random.Random(0).randbytes(4200), b"text"]
    content = b"".join(
        make_resource_record(page_id, block) for page_id, block in enumerate(blocks)
    )
    reader = ArchiveReader(pa.BufferReader(content))
    for split_offset in range(1, len(content) + 1):
        members = [
            *reader.members(0, split_offset, at_record=True),
            *reader.members(split_offset, len(content), at_record=False),
        ]
        assert [member.block for member in members] == blocks


def test_nested_archive_is_treated_as_payload(spark, tmp_path):
    inner = b"".join(make_resource_record(100 + i, b"inner") for i in range(9))
    outer = gzip.compress(
        gzip.decompress(make_resource_record(1, inner)), compresslevel=0
    )
    assert inner in outer
    (tmp_path / "a b.warc.gz").write_bytes(
        make_resource_record(0, b"first") + outer + make_resource_record(2, b"last")
    )
    actual = collect_by_id(
        warc.read_archives(spark, str(tmp_path), split_bytes=300), "page_id"
    )
    assert {page_id: row["payload"] for page_id, row in actual.items()} == {
        0: b"first",
        1: inner,
        2: b"last",
    }


@pytest.mark.parametrize("split_bytes", [197, 1 << 20])
def test_reports_corrupt_records_and_continues_reading(spark, tmp_path, split_bytes):
    # Deliberately corrupted: the second record has an invalid checksum, and the last is truncated.
    members = [
        make_resource_record(page_id, random_text(50, page_id).encode())
        for page_id in range(4)
    ]
    members[1] = members[1][:-8] + bytes(8)
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members)[:-20])
    (tmp_path / "empty.warc.gz").touch()
    actual = collect_records(
        warc.read_archives(spark, str(tmp_path), split_bytes).orderBy("offset")
    )
    assert [(row["record_type"], row["page_id"]) for row in actual] == [
        ("resource", 0),
        ("damaged", None),
        ("resource", 2),
        ("damaged", None),
    ]


def test_plan_matches_reference_sql(spark, small_folder, tmp_path):
    for corpus_dir in (small_folder, write_corpus(tmp_path, pages=PAGES)):
        assert_matches_corpus_sql(
            plans.archived_pages(spark, corpus_dir), corpus_dir, ARCHIVED_PAGES_SQL
        )

"""Tests that WARC records round-trip through the content-addressed archive byte for byte."""

import base64
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lootline.llm import queries, warc
from lootline.llm.content_archive import ContentArchive
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_pages, write_corpus

EMBEDDED_WARC_TEXT = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nRefers-To-Page-ID: 1\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (9, "http://a.example/9\r\nPage-ID: 0", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (2, "http://a.example/2", None),
    (3, "http://a.example/3", ""),
    (5, "http://a.example/5", EMBEDDED_WARC_TEXT),
    (6, "http://a.example/6", "long " * 300_000),
    *((page_id, "http://hot.example/", "hot") for page_id in range(20, 50)),
]

# Synthetic records with unusual header whitespace and a binary payload.
THIRD_PARTY_WARC = b"".join(
    b"WARC/1.0\r\nwarc-type:  %s\r\ncontent-type: %s\r\nContent-Length:\t%d\r\n\r\n%s\r\n\r\n"
    % (record_type, content_type, len(block), block)
    for record_type, content_type, block in [
        (b"warcinfo", b"application/warc-fields", b"note: \xff\r\n"),
        (
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nAge: 1\r\n\r\n\x00\xfe\r\n\r\n\x80",
        ),
        (
            b"response",
            b"application/http",
            b"HTTP/1.1 200 OK\r\nAge: 2\r\n\r\n\x00\xfe\r\n\r\n\x80",
        ),
        (b"request", b"application/http", b"GET / HTTP/1.1\r\n"),
    ]
)


def test_archived_pages_query_reports_responses_and_revisits(spark, tmp_path):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    assert collect_sorted_rows(
        queries.archived_pages(
            spark, write_corpus(tmp_path, pages=make_pages(spark, PAGES))
        )
    ) == sorted(expected)


def test_pages_round_trip_through_archive_and_warc_files(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        make_pages(spark, [*PAGES, PAGES[1], (None, None, "<p>same</p>")]),
        min_revisit_bytes=4,
    )
    assert archive.table("payloads").count() == 5
    record_types_df = archive.records().select(
        warc.header_field(col("header"), "WARC-Type")
    )
    assert Counter(collect_sorted_rows(record_types_df)) == {
        ("response",): 36,
        ("revisit",): 3,
    }

    warc.write_warc(archive.records(), str(tmp_path / "files"))
    reloaded_df = warc.read_warc(spark, str(tmp_path / "files"))
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        archive.records().select("header", "payload")
    )


def test_preserves_third_party_records_byte_for_byte(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC)
    archive = ContentArchive(spark, str(tmp_path / "archive"))
    archive.store_records(warc.read_warc(spark, str(tmp_path / "crawl.warc")))
    assert archive.table("payloads").count() == 3
    records = [
        record for (record,) in collect_sorted_rows(archive.records().select("record"))
    ]
    assert b"".join(sorted(records, key=THIRD_PARTY_WARC.index)) == THIRD_PARTY_WARC


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_WARC[:-9])
    with pytest.raises(Exception, match="does not end where its length says"):
        warc.read_warc(spark, str(tmp_path / "crawl.warc")).collect()


def test_corrupted_payload_raises(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path / "sound"))
    archive.store_pages(make_pages(spark, PAGES[:1]))
    archive.table("headers").write.parquet(str(tmp_path / "damaged" / "headers"))
    # The payload is corrupted on purpose.
    payloads = (
        archive.table("payloads")
        .toArrow()
        .set_column(1, "content", pa.array([b"<p>sane</p>"]))
    )
    pq.write_table(payloads, tmp_path / "damaged" / "payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        ContentArchive(spark, str(tmp_path / "damaged")).records().collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(
            spark, write_corpus(tmp_path, pages=make_pages(spark, []))
        ).count()
        == 0
    )

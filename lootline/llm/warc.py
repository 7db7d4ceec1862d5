"""Build WARC records (ISO 28500) from pages, and read and write WARC files as DataFrames.

A records DataFrame has the binary columns ``header`` and ``payload``. The header is every byte before the payload,
including HTTP headers, so a full record is its header, its payload and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from lootline.llm.corpus import sanitize_text
from lootline.llm.execution import Batches, map_batches, materialize
from lootline.llm.groups import with_group_representative

RECORD_END = b"\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_BATCH = 256

# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to uppercase Base32."""
    chunks = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def content_hash(payload: Column) -> Column:
    """Return the SHA-256 digest used as a payload's content address."""
    return unhex(sha2(payload, 256))


def page_payload() -> Column:
    """Encode a page's ``html`` as UTF-8, treating null as empty."""
    return sanitize_text("html").cast("binary")


def header_field(record: Column, name: str) -> Column:
    """Extract a WARC field from a record or its header, or null if the field is missing."""
    fields = make_valid_utf8(substring_index(record.cast("string"), "\r\n\r\n", 1))
    return get(
        regexp_extract_all(
            fields, lit(rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)")
        ),
        0,
    )


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so that repeated writes are byte-identical."""
    digest = md5(concat_ws(" ", page_id, url, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def page_headers(
    pages: DataFrame, date: str = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Return the record ``header``, payload ``address`` and ``holds_payload`` flag for each row of ``pages``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    (then URL) becomes a response record, and the others become revisit records that refer to it. Duplicate rows
    produce duplicate records. A null ID ranks lowest and is omitted from the header, a null URL becomes
    ``about:blank``, and spaces and control characters in a URL become ``%20``.
    """
    url = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    digests = pages.select(
        col("page_id").cast("long"), url.alias("url"), page_payload().alias("payload")
    ).select(
        struct("page_id", "url").alias("page"),
        content_hash(col("payload")).alias("address"),
        sha1("payload").alias("sha1"),
        octet_length("payload").alias("bytes"),
    )
    page = col("page")
    representative = col("leader")
    is_revisit = (page != representative) & (col("bytes") >= min_revisit_bytes)
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("bytes").cast("string"),
        lit("\r\n\r\n"),
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page["page_id"], page["url"]),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(representative["page_id"], representative["url"])
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, representative["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": when(is_revisit, representative["page_id"]),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("bytes")),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )
    ranked = with_group_representative(
        materialize(digests, "page_digests"), "address", page, F.max
    )
    return ranked.select(
        header.alias("header"), "address", (~is_revisit).alias("holds_payload")
    )


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Write records to a new directory, with one WARC file per partition."""
    content = concat("header", "payload").cast("string")
    records.select(content).write.text(
        output_dir, compression=compression, lineSep=RECORD_END.decode()
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``. Malformed or truncated files raise an error.

    Each task holds one file's stored bytes in memory at a time, and Spark's reader supports files of up to 2 GB.
    """

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            for content in batch["content"]:
                raw = content.as_py()
                records = _parse_records(
                    gzip.open(io.BytesIO(raw))
                    if raw.startswith(b"\x1f\x8b")
                    else io.BytesIO(raw)
                )
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.record_batch(
                        [list(column) for column in zip(*chunk)],
                        names=["header", "payload"],
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, parse_batches, "header binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"a WARC record does not end where its length says: {header[:200]!r}"
            )
        if re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(RECORD_END)
            header += http_header + blank_line
        yield header, block

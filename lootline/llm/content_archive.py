"""A content-addressed web archive that stores each payload once, no matter how often it was fetched.

The archive directory has two Parquet tables. ``payloads`` maps a SHA-256 digest to the bytes. ``headers`` has the
exact header of every record and the digest of its payload. Joining them reconstructs the records byte for byte.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, raise_error, when

from lootline.llm import warc
from lootline.llm.execution import frugally
from lootline.operators.balance import detect_hot_groups
from lootline.operators.joins import salted_lookup_join

_SCHEMAS = {
    "payloads": "address binary, content binary",
    "headers": "header binary, address binary, holds_payload boolean",
}


class ContentArchive:
    """A write-once archive in one directory. ``headers`` is written last, so it never references a missing payload."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read the ``payloads`` or ``headers`` table."""
        return self._spark.read.schema(_SCHEMAS[name]).parquet(f"{self._folder}/{name}")

    def store_pages(
        self,
        pages: DataFrame,
        date: str = warc.UNKNOWN_DATE,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Store a response or revisit record for every page, as described in :func:`warc.page_headers`."""
        self._store(
            pages.select(warc.page_payload()),
            warc.page_headers(pages, date, min_revisit_bytes),
        )

    def store_records(self, records: DataFrame) -> None:
        """Store records unchanged, such as those from :func:`warc.read_warc`. Null payloads are treated as empty."""
        payload = coalesce("payload", lit(b""))
        address = warc.content_hash(payload).alias("address")
        self._store(
            records.select(payload),
            records.select("header", address, lit(True).alias("holds_payload")),
        )

    def _store(self, payloads: DataFrame, headers: DataFrame) -> None:
        # Deduplicate on the bytes rather than the digest, so a hash collision shows up as two rows.
        unique_payloads = payloads.toDF("content").distinct()
        self._write(
            unique_payloads.select(
                warc.content_hash(col("content")).alias("address"), "content"
            ),
            "payloads",
        )
        if (
            not self.table("payloads")
            .groupBy("address")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError("two different payloads have the same digest")
        self._write(headers, "headers")

    def _write(self, df: DataFrame, name: str) -> None:
        with frugally(self._spark):
            df.write.parquet(f"{self._folder}/{name}", compression="zstd")

    def records(self) -> DataFrame:
        """Return each record's ``header``, ``payload``, full ``record`` bytes and resolved ``content``.

        A revisit record from :meth:`store_pages` has an empty payload; its content is the original response's payload.
        Reading fails if a payload is missing or does not match its digest.
        """
        headers = self.table("headers")
        content = col("content")
        verified_content = when(warc.content_hash(content) == col("address"), content)
        payloads = self.table("payloads").withColumn("content", verified_content)
        integrity_error = raise_error(
            concat(lit("a payload is missing or damaged: "), lower(F.hex("address")))
        )
        return (
            salted_lookup_join(
                headers, payloads, ["address"], detect_hot_groups(headers, ["address"])
            )
            .withColumn("content", coalesce(content, integrity_error))
            .withColumn(
                "payload", when(col("holds_payload"), content).otherwise(lit(b""))
            )
            .withColumn("record", concat("header", "payload", lit(warc.RECORD_END)))
            .select("header", "payload", "record", "content")
        )

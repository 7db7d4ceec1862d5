"""Helpers for reading a corpus, assigning document IDs and filtering documents by an operator's results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lootline.llm.execution import materialize
from lootline.sources.tables import table_path

# Above this many IDs, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_IDS = 2_000_000

_STAND_INS = 1 << 62


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def document_id() -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate ID of at least 2^62 derived from a hash of the text."""
    surrogate_id = shiftrightunsigned(xxhash64(sanitize_text()), 2) + _STAND_INS
    return coalesce(col("doc_id").cast("long"), surrogate_id)


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text`` of every row."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Check whether ``doc_id`` has duplicates, treating nulls as equal. Only that column is read."""
    return (
        not docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per :func:`document_id`, keeping the lexicographically greatest if duplicates differ."""
    keyed_docs = docs.select(
        document_id().alias("doc_id"), sanitize_text().alias("text")
    )
    return (
        keyed_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids(docs)
        else keyed_docs
    )


def compute_corpus_size(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes, including one extra byte per text."""
    return tuple(
        rows.agg(count("*"), coalesce(F.sum(octet_length("text") + 1), lit(0))).first()
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`document_id` matches a ``doc_id`` in ``excluded``, keeping all columns."""
    excluded_ids = materialize(
        excluded.select(col("doc_id").alias("unwanted")), "unwanted"
    )
    if excluded_ids.count() <= MAX_BROADCAST_IDS:
        excluded_ids = broadcast(excluded_ids)
    keyed_docs = docs.select(document_id().alias("id"), struct("*").alias("row"))
    return keyed_docs.join(
        excluded_ids, col("id") == col("unwanted"), "left_anti"
    ).select("row.*")

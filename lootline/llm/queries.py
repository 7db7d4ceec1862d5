"""Named queries, each applying one operator to a full table in a data directory.

Queries that can be expressed in SQL have an equivalent ``<QUERY>_SQL`` constant in the DuckDB dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from lootline.llm import warc
from lootline.llm.content_archive import ContentArchive
from lootline.llm.corpus import read_corpus
from lootline.llm.decontamination import (
    compute_contamination,
    find_contaminated_passages,
)
from lootline.llm.encoding import encode
from lootline.llm.exact_duplicates import find_exact_duplicates
from lootline.llm.language_model import LanguageModel
from lootline.llm.main_text import extract_main_text
from lootline.llm.near_duplicates import near_duplicates
from lootline.llm.page_templates import infer_templates
from lootline.llm.personal_data import find_personal_data, train_tagger
from lootline.llm.pii_patterns import KINDS
from lootline.llm.postings import write_index
from lootline.llm.sharding import shard_documents
from lootline.llm.toxicity import (
    DEFAULT_THRESHOLD,
    apply_thresholds,
    score_toxicity,
    train_classifier,
)
from lootline.operators.lineage import new_checkpoint_path

SHARDS = 16


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based only on a hash of its id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicates(read_corpus(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, keeping identical texts in the same shard."""
    return shard_documents(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "capacity",
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of two thirds of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    return apply_thresholds(
        score_toxicity(docs, train_classifier(docs, labels)), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the pattern matches."""
    docs = read_corpus(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(docs, train_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = ContentArchive(spark, new_checkpoint_path(spark, "archive"))
    archive.store_pages(read_corpus(spark, data_dir, "pages"))
    record = col("record")
    return (
        archive.records()
        .withColumn("sha1", sha1("content"))
        .select(
            warc.header_field(record, "Page-ID").cast("long").alias("page_id"),
            octet_length("content").cast("long").alias("payload_bytes"),
            warc.base32(col("sha1")).alias("payload_digest"),
            warc.header_field(record, "WARC-Type").alias("record_type"),
            warc.header_field(record, "Refers-To-Page-ID")
            .cast("long")
            .alias("refers_to"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest document id with identical text after collapsing whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode(read_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = LanguageModel.train(
        docs.filter(~held_out), new_checkpoint_path(spark, "language_model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing the boilerplate from its host's template."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, infer_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with a count and digest of those items."""
    index = write_index(
        read_corpus(spark, data_dir), new_checkpoint_path(spark, "postings")
    )
    return compute_contamination(
        index,
        find_contaminated_passages(index, read_corpus(spark, data_dir, "benchmark")),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )

"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries and represented by a recipe: the list of its chunk ids. Equal texts
have equal recipes, and a recipe is about 1% of the text's size, so aggregations and joins run on recipes.
Chunk contents are shuffled once, to check for hash collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lootline.llm.corpus import (
    has_duplicate_ids,
    texts,
    sanitize_text,
    exclude_documents,
)
from lootline.llm.execution import materialize
from lootline.llm.groups import with_group_representative
from lootline.operators.joins import lookup_join, semi_join

CLAUSES_PER_CHUNK = 16

# Matches any whitespace run that is not already a single space.
_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}+|[\x09-\x0D]"
# Matches through the next sentence terminator, or up to a fixed length if there is none.
_CLAUSE_PATTERN = r"(?s)[^.!?。]{0,512}+.?"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _WHITESPACE_PATTERN, " ")


def chunk_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` with the ``text_sha256`` and ``chunks`` of the normalized text.

    A chunk ends after each clause whose hash is a multiple of ``CLAUSES_PER_CHUNK``, so an edit changes only the
    chunks around it.
    """
    clauses, ends = col("clauses"), col("ends")

    def is_chunk_boundary(position: Column) -> Column:
        return (position == size(clauses)) | (
            xxhash64(get(clauses, position - 1)) % CLAUSES_PER_CHUNK == 0
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        return array_join(F.slice(clauses, start + 1, end - start), "")

    return (
        texts(docs_df)
        .withColumn("text", normalize_whitespace(col("text")))
        .withColumn("clauses", regexp_extract_all("text", lit(_CLAUSE_PATTERN), 0))
        .withColumn(
            "ends", F.filter(sequence(lit(1), size(clauses)), is_chunk_boundary)
        )
        .select(
            "doc_id",
            sha2("text", 256).alias("text_sha256"),
            transform(ends, build_chunk).alias("chunks"),
        )
    )


def build_chunk_recipes(docs_df: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``recipe`` for each row.

    Recipes are equal if and only if the normalized texts are. A chunk is identified by its ``hash_bits``-bit hash,
    plus a variant number if a bytewise comparison finds a hash collision. A recipe holds the ordered ``hashes``
    followed by those ``variants``.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - hash_bits)

    key_cols = ["doc_id", "text_sha256"]
    chunked_df = chunk_documents(docs_df)
    recipes_df = materialize(
        chunked_df.select(*key_cols, transform("chunks", hash_chunk).alias("hashes")),
        "recipes",
    )
    occurrences_df = chunked_df.select(
        *key_cols, posexplode_outer("chunks").alias("place", "chunk")
    )
    occurrences_df = occurrences_df.withColumn("hash", hash_chunk(col("chunk")))

    chunk_counts_df = occurrences_df.groupBy("hash").agg(
        count_distinct("chunk").alias("contents")
    )
    collisions_df = materialize(
        chunk_counts_df.filter(col("contents") > 1).select("hash"), "ambiguous_chunks"
    )
    if collisions_df.isEmpty():
        recipes_df = recipes_df.withColumn("variants", lit(None).cast("array<int>"))
    else:
        recipes_df = lookup_join(
            recipes_df,
            _resolve_hash_collisions(
                occurrences_df.join(collisions_df, "hash", "left_semi"), key_cols
            ),
            key_cols,
        )
    return recipes_df.select(*key_cols, struct("hashes", "variants").alias("recipe"))


def _resolve_hash_collisions(
    occurrences_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Assign variant numbers to distinct chunks that share a hash, and collect each document's variants in order."""
    occurrences_df = materialize(occurrences_df, "ambiguous_uses")
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants_df = (
        occurrences_df.select("hash", "chunk").distinct().withColumn("variant", variant)
    )
    ordered_variants = sort_array(collect_set(struct("place", "variant")))["variant"]
    return (
        lookup_join(occurrences_df, variants_df, ["hash", "chunk"], "inner")
        .groupBy(*key_cols)
        .agg(ordered_variants.alias("variants"))
    )


def find_exact_duplicates(docs_df: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs_df``.

    Texts are compared after :func:`normalize_whitespace`, with null treated as empty. Each group keeps its smallest
    ``doc_id``, or a null id if it has no other. Repeated rows each count towards the size and get the same result.
    """
    return with_group_representative(
        build_chunk_recipes(docs_df, hash_bits), "recipe", col("doc_id")
    ).select(
        "doc_id",
        col("leader").alias("keep_id"),
        "group_size",
        col("doc_id").eqNullSafe(col("leader")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per distinct text, as selected by :func:`find_exact_duplicates`, preserving all columns."""
    groups_df = find_exact_duplicates(docs_df)
    if docs_df.filter(col("doc_id").isNull()).isEmpty() and not has_duplicate_ids(
        docs_df
    ):
        return exclude_documents(docs_df, groups_df.filter(~col("kept")))
    # Null or duplicate ids cannot identify a row, so the full rows must be shuffled to deduplicate them.
    digest = sha2(normalize_whitespace(sanitize_text()), 256)
    keyed_df = docs_df.select(
        col("doc_id").cast("long"),
        digest.alias("text_sha256"),
        struct("*").alias("row"),
    )
    retained_keys_df = groups_df.filter("kept").select("doc_id", "text_sha256")
    return semi_join(
        keyed_df.dropDuplicates(retained_keys_df.columns), retained_keys_df
    ).select("row.*")

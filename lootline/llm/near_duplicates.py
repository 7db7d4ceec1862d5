"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles, verified by weighted Jaccard similarity.

Documents that match on a band share a bucket. The clusters are the same as those from an all-pairs comparison within
each bucket, but need far fewer comparisons. Identical vectors are deduplicated. Each bucket's members are first
compared with its most typical member, the representative, which links almost all near-duplicates. Only the outliers,
the members left outside the bucket's largest component, are then compared with the rest, in tiles of bounded size
and only until they are linked. In an oversized bucket, outliers are compared with a growing fraction of the members,
so few need a comparison with the full bucket.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from lootline.llm.arrays import hash_rows
from lootline.llm.corpus import (
    document_id,
    has_duplicate_ids,
    deduplicate_texts_by_id,
    sanitize_text,
    exclude_documents,
)
from lootline.llm.execution import Batches, map_batches, materialize
from lootline.llm.groups import with_group_representative
from lootline.llm.tfidf import shingle_vectors
from lootline.llm.weighted_minhash import WeightedSampler, weighted_intersection
from lootline.operators.balance import ensure_parallelism
from lootline.operators.graph import connected_components
from lootline.operators.joins import lookup_join
from lootline.operators.lineage import delete_materialised

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold has a 1 in 20,000 chance of sharing no bucket (a false negative).
BANDS = 25
BAND_ROWS = 5

# Target total weight for each side of a tile. Each document adds a fixed overhead of 1,000.
_TILE_WEIGHT = 500_000
_DOCUMENT_WEIGHT = 1_000
_REACH_GROWTH_FACTOR = 4
_FLOAT_TOLERANCE = 1e-9


def _build_sketches(
    vectors: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return each vector's totals, its LSH ``buckets`` and a ``fingerprint`` shared only by identical vectors."""
    sampler = WeightedSampler(num_bands * rows_per_band)

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints, buckets = [], []
            columns = (
                batch["doc_id"].to_numpy(),
                batch["shingles"],
                batch["weights"],
                batch["private"].to_numpy(),
            )
            for doc_id, shingles, weights, private in zip(*columns, strict=True):
                features = shingles.values.to_numpy()
                weights = weights.values.to_numpy()
                if private:
                    features = np.append(features, doc_id)
                    weights = np.append(weights, private)
                fingerprints.append(
                    xxhash.xxh3_128_digest(features.tobytes() + weights.tobytes())
                )
                signature = sampler.signature(features, weights).reshape(
                    rows_per_band, num_bands
                )
                buckets.append(
                    hash_rows(np.arange(num_bands), *signature).view(np.int64)
                )
            totals = batch.select(["doc_id", "shared", "private", "rarity"])
            yield totals.append_column("fingerprint", fingerprints).append_column(
                "buckets", pa.array(buckets)
            )

    schema = "doc_id long, shared double, private double, rarity double, fingerprint binary, buckets array<long>"
    return map_batches(vectors, sketch_batches, schema)


class _Vector(NamedTuple):
    shingles: np.ndarray
    weights: np.ndarray
    total: float

    def similarity(self, other: "_Vector") -> float:
        intersection = weighted_intersection(
            self.shingles, self.weights, other.shingles, other.weights
        )
        return intersection / (self.total + other.total - intersection)


def _with_vector(
    df: DataFrame, vectors: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    vector = struct(
        "shingles", "weights", (col("shared") + col("private")).alias("total")
    )
    return lookup_join(
        df,
        vectors.select(col("doc_id").alias(join_key), vector.alias(output_col)),
        [join_key],
        "inner",
    )


def _unpack_vectors(vectors: pa.StructArray) -> Iterator[_Vector]:
    for shingles, weights, total in zip(*vectors.flatten(), strict=True):
        yield _Vector(
            shingles.values.to_numpy(), weights.values.to_numpy(), total.as_py()
        )


def _find_representative_edges(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs of a ``doc_id`` and a bucket representative (``other``) that meet the similarity threshold."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            similarities = map(
                _Vector.similarity,
                _unpack_vectors(batch["ours"]),
                _unpack_vectors(batch["theirs"]),
            )
            yield batch.select(["doc_id", "other"]).filter(
                np.fromiter(similarities, float) >= threshold
            )

    pairs = _with_vector(
        members.select("doc_id", "other").distinct(), vectors, "doc_id", "ours"
    )
    return map_batches(
        _with_vector(pairs, vectors, "other", "theirs"),
        verify_pairs,
        "doc_id long, other long",
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Find the buckets that span multiple components.

    Each row has the ``largest`` component, the minimum member weight (``lightest``) and the number of tile ``columns``.
    """
    return (
        members.groupBy("bucket", "component")
        .agg(
            F.sum("load").alias("load"),
            F.min(col("shared") + col("private")).alias("lightest"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(struct("load", "component"))["component"].alias("largest"),
            F.min("lightest").alias("lightest"),
            ceil(F.sum("load") / _TILE_WEIGHT).alias("columns"),
        )
        .filter(col("components") > 1)
    )


def _assign_tiles(
    members: DataFrame, buckets: DataFrame, threshold: float, max_columns: int
) -> DataFrame:
    """Split buckets into tiles so each outlier shares one tile with each member of the first ``max_columns`` columns."""
    can_meet_threshold = col("shared") >= threshold * (col("lightest") + col("private"))
    members = lookup_join(members, buckets, ["bucket"], "inner").filter(
        can_meet_threshold
    )
    is_outlier = col("component") != col("largest")
    tile_row_counts = (
        members.filter(is_outlier)
        .groupBy("bucket")
        .agg(ceil(F.sum("load") / _TILE_WEIGHT).alias("rows"))
    )

    def hash_to_index(size_col: str) -> Column:
        return pmod(xxhash64("bucket", "doc_id"), col(size_col))

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    rows, columns = (
        sequence(lit(0), count - 1)
        for count in (col("rows"), least("columns", lit(max_columns)))
    )
    candidate_tiles = transform(
        rows, lambda row: make_tile(row, hash_to_index("columns"))
    )
    outlier_tiles = transform(
        columns, lambda column: make_tile(hash_to_index("rows"), column)
    )
    return (
        lookup_join(
            members.filter(is_outlier | (hash_to_index("columns") < max_columns)),
            tile_row_counts,
            ["bucket"],
            "inner",
        )
        .select(
            "*",
            inline(
                when(is_outlier, array_union(candidate_tiles, outlier_tiles)).otherwise(
                    candidate_tiles
                )
            ),
        )
        .filter(col("column") < max_columns)
        .withColumn("is_stray", is_outlier & (col("row") == hash_to_index("rows")))
        .withColumn("is_partner", col("column") == hash_to_index("columns"))
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges that give a tile's components the same connectivity as all of its similar pairs would.

    The ``buckets`` column holds each member's buckets for the bands preceding this tile's band.
    """
    column_names = "doc_id", "component", "shared", "private", "is_stray", "is_partner"
    doc_ids, components, shared, private, is_outlier, is_candidate = (
        tile[name].to_numpy() for name in column_names
    )
    earlier_buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    in_largest = components == tile["largest"][0].as_py()
    vectors = list(_unpack_vectors(tile["vector"].combine_chunks()))

    edges, labels = [], components.copy()
    for outlier in np.flatnonzero(is_outlier):
        upper_bounds = np.minimum(shared, shared[outlier]) / (
            np.maximum(shared, shared[outlier]) + private + private[outlier]
        )
        # Compare each pair in one direction only, and only in the first bucket it shares.
        is_eligible = (
            is_candidate
            & (in_largest | (components < components[outlier]))
            & (earlier_buckets != earlier_buckets[outlier]).all(axis=1)
        )
        candidates = np.flatnonzero(is_eligible & (upper_bounds >= threshold))
        for candidate in candidates[np.argsort(-upper_bounds[candidates])]:
            if (
                labels[candidate] != labels[outlier]
                and vectors[outlier].similarity(vectors[candidate]) >= threshold
            ):
                labels[labels == labels[outlier]] = labels[candidate]
                edges.append((doc_ids[outlier], doc_ids[candidate]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["doc_id", "other"]
    )


def _materialize_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("doc_id", "other").alias("low"), greatest("doc_id", "other").alias("high")
    )
    return materialize(
        connected_components(nodes, materialize(canonical_edges, "near_links")),
        "near_components",
    )


def _cluster_sketches(
    distinct_sketches: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Cluster deduplicated sketches and return each ``node`` with its connected ``component``."""
    members = distinct_sketches.select(
        "doc_id", "rarity", posexplode("buckets").alias("band", "bucket")
    )
    members = with_group_representative(
        members, "bucket", struct("rarity", "doc_id")
    ).withColumn("other", col("leader.doc_id"))
    members = members.filter(col("doc_id") != col("other")).select(
        "band", "bucket", "doc_id", "other"
    )
    members = materialize(members, "bucket_members")

    nodes = distinct_sketches.select(col("doc_id").alias("node"))
    components = _materialize_components(
        nodes, _find_representative_edges(members, vectors, threshold)
    )

    load = (ceil("shared") + _DOCUMENT_WEIGHT).alias("load")
    max_columns, is_complete = 1, False
    while not is_complete:
        doc_components = components.withColumnRenamed("node", "doc_id")
        doc_stats = doc_components.join(
            distinct_sketches.select("doc_id", "shared", "private", load, "buckets"),
            "doc_id",
        )
        enriched_members = members.join(doc_stats, "doc_id").withColumn(
            "buckets", F.slice("buckets", 1, col("band"))
        )
        multi_component_buckets = materialize(
            _find_multi_component_buckets(enriched_members), "divided_buckets"
        )
        oversized_buckets = multi_component_buckets.filter(
            col("columns") > _REACH_GROWTH_FACTOR * max_columns
        )
        if is_complete := oversized_buckets.isEmpty():
            tiles = _assign_tiles(
                enriched_members,
                multi_component_buckets,
                threshold,
                _REACH_GROWTH_FACTOR * max_columns,
            )
        else:
            tiles = _assign_tiles(
                enriched_members, oversized_buckets, threshold, max_columns
            )
        by_tile = _with_vector(tiles, vectors, "doc_id", "vector").groupBy(
            "bucket", "row", "column"
        )
        new_edges = by_tile.applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "doc_id long, other long"
        )
        components = _materialize_components(
            nodes,
            new_edges.union(doc_components.filter(col("doc_id") != col("component"))),
        )
        max_columns *= _REACH_GROWTH_FACTOR
    delete_materialised(members)
    return components


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    num_bands: int = BANDS,
    rows_per_band: int = BAND_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the minimum id in its near-duplicate cluster) and a ``kept`` flag.

    Two documents are near-duplicates if their vectors from :func:`shingle_vectors` have a weighted Jaccard similarity
    of at least ``threshold``, and clustering is transitive. Texts shorter than a shingle match only if they have the
    same words, so all null and blank texts form one cluster. Document ids come from :func:`deduplicate_texts_by_id`,
    so duplicate rows count once.
    """
    threshold -= _FLOAT_TOLERANCE
    texts = deduplicate_texts_by_id(docs)
    vectors = materialize(
        shingle_vectors(
            ensure_parallelism(texts, ["doc_id"]), shingle_words, threshold
        ),
        "shingle_vectors",
    )
    raw_sketches = materialize(
        _build_sketches(vectors, num_bands, rows_per_band), "sketches"
    )
    sketches = materialize(
        with_group_representative(raw_sketches, "fingerprint", col("doc_id")).drop(
            "fingerprint"
        ),
        "sketches",
    )
    components = _cluster_sketches(
        sketches.filter(col("doc_id") == col("leader")), vectors, threshold
    )
    delete_materialised(vectors, raw_sketches)

    clusters = lookup_join(
        sketches.select("doc_id", col("leader").alias("node")),
        components,
        ["node"],
        "inner",
    )
    class_id = coalesce("component", "doc_id")
    all_docs = texts.select("doc_id").join(clusters, "doc_id", "left")
    return all_docs.select(
        "doc_id", class_id.alias("class_id"), (class_id == col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_duplicates`, with all columns, deduplicated by id and text."""
    retained_docs = exclude_documents(
        docs, near_duplicates(docs, threshold).filter(~col("kept"))
    )
    if not has_duplicate_ids(docs):
        return retained_docs
    keyed_docs = retained_docs.select(
        document_id().alias("id"),
        sha2(sanitize_text(), 256).alias("text"),
        struct("*").alias("row"),
    )
    return keyed_docs.dropDuplicates(["id", "text"]).select("row.*")

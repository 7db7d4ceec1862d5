"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

Occurrences are shuffled by shingle, counted, and shuffled back by document; no text is shuffled. Most shingles
occur in only one document. These can never be shared, so a vector stores only their total weight.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lootline.llm.arrays import (
    hash_to_bucket,
    hash_rows,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    find_run_starts,
    argsort_rows,
    sum_by_key,
)
from lootline.llm.corpus import compute_corpus_size
from lootline.llm.execution import Batches, map_batches, rebatch_by_text_size
from lootline.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    block_bytes,
    bucket_count,
    repartition_by_bucket,
    unpack_in_chunks,
    iter_packed_blocks,
    pack_by_bucket,
)
from lootline.llm.words import BY_SPACE, hash_words, pad_sequences, split_words

VECTOR_SCHEMA = "doc_id long, shingles array<long>, weights array<double>, shared double, private double, rarity double"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Target number of sampled occurrences per bucket. A shingle is a hot key if it accounts for an eighth of them.
_SAMPLES_PER_BUCKET = 256
_HOT_SHINGLES_PER_BUCKET = 8
_BYTES_PER_WORD = 6
# Caps the hot shingle broadcast at 16 MB, regardless of corpus size.
MAX_HOT_SHINGLES = 1 << 20


def inverse_frequency(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF, scaled to lie between 1 and 2.

    Without scaling, a heavily duplicated text would weigh so little that one edited word would make copies dissimilar.
    """
    return 1 + np.log((1 + num_docs) / (1 + doc_freqs)) / np.log(1 + num_docs)


def _hash_shingles(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``doc_id`` and hash of every shingle. A text shorter than ``shingle_size`` words is one shingle."""
    words = split_words(batch["text"], BY_SPACE)
    padded_lengths = np.maximum(words.lengths, shingle_size)
    word_hashes = pad_sequences(
        hash_words(words.vocabulary)[words.codes],
        words.lengths,
        padded_lengths - words.lengths,
        0,
    )
    rolling_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    counts = padded_lengths - shingle_size + 1
    shingles = hash_rows(
        rolling_hashes[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)]
    )
    return np.repeat(batch["doc_id"].to_numpy(), counts), shingles.view(np.int64)


def _frequencies(
    texts: DataFrame, shingle_size: int, allowlist: np.ndarray | None = None
) -> DataFrame:
    """Count the ``documents`` containing each ``shingle``, optionally restricted to a sorted ``allowlist``."""
    block_size = block_bytes(texts.sparkSession)

    def count_documents(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, block_size):
            doc_ids, shingles = _hash_shingles(batch, shingle_size)
            selection = (
                slice(None)
                if allowlist is None
                else find_sorted_indices(allowlist, shingles) >= 0
            )
            distinct_per_doc = sum_by_key(
                [shingles[selection], doc_ids[selection]], []
            )[0]
            yield pa.record_batch(
                list(np.unique_counts(distinct_per_doc)), names=["shingle", "documents"]
            )

    partial_counts = map_batches(texts, count_documents, "shingle long, documents long")
    return partial_counts.groupBy("shingle").agg(F.sum("documents").alias("documents"))


def _broadcast_hot_shingles(
    texts: DataFrame, shingle_size: int, num_buckets: int, text_bytes: int
) -> Broadcast:
    """Broadcast the most frequent shingles that would skew a bucket, with their exact document frequencies.

    All other shingles are counted in their buckets, so the selection does not affect the weights.
    """
    fraction = min(
        1.0, _SAMPLES_PER_BUCKET * num_buckets * _BYTES_PER_WORD / max(text_bytes, 1)
    )
    sample_freqs = _frequencies(texts.sample(fraction, seed=1), shingle_size)
    candidates = sample_freqs.filter(
        col("documents") >= _SAMPLES_PER_BUCKET / _HOT_SHINGLES_PER_BUCKET
    ).orderBy(desc("documents"))
    hot_shingles = (
        candidates.limit(min(_HOT_SHINGLES_PER_BUCKET * num_buckets, MAX_HOT_SHINGLES))
        .toArrow()
        .sort_by("shingle")
    )
    if len(hot_shingles):
        hot_shingles = (
            _frequencies(texts, shingle_size, hot_shingles["shingle"].to_numpy())
            .toArrow()
            .sort_by("shingle")
        )
    return texts.sparkSession.sparkContext.broadcast(
        (hot_shingles["shingle"].to_numpy(), hot_shingles["documents"].to_numpy())
    )


def shingle_vectors(
    texts: DataFrame, shingle_size: int, min_shared: float
) -> DataFrame:
    """Build TF-IDF vectors for documents that share at least a ``min_shared`` fraction of their weight with others.

    ``texts`` has one ``text`` per ``doc_id``. Words are split on ASCII whitespace, with A-Z lower-cased. A vector
    lists the sorted ``shingles`` that also occur in other documents, and their ``weights``, which sum to ``shared``.
    ``private`` is the total weight of the remaining shingles, and ``rarity`` is the mean IDF.
    """
    num_docs, text_bytes = compute_corpus_size(texts)
    block_size = block_bytes(texts.sparkSession)
    num_buckets = bucket_count(texts, text_bytes)
    hot_broadcast = _broadcast_hot_shingles(
        texts, shingle_size, num_buckets, text_bytes
    )

    def bucket_by_shingle(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, block_size):
            doc_ids, shingles = _hash_shingles(batch, shingle_size)
            bucket_ids = hash_to_bucket(shingles, num_buckets)
            # Hot shingles are already counted, so they can be bucketed by document to avoid skew.
            is_hot = find_sorted_indices(hot_broadcast.value[0], shingles) >= 0
            bucket_ids[is_hot] = hash_to_bucket(hash_rows(doc_ids[is_hot]), num_buckets)
            yield pack_by_bucket(bucket_ids, doc_ids, shingles)

    def count_and_bucket_by_document(batches: Batches) -> Batches:
        for occurrences in unpack_in_chunks(iter_packed_blocks(batches)):
            doc_ids, *terms = _count_frequencies(*occurrences, *hot_broadcast.value)
            yield pack_by_bucket(
                hash_to_bucket(hash_rows(doc_ids), num_buckets), doc_ids, *terms
            )

    def build_vectors(batches: Batches) -> Batches:
        for terms in unpack_in_chunks(iter_packed_blocks(batches)):
            yield _vectors(*terms, num_docs, min_shared)

    occurrences = repartition_by_bucket(
        map_batches(texts, bucket_by_shingle, PACKED_BLOCK_SCHEMA), num_buckets
    )
    return map_batches(
        repartition_by_bucket(
            map_batches(occurrences, count_and_bucket_by_document, PACKED_BLOCK_SCHEMA),
            num_buckets,
        ),
        build_vectors,
        VECTOR_SCHEMA,
    )


def _count_frequencies(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_doc_freqs: np.ndarray,
) -> list[np.ndarray]:
    """Return document ids, shingles, and term and document frequencies. Unshared shingles are merged into shingle 0."""
    unique_shingles, shingle_indices = np.unique(shingles, return_inverse=True)
    doc_ids, shingle_indices, term_freqs = sum_by_key(
        [doc_ids, shingle_indices], [np.ones(len(doc_ids), np.int64)]
    )
    doc_freqs = np.bincount(shingle_indices)
    hot_indices = find_sorted_indices(hot_shingles, unique_shingles)
    doc_freqs[hot_indices >= 0] = hot_doc_freqs[hot_indices[hot_indices >= 0]]
    doc_ids, shingle_indices, term_freqs = sum_by_key(
        [
            doc_ids,
            np.where(
                doc_freqs[shingle_indices] > 1, shingle_indices, len(unique_shingles)
            ),
        ],
        [term_freqs],
    )
    return [
        doc_ids,
        np.append(unique_shingles, 0)[shingle_indices],
        term_freqs,
        np.append(doc_freqs, 1)[shingle_indices],
    ]


def _vectors(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    num_docs: int,
    min_shared: float,
) -> pa.RecordBatch:
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    weights = term_freqs * inverse_frequency(doc_freqs, num_docs)
    is_shared = doc_freqs > 1
    shared_weight = np.bincount(doc_indices, weights * is_shared)
    private_weight = np.bincount(doc_indices, weights * ~is_shared)
    meets_threshold = (shared_weight > 0) & (
        shared_weight >= min_shared * (shared_weight + private_weight)
    )

    term_indices = np.flatnonzero(meets_threshold[doc_indices] & is_shared)
    term_indices = term_indices[
        argsort_rows(doc_indices[term_indices], shingles[term_indices])
    ]
    offsets = np.append(
        find_run_starts(doc_indices[term_indices]), len(term_indices)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": unique_doc_ids[meets_threshold],
            "shingles": pa.ListArray.from_arrays(offsets, shingles[term_indices]),
            "weights": pa.ListArray.from_arrays(offsets, weights[term_indices]),
            "shared": shared_weight[meets_threshold],
            "private": private_weight[meets_threshold],
            "rarity": (
                (shared_weight + private_weight) / np.bincount(doc_indices, term_freqs)
            )[meets_threshold],
        }
    )

"""Count all words and trigrams in a corpus."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lootline.llm.arrays import (
    hash_to_bucket,
    hash_rows,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    sum_by_key,
)
from lootline.llm.execution import (
    Batches,
    map_batches,
    materialize,
    rebatch_by_text_size,
)
from lootline.llm.ngram_trie import SPARSE_ID_OFFSET
from lootline.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    block_bytes,
    repartition_by_bucket,
    iter_packed_blocks,
    pack_by_bucket,
    summed,
)
from lootline.llm.words import BY_SPACE, Words, hash_words, pad_sequences, split_words

# The end-of-text token. Two of these also pad the context of a text's first word.
BOUNDARY_ID = 0


def _hash_vocabulary(words: Words) -> np.ndarray:
    return (hash_words(words.vocabulary) >> np.uint64(3)).view(
        np.int64
    ) + SPARSE_ID_OFFSET


class CommonWords(NamedTuple):
    """The most frequent words: sorted ``hashes``, their 1-based frequency ``ranks``, and ``counts`` indexed by rank.

    A common word's id is its rank, which compresses well, and its n-grams can be split across shards because its
    count is broadcast. All other words use their hash as their id. The choice of common words does not affect scores.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each common word, or 0 for any other word."""
        return np.where(
            word_ids < SPARSE_ID_OFFSET, self.counts.take(word_ids, mode="clip"), 0
        )

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's token count and the word ids of every trigram, as three arrays with the last word first."""
        words = split_words(texts, BY_SPACE)
        word_ids = _hash_vocabulary(words)
        order = np.argsort(word_ids)
        indices = find_sorted_indices(self.hashes, word_ids[order])
        word_ids[order[indices >= 0]] = self.ranks[indices[indices >= 0]]
        padded_ids = np.append(
            [BOUNDARY_ID, BOUNDARY_ID],
            pad_sequences(word_ids[words.codes], words.lengths, 2, BOUNDARY_ID),
        )
        starts = concat_ranges(
            lengths_to_offsets(words.lengths + 2)[:-1], words.lengths + 1
        )
        return words.lengths + 1, [
            padded_ids[2:][starts],
            padded_ids[1:][starts],
            padded_ids[starts],
        ]


def assign_shard(
    word_ids: np.ndarray, previous_ids: np.ndarray, num_shards: int
) -> np.ndarray:
    """Assign each n-gram to a shard by hashing its last word if that word is rare, otherwise its last two words."""
    return hash_to_bucket(
        hash_rows(word_ids, np.where(word_ids < SPARSE_ID_OFFSET, previous_ids, 0)),
        num_shards,
    )


def count_words(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return each distinct ``word``, as a hash, with its ``count``."""
    block_size = block_bytes(texts.sparkSession)

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, block_size):
            words = split_words(batch["text"], BY_SPACE)
            hashes = _hash_vocabulary(words)
            yield pack_by_bucket(
                hash_to_bucket(hash_rows(hashes), num_buckets),
                hashes,
                np.bincount(words.codes),
            )

    def merge_counts(batches: Batches) -> Batches:
        if totals := summed(iter_packed_blocks(batches), keys=1):
            yield pa.record_batch(totals, names=["word", "count"])

    partial_counts = repartition_by_bucket(
        map_batches(texts, compute_partial_counts, PACKED_BLOCK_SCHEMA), num_buckets
    )
    return materialize(
        map_batches(partial_counts, merge_counts, "word long, count long"),
        "word_counts",
    )


def select_common_words(
    word_counts: DataFrame, num_docs: int, max_words: int
) -> CommonWords:
    """Select up to ``max_words`` of the most frequent words. Words tied on count are all included or all excluded."""
    # The histogram is safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = (
        word_counts.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    top_words = word_counts.filter(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    ranked = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    hashes = ranked["word"].to_numpy()
    order = np.argsort(hashes)
    return CommonWords(
        hashes[order], order + 1, np.append(num_docs, ranked["count"].to_numpy())
    )


def count_trigrams(
    texts: DataFrame, common_words_bc: Broadcast, num_shards: int
) -> DataFrame:
    """Count trigrams and return them as packed blocks, with one partition per shard.

    Each entry holds a distinct trigram's word ids (last word first), its count, and its middle word's count if that
    word is rare. To avoid skew, counts are aggregated before the shuffle to shards, using a key that spreads even the
    most frequent bigram across buckets.
    """
    block_size = block_bytes(texts.sparkSession)

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, block_size):
            _, path = common_words_bc.value.trigrams(batch["text"])
            word_ids, previous_ids, first_ids, counts = sum_by_key(
                path, [np.ones(len(path[0]), np.int64)]
            )
            partition_key = np.where(
                previous_ids < SPARSE_ID_OFFSET,
                hash_rows(word_ids, previous_ids, first_ids),
                hash_rows(previous_ids),
            )
            yield pack_by_bucket(
                hash_to_bucket(partition_key, num_shards),
                word_ids,
                previous_ids,
                first_ids,
                counts,
            )

    def merge_counts(batches: Batches) -> Batches:
        if totals := summed(iter_packed_blocks(batches), keys=3):
            word_ids, previous_ids, _, counts = totals
            rare_rows = np.flatnonzero(previous_ids >= SPARSE_ID_OFFSET)
            group_ids = np.unique(previous_ids[rare_rows], return_inverse=True)[1]
            previous_counts = np.zeros_like(counts)
            previous_counts[rare_rows] = np.bincount(group_ids, counts[rare_rows])[
                group_ids
            ]
            yield pack_by_bucket(
                assign_shard(word_ids, previous_ids, num_shards),
                *totals,
                previous_counts,
            )

    partial_counts = repartition_by_bucket(
        map_batches(texts, compute_partial_counts, PACKED_BLOCK_SCHEMA), num_shards
    )
    return repartition_by_bucket(
        map_batches(partial_counts, merge_counts, PACKED_BLOCK_SCHEMA), num_shards
    )

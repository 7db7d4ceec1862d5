"""A document-partitioned positional inverted index with phrase and proximity search.

The index is a table of segments. Each segment covers a few megabytes of documents, numbers their words consecutively,
and stores each term's sorted positions. Posting lists are therefore bounded by the segment size, even for the most
frequent term, and segments are built and searched without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lootline.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from lootline.llm.corpus import deduplicate_texts_by_id
from lootline.llm.execution import (
    Batches,
    frugally,
    map_batches,
    slice_by_size,
    rebatch_by_text_size,
)
from lootline.llm.parcels import pack, unpack
from lootline.llm.words import BY_PUNCTUATION, split_words
from lootline.operators.balance import ensure_parallelism

SEGMENT_BYTES = 4 << 20

_SCHEMA = "doc_ids array<long>, lengths array<long>, terms string, frequencies binary, positions binary"
# Rows are megabytes in size, so Parquet must check its buffer size after every row.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
_CANDIDATES_PER_BATCH = 1 << 19


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in ``docs``, write the index to a new directory at ``path``, and return it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Document ids follow
    :func:`deduplicate_texts_by_id`.
    """

    def build_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, segment_bytes):
            words = split_words(batch["text"], BY_PUNCTUATION)
            frequencies = np.bincount(words.codes)
            positions = (
                np.sort(
                    words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
                )
                & 0xFFFFFFFF
            )
            deltas = np.diff(positions, prepend=0)
            term_offsets = lengths_to_offsets(frequencies)[:-1]
            deltas[term_offsets] = positions[term_offsets]
            yield pa.record_batch(
                {
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "lengths": [words.lengths],
                    "terms": [
                        " ".join(words.vocabulary.to_numpy(zero_copy_only=False))
                    ],
                    "frequencies": [pack(frequencies)],
                    "positions": [pack(deltas)],
                }
            )

    segments = map_batches(
        ensure_parallelism(deduplicate_texts_by_id(docs), ["doc_id"]),
        build_segments,
        _SCHEMA,
    )
    with frugally(docs.sparkSession):
        segments.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`write_index`."""
    return spark.read.schema(_SCHEMA).parquet(path)


class Hits(NamedTuple):
    """Phrase matches: phrase index, document index, and start and end positions within the segment."""

    phrase: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Segment:
    """One row of an index, unpacked for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.doc_ids = batch["doc_ids"][row].values.to_numpy()
        self.doc_starts = lengths_to_offsets(batch["lengths"][row].values.to_numpy())
        (self._frequencies,) = unpack(batch["frequencies"][row].as_py())
        self._terms = pc.split_pattern(batch["terms"][row : row + 1], " ").flatten()[
            : len(self._frequencies)
        ]
        self._firsts = lengths_to_offsets(self._frequencies)[:-1]
        prefix_sums = lengths_to_offsets(unpack(batch["positions"][row].as_py())[0])
        # Put the term id in the high bits and the position in the low bits, so all postings form one sorted array.
        bases = (np.arange(len(self._firsts)) << 32) - prefix_sums[self._firsts]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(bases, self._frequencies),
            np.iinfo(np.int64).max,
        )

    def term_numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id in this segment, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(words.cast(self._terms.type), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def search(self, phrases: np.ndarray, slop: int) -> Iterator[Hits]:
        """Yield in-order matches of ``phrases`` (one row of term ids each) with at most ``slop`` intervening words."""
        searchable_ids = np.flatnonzero((phrases >= 0).all(axis=1))
        phrases = phrases[searchable_ids]
        frequency_order = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch_slice in slice_by_size(
            self._frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            counts = self._frequencies[rarest_terms[batch_slice]]
            phrase_ids = get_parent_indices(counts) + batch_slice.start
            start = (
                self._postings[
                    concat_ranges(self._firsts[rarest_terms[batch_slice]], counts)
                ]
                & 0xFFFFFFFF
            ) - frequency_order[phrase_ids, 0]
            for rank in range(1, phrases.shape[1]):
                offset = frequency_order[phrase_ids, rank]
                within_slop = (
                    self._next(phrases[phrase_ids, offset], start + offset - slop)
                    <= start + offset + slop
                )
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            phrase_ids, start, end = self._in_order(phrases, phrase_ids, start, slop)
            doc_indices = np.searchsorted(self.doc_starts, start, "right") - 1
            within_doc = end <= self.doc_starts[doc_indices + 1]
            yield Hits(
                searchable_ids[phrase_ids[within_doc]],
                doc_indices[within_doc],
                start[within_doc],
                end[within_doc],
            )

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value beyond all positions if none."""
        bases = term_ids << 32
        return (
            self._postings[
                np.searchsorted(self._postings, bases + np.maximum(positions, 0))
            ]
            - bases
        )

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_ids: np.ndarray,
        candidate_starts: np.ndarray,
        slop: int,
    ) -> list[np.ndarray]:
        """Verify term order from every start within ``slop`` of a candidate. Return phrase ids, starts and ends."""
        matches = []
        for shift in range(slop + 1):
            active_ids = phrase_ids
            start = candidate_starts - shift
            end = candidate_starts - shift
            for offset in range(phrases.shape[1]):
                position = self._next(phrases[active_ids, offset], end)
                within_slop = position <= start + offset + (slop if offset else 0)
                active_ids = active_ids[within_slop]
                start = start[within_slop]
                end = position[within_slop] + 1
            matches.append((active_ids, start, end))
        return [np.concatenate(column) for column in zip(*matches, strict=True)]

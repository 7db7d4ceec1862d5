"""Benchmark decontamination: find benchmark passages in training documents using a positional index."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lootline.llm.arrays import lengths_to_offsets, concat_ranges, argsort_rows
from lootline.llm.corpus import compute_corpus_size, sanitize_text, exclude_documents
from lootline.llm.execution import Batches, map_batches, materialize
from lootline.llm.postings import Hits, Segment, write_index
from lootline.llm.words import BY_PUNCTUATION, split_words
from lootline.operators.lineage import new_checkpoint_path
from lootline.storage import Storage

WINDOW_WORDS = 10
# Approximate text size of each broadcast benchmark block. The index is scanned once per block.
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = "doc_id long, item_id string, start long, end long"


class _BenchmarkWindows:
    """The distinct word windows (n-grams) of each item in a benchmark block."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), BY_PUNCTUATION)
        self._vocabulary = words.vocabulary
        widths = np.minimum(words.lengths, window)
        offsets = lengths_to_offsets(words.lengths)
        self._by_width = []
        for width in np.unique(widths[widths > 0]):
            item_indices = np.flatnonzero(widths == width)
            counts = words.lengths[item_indices] - width + 1
            codes = np.lib.stride_tricks.sliding_window_view(words.codes, width)[
                concat_ranges(offsets[item_indices], counts)
            ]
            unique_windows = np.unique(
                np.column_stack(
                    [np.repeat(item_indices, counts).astype(codes.dtype), codes]
                ),
                axis=0,
            )
            self._by_width.append((unique_windows[:, 0], unique_windows[:, 1:]))

    def matches(self, segment: Segment, slop: int) -> Iterator[pa.RecordBatch]:
        term_ids = segment.term_numbers(self._vocabulary)
        for item_indices, codes in self._by_width:
            for hits in segment.search(term_ids[codes], slop):
                if len(hits.phrase):
                    yield self._passages(
                        segment, hits, item_indices[hits.phrase].astype(np.int64)
                    )

    def _passages(
        self, segment: Segment, hits: Hits, item_indices: np.ndarray
    ) -> pa.RecordBatch:
        """Merge each item's overlapping hits into passages."""
        order = argsort_rows(item_indices, hits.start)
        item_indices = item_indices[order]
        doc_indices = hits.document[order]
        starts = hits.start[order]
        ends = hits.end[order]
        max_end_keys = np.maximum.accumulate(item_indices << 32 | ends)
        first_hits = np.flatnonzero(
            np.append(True, (item_indices << 32 | starts)[1:] >= max_end_keys[:-1])
        )
        doc_offsets = segment.doc_starts[doc_indices[first_hits]]
        return pa.record_batch(
            {
                "doc_id": segment.doc_ids[doc_indices[first_hits]],
                "item_id": self._item_ids.take(item_indices[first_hits]),
                "start": starts[first_hits] - doc_offsets,
                "end": np.maximum.reduceat(ends, first_hits) - doc_offsets,
            }
        )


def find_contaminated_passages(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document spans that match benchmark windows: ``doc_id``, ``item_id``, ``start``, ``end``.

    A window is ``window`` consecutive words of an item's ``text``, or all its words if it has fewer; an item without
    words has no windows. A window matches when its words appear in order in one document, with at most ``slop``
    intervening words in total. Positions are zero-based word offsets, ``end`` is exclusive, and spans may overlap.
    Item ids are cast to strings. The result is materialized and no longer depends on the index.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    num_blocks = compute_corpus_size(items_df)[1] // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    passage_dfs = (
        _search_index(index_df, items_df.filter(block_id == i).distinct(), window, slop)
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, passage_dfs)


def _search_index(
    index_df: DataFrame, items_df: DataFrame, window: int, slop: int
) -> DataFrame:
    broadcast_windows = index_df.sparkSession.sparkContext.broadcast(
        _BenchmarkWindows(items_df.toArrow(), window)
    )

    def search_segments(batches: Batches) -> Batches:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from broadcast_windows.value.matches(
                    Segment(batch, row_index), slop
                )

    passages_df = materialize(
        map_batches(index_df, search_segments, _MATCH_SCHEMA), "passages"
    )
    broadcast_windows.unpersist()
    return passages_df


def _count_covered_words(spans: Column) -> Column:
    """Count the distinct word positions covered by ``spans``, which must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        covered = acc["covered"] + max_end - greatest(acc["reached"], span["start"])
        return struct(covered.alias("covered"), max_end.alias("reached"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("covered"), zero.alias("reached")), add_span
    )["covered"]


def compute_contamination(index_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (words covered by a passage) and sorted ``item_ids`` for each indexed ``doc_id``.

    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    docs_df = index_df.select(inline(arrays_zip("doc_ids", "lengths"))).toDF(
        "doc_id", "n_words"
    )
    coverage_df = passages_df.groupBy("doc_id").agg(
        _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return docs_df.join(coverage_df, "doc_id", "left").withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents matched by :func:`find_contaminated_passages`, preserving all columns."""
    index_path = new_checkpoint_path(docs_df.sparkSession, "postings")
    passages_df = find_contaminated_passages(
        write_index(docs_df, index_path), benchmark_df, window, slop
    )
    Storage(docs_df.sparkSession).remove_folder(index_path)
    return exclude_documents(docs_df, passages_df.select("doc_id").distinct())

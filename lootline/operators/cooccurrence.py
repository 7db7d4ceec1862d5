"""Pairwise co-occurrence counts for large sets, such as the buyers of each item in a shop.

Sets are numbered and grouped into blocks. Each member is reduced to one bit mask per block it occurs in,
which allows map-side aggregation. Tasks multiply the masks into one small matrix per block pair, so a member's
set pairs are never enumerated.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from lootline.operators.joins import lookup_join
from lootline.operators.lineage import materialise
from lootline.operators.ordered import OrderedGroups

WORDS_PER_BLOCK = 4
_BITS_PER_WORD = 64


def count_common_members(
    memberships: DataFrame, min_shared: int, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return the set pairs with at least ``min_shared`` common members, given rows of set ``name`` and ``member``.

    The result has ``name_a`` < ``name_b``, ``size_a``, ``size_b`` and ``shared``. A block holds 64 sets per word.
    """
    sizes = (
        memberships.groupBy("name")
        .agg(count_distinct("member").alias("size"))
        .filter(col("size") >= min_shared)
    )
    indexed_sets = materialise(
        OrderedGroups.by(sizes, [], ["name"]).running_sum(number=lit(1)).rows, "sets"
    )
    masks = _build_bit_masks(
        lookup_join(memberships, indexed_sets.drop("size"), ["name"], "inner"),
        words_per_block,
    )
    pairs = _count_cooccurrences(masks, words_per_block * _BITS_PER_WORD).filter(
        col("shared") >= min_shared
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            indexed_sets.toDF(f"name_{side}", f"size_{side}", side),
            [side],
            "inner",
        )
    return pairs.select("name_a", "name_b", "size_a", "size_b", "shared")


def _build_bit_masks(memberships: DataFrame, words_per_block: int) -> DataFrame:
    """Encode each member's set ``number``s as bit masks, with one row per pair of its blocks, including self-pairs."""
    word = expr(f"number div {_BITS_PER_WORD} % {words_per_block}")
    bit = expr(f"shiftleft(1L, int(number % {_BITS_PER_WORD}))")
    mask = array(
        *(
            bit_or(when(word == index, bit).otherwise(0))
            for index in range(words_per_block)
        )
    )
    return (
        memberships.groupBy(
            "member",
            expr(f"number div {words_per_block * _BITS_PER_WORD}").alias("block"),
        )
        .agg(mask.alias("mask"))
        .groupBy("member")
        .agg(sort_array(collect_list(struct("block", "mask"))).alias("masks"))
        .select("masks", posexplode("masks").alias("place", "second"))
        .select(inline(F.slice("masks", 1, col("place") + 1)), "second.*")
        .toDF("block_a", "mask_a", "block_b", "mask_b")
    )


def _count_cooccurrences(masks: DataFrame, block_size: int) -> DataFrame:
    """Count the members ``shared`` by each pair of sets ``a`` < ``b``, omitting pairs with none."""

    def unpack_bits(mask_array: pa.ListArray) -> np.ndarray:
        mask_bytes = (
            mask_array.flatten()
            .to_numpy()
            .astype("<i8")
            .view(np.uint8)
            .reshape(len(mask_array), -1)
        )
        return np.unpackbits(mask_bytes, axis=1, bitorder="little").astype(float)

    def iter_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], np.ndarray]]:
        for batch in batches:
            block_pairs = np.column_stack([batch["block_a"], batch["block_b"]])
            run_starts = np.flatnonzero(
                np.diff(block_pairs, axis=0, prepend=-1).any(axis=1)
            )
            for start, end in pairwise([*run_starts, len(batch)]):
                yield block_pairs[start].tolist(), unpack_bits(
                    batch["mask_a"][start:end]
                ).T @ unpack_bits(batch["mask_b"][start:end])

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block_a, block_b), entries in groupby(
            iter_partial_products(batches), lambda entry: entry[0]
        ):
            counts = sum(product for _, product in entries).astype(np.int64)
            a, b = np.nonzero(np.triu(counts, 1) if block_a == block_b else counts)
            yield pa.record_batch(
                {
                    "a": block_a * block_size + a,
                    "b": block_b * block_size + b,
                    "shared": counts[a, b],
                }
            )

    partial_counts = masks.sortWithinPartitions("block_a", "block_b").mapInArrow(
        multiply_blocks, "a bigint, b bigint, shared bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))

"""Partition ordered groups of rows into contiguous shards, minimising the size of the largest shard.

Spark computes each group's cumulative byte offset. A greedy scan over the offsets checks whether a shard capacity
is feasible, and a binary search finds the minimum feasible capacity. A scan looks up only one offset per shard, so
it reads a few small pages of the offset index regardless of the number of groups.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from lootline.llm.corpus import sanitize_text
from lootline.llm.execution import materialize
from lootline.operators.balance import shuffle_partitions
from lootline.operators.joins import lookup_join

# Byte range covered by one page of the offset index. A group has at least one byte, which bounds the groups per page.
PAGE_BYTES = 1 << 18
_PAGES_PER_READ = 16


class _Group(NamedTuple):
    start: int
    end: int
    first_row: int


class _GroupOffsetIndex:
    """An index of groups as contiguous byte ranges, loaded lazily in pages."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._pages: dict[int, list[_Group]] = {}
        total_bytes, max_group_bytes = groups.agg(
            F.max("end"), F.max(col("end") - col("start"))
        ).first()
        self.total = total_bytes or 0
        self.largest = max_group_bytes or 0

    def group_at(self, offset: int, stride: int) -> _Group:
        """Return the group containing ``offset``. On a cache miss, also prefetch pages at intervals of ``stride``."""
        page = offset // PAGE_BYTES
        if page not in self._pages:
            prefetch_offsets = (
                offset + step * stride for step in range(_PAGES_PER_READ)
            )
            self._read(
                {pos // PAGE_BYTES for pos in prefetch_offsets if 0 <= pos < self.total}
                - self._pages.keys()
            )
        groups = self._pages[page]
        return groups[bisect_right(groups, offset, key=lambda group: group.start) - 1]

    def _read(self, pages: set[int]) -> None:
        page_bounds = {
            page: (page * PAGE_BYTES, (page + 1) * PAGE_BYTES) for page in pages
        }
        overlaps_pages = reduce(
            or_,
            (
                (col("end") > low) & (col("start") < high)
                for low, high in page_bounds.values()
            ),
        )
        groups = sorted(
            _Group(*row)
            for row in self._groups.filter(overlaps_pages)
            .select(*_Group._fields)
            .collect()
        )
        for page, (low, high) in page_bounds.items():
            self._pages[page] = [
                group for group in groups if group.end > low and group.start < high
            ]

    def farthest_cut(self, start: int, capacity: int) -> int:
        """Return the end offset of the largest shard that begins at ``start``."""
        return (
            self.total
            if start + capacity >= self.total
            else self.group_at(start + capacity, capacity).start
        )

    def earliest_cut(self, end: int, capacity: int) -> int:
        """Return the start offset of the largest shard that ends at ``end``."""
        return (
            0 if end <= capacity else self.group_at(end - capacity - 1, -capacity).end
        )


def _find_min_capacity(axis: _GroupOffsetIndex, num_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = axis.farthest_cut(offset, capacity)
        return offset == axis.total

    # The minimum is usually just above this bound, so an exponential search keeps the scans on cached pages.
    lower_bound = max(axis.largest, -(-axis.total // num_shards))
    slack = 1
    while not is_feasible(lower_bound + slack):
        slack *= 2
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=is_feasible
    )


def _find_shard_boundaries(
    axis: _GroupOffsetIndex, num_shards: int, capacity: int
) -> list[_Group]:
    """Return the first group of each shard, splitting the remaining bytes as evenly as ``capacity`` allows."""
    min_starts = [axis.total]
    for _ in range(num_shards - 1):
        min_starts.append(axis.earliest_cut(min_starts[-1], capacity))

    first_groups, start = [], 0
    for remaining in range(num_shards, 0, -1):
        if start == axis.total:
            break
        target_size = (axis.total - start) // remaining
        first_groups.append(axis.group_at(start, target_size))
        boundary_group = axis.group_at(
            min(start + target_size, axis.total - 1), target_size
        )
        balanced_cut = min(
            boundary_group.start,
            boundary_group.end,
            key=lambda cut: abs(cut - start - target_size),
        )
        start = min(
            max(balanced_cut, first_groups[-1].end, min_starts[remaining - 1]),
            axis.farthest_cut(start, capacity),
        )
    return first_groups


def _with_offsets(items: DataFrame) -> DataFrame:
    """Add the cumulative offsets ``rows_before`` and ``bytes_before``. A large group spans many range partitions."""
    sort_cols = ["group", "order", "serial"]
    items = materialize(
        items.withColumn("serial", monotonically_increasing_id()), "shard_items"
    )
    partitioned = items.repartitionByRange(
        shuffle_partitions(items), *sort_cols
    ).withColumn("range", spark_partition_id())
    partitioned = materialize(partitioned, "shard_ranges")

    def sum_preceding(col_name: str, window: WindowSpec) -> Column:
        return F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(col_name)

    # One row per shuffle partition.
    partition_totals = partitioned.groupBy("range").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    global_window = Window.orderBy("range")
    partition_window = Window.partitionBy("range").orderBy(*sort_cols)
    partition_offsets = partition_totals.select(
        "range",
        sum_preceding("rows", global_window).alias("rows"),
        sum_preceding("bytes", global_window).alias("bytes"),
    )
    return partitioned.join(broadcast(partition_offsets), "range").select(
        "row",
        "group",
        "size",
        (col("rows") + row_number().over(partition_window) - 1).alias("rows_before"),
        (col("bytes") + sum_preceding("size", partition_window)).alias("bytes_before"),
    )


def minimax_shards(
    rows: DataFrame, num_shards: int, group: str, size: str, order: str
) -> DataFrame:
    """Add each row's ``shard``, its consecutive ``slot`` in that shard, and the maximum shard size as ``capacity``.

    Rows are sorted by ``group`` and then ``order``, nulls first, and a group is never split. A ``size`` that is
    null or below 1 counts as 1. Duplicate rows get adjacent slots. Trailing shards are empty if there are too few
    groups. Existing columns with the three output names are replaced. Every column is shuffled, so pass narrow rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    items = rows.select(
        struct("*").alias("row"),
        col(group).alias("group"),
        col(order).alias("order"),
        greatest(col(size), lit(1)).cast("long").alias("size"),
    )
    items_with_offsets = materialize(_with_offsets(items), "shard_places")
    groups = items_with_offsets.groupBy("group").agg(
        F.min("bytes_before").alias("start"),
        F.max(col("bytes_before") + col("size")).alias("end"),
        F.min("rows_before").alias("first_row"),
    )
    offset_index = _GroupOffsetIndex(
        materialize(groups.drop("group").orderBy("start"), "shard_groups")
    )
    capacity = _find_min_capacity(offset_index, num_shards)

    first_rows = lit(
        [
            first_group.first_row
            for first_group in _find_shard_boundaries(
                offset_index, num_shards, capacity
            )
        ]
    ).cast("array<long>")
    shard_id = (
        F.size(F.filter(first_rows, lambda first_row: first_row <= col("rows_before")))
        - 1
    )
    passthrough_cols = [
        name
        for name in rows.columns
        if name.lower() not in ("shard", "slot", "capacity")
    ]
    return items_with_offsets.withColumn("shard", shard_id).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("rows_before") - get(first_rows, "shard")).alias("slot"),
        lit(capacity).cast("long").alias("capacity"),
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("text_sha256")


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign every row of ``docs`` to a shard using :func:`minimax_shards`, without shuffling any text.

    Identical texts form a group, with null treated as empty. Groups are ordered by ``text_sha256`` to mix the sources.
    A row's ``size`` is its text's UTF-8 byte length plus one for a separator. ``text_crc32`` is a checksum for readers.
    """
    text_bytes = sanitize_text().cast("binary")
    rows = docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        _text_digest(),
    )
    return minimax_shards(
        rows, num_shards, group="text_sha256", size="size", order="doc_id"
    )


def write_shards(docs: DataFrame, num_shards: int, folder: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to a new folder, partitioned by shard and sorted by slot."""
    distinct_texts = docs.select(
        _text_digest(), sanitize_text().alias("text")
    ).distinct()
    sharded_docs = lookup_join(
        shard_documents(docs, num_shards), distinct_texts, ["text_sha256"], "inner"
    )
    sharded_docs.select("slot", "doc_id", "text", "shard").orderBy(
        "shard", "slot"
    ).write.parquet(folder, partitionBy="shard")

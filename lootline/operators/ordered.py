"""Running aggregates and previous-row lookups over groups of any size.

A window partitioned by key sends all rows of a key to one task. That suits ordinary groups, which use such
a window and a single shuffle. Hot groups are instead range-partitioned into slices of roughly equal size,
and the window runs within each slice. The carry-over from preceding slices is computed from one summary
per slice and joined back: a two-level prefix scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from lootline.operators.balance import detect_hot_groups
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.stacking import union_all

Fold = Callable[[DataFrame], DataFrame]

_SLICE_COLUMN = "_slice"


def drop_copies(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Use as the ``Fold`` when only identical rows can tie in the sort order."""
    return rows.distinct()


def drop_copies_in_ranges(
    rows: DataFrame, along: Sequence[str], tasks: int
) -> DataFrame:
    """Deduplicate ``rows`` with a shuffle that also range-partitions them by ``along`` into ``tasks`` partitions.

    Range partitioning cannot split duplicates, so heavily duplicated rows are combined on the map side first.
    ``rows`` is read several times, so it should be a scan or a checkpoint.
    """
    if (is_hot := detect_hot_groups(rows, along)) is not None:
        rows = rows.filter(~is_hot).union(drop_copies(rows.filter(is_hot)))
    return drop_copies(rows.repartitionByRange(tasks, *along))


def _no_ties(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _ScanSpec:
    """Specification of one prefix-scan column, which ``within`` computes over a window.

    For hot groups, ``carry`` accumulates each preceding slice's ``summary``; ``merge`` combines that with the local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _WholeGroups:
    """Groups that each fit in a single task."""

    rows: DataFrame

    def scan(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        specs: Mapping[str, _ScanSpec],
    ) -> Self:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return replace(
            self,
            rows=self.rows.withColumns(
                {name: spec.within(window) for name, spec in specs.items()}
            ),
        )


@dataclass(frozen=True)
class _SlicedGroups:
    """Groups split into slices. ``rows`` has one partition per slice; ``unplaced`` is the same data, in any partitioning."""

    rows: DataFrame
    unplaced: DataFrame
    num_slices: int

    @classmethod
    def cut(cls, rows: DataFrame, along: Sequence[str]) -> Self:
        # Checkpoint the slices so that every downstream reader sees the same range boundaries.
        sliced = checkpoint_eagerly(
            rows.repartitionByRange(*along).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
        )
        num_slices = sliced.rdd.getNumPartitions()
        return cls(
            (
                sliced.repartitionById(num_slices, _SLICE_COLUMN)
                if num_slices > 1
                else sliced
            ),
            sliced,
            num_slices,
        )

    def scan(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        specs: Mapping[str, _ScanSpec],
    ) -> Self:
        window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order_by)
        local_cols = {name: spec.within(window) for name, spec in specs.items()}
        if self.num_slices <= 1:
            return replace(self, rows=self.rows.withColumns(local_cols))

        join_key = struct(_SLICE_COLUMN, *keys)
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carried = struct(
            *(
                spec.carry(col(name)).over(preceding_slices).alias(name)
                for name, spec in specs.items()
            )
        )
        # Safe to broadcast: one row per slice plus one per hot group, so at most three per shuffle partition.
        carries = (
            self.unplaced.groupBy(_SLICE_COLUMN, *keys)
            .agg(*(spec.summary.alias(name) for name, spec in specs.items()))
            .select(join_key.alias("_part"), carried.alias("_carried"))
        )
        scanned = (
            self.rows.join(broadcast(carries), join_key == col("_part"), "left")
            .withColumns(
                {
                    name: spec.merge(local_cols[name], col("_carried")[name])
                    for name, spec in specs.items()
                }
            )
            .drop(*carries.columns)
        )
        return replace(self, rows=scanned, unplaced=scanned)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within each key. Create with :meth:`by`, add columns, then read :attr:`rows`."""

    _parts: tuple[_WholeGroups | _SlicedGroups, ...]
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        merge_ties: Fold = _no_ties,
    ) -> Self:
        """Order ``rows`` ascending by ``order_by`` within ``keys``; with no keys, all rows form one group.

        ``merge_ties`` is an aggregation within ``keys`` that leaves no two rows tied on ``order_by``. For ordinary
        groups it reuses the window's shuffle. For hot groups it runs first, since ties cannot be split across slices.
        With keys, ``rows`` is read up to three times, so it should be a scan or a checkpoint.
        """

        def partition_by_key(df: DataFrame) -> _WholeGroups:
            return _WholeGroups(merge_ties(df.repartition(*keys)))

        def partition_by_range(df: DataFrame) -> _SlicedGroups:
            return _SlicedGroups.cut(merge_ties(df), [*keys, *order_by])

        if not keys:
            parts = (partition_by_range(rows),)
        elif (is_hot := detect_hot_groups(rows, keys)) is None:
            parts = (partition_by_key(rows),)
        else:
            parts = (
                partition_by_key(rows.filter(~is_hot)),
                partition_by_range(rows.filter(is_hot)),
            )
        return cls(parts, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The rows after merging ties, with all columns added so far."""
        return union_all(part.rows.drop(_SLICE_COLUMN) for part in self._parts)

    def running_sum(self, **values: Column) -> Self:
        """Add the running sum of each non-null value, up to and including the current row."""
        return self._running(
            values, F.sum, lambda local, carried: local + coalesce(carried, lit(0))
        )

    def running_min(self, **values: Column) -> Self:
        """Add the running minimum of each value, ignoring nulls."""
        return self._running(values, F.min, least)

    def running_max(self, **values: Column) -> Self:
        """Add the running maximum of each value, ignoring nulls."""
        return self._running(values, F.max, greatest)

    def earlier_max(self, **values: Column) -> Self:
        """Add the running maximum of each value, excluding the current row."""
        return self._running(values, F.max, greatest, last_row=-1)

    def with_previous(self, *columns: str) -> Self:
        """Add ``previous``: a struct of ``columns`` from the preceding row, null on the group's first row."""
        value = struct(*columns)
        last_value = max_by(value, struct(*self._order))
        return self._scan(
            {"previous": _ScanSpec(lag(value).over, last_value, last, coalesce)}
        )

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
        last_row: int = Window.currentRow,
    ) -> Self:
        def over_running_frame(agg_expr: Column) -> Callable[[WindowSpec], Column]:
            return lambda window: agg_expr.over(
                window.rowsBetween(Window.unboundedPreceding, last_row)
            )

        agg_exprs = {name: aggregate(value) for name, value in values.items()}
        return self._scan(
            {
                name: _ScanSpec(over_running_frame(expr), expr, aggregate, merge)
                for name, expr in agg_exprs.items()
            }
        )

    def _scan(self, specs: Mapping[str, _ScanSpec]) -> Self:
        return replace(
            self,
            _parts=tuple(
                part.scan(self._keys, self._order, specs) for part in self._parts
            ),
        )

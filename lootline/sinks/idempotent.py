"""Idempotent table sinks for writers that may be retried, such as a replayed micro-batch.

Both table types can be partitioned by the date of a timestamp column, and their files are sorted by an internal
``slot`` column: the row's minute, or a hash bucket of its key. Each batch filters on its dates and slots so that
Parquet can skip the rest. Compaction rewrites only the partitions that have grown. The cost of a batch therefore
scales with the batch size rather than the table size.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from lootline.functions.clock import MINUTE, bucket_start_micros, utc_date
from lootline.operators.joins import semi_join, anti_join_history
from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.warehouse import Warehouse, is_fragmented

DATE = "event_date"
APPENDS_PER_TIDYING = 50
KEY_SLOTS = 1 << 14

_SLOT = "slot"
# Table metadata key that stores each partition's size as of its last rewrite.
_TIDY_BYTES = "tidy_bytes"


def _key_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_SLOTS))


class _AppendableTable:
    """A table written in small appends, whose partitions can be compacted individually."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        dated_by: str | None,
        slot_expr: Column,
    ):
        self._warehouse = warehouse
        self.name = name
        self._dated_by = dated_by
        self._partition_by = [DATE] if dated_by else []
        self._placing = (
            {_SLOT: slot_expr, DATE: utc_date(dated_by)}
            if dated_by
            else {_SLOT: slot_expr}
        )
        storage_schema = (
            f"{schema}, {_SLOT} bigint, {DATE} date"
            if dated_by
            else f"{schema}, {_SLOT} bigint"
        )
        warehouse.ensure(name, StructType.fromDDL(storage_schema), self._partition_by)

    def is_empty(self) -> bool:
        return self._warehouse.is_empty(self.name)

    def read(
        self, since: date | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to dates from ``since`` onward and to the dates and slots in ``near``."""
        df = self._warehouse.table(self.name)
        if self.is_empty():
            # An explicitly empty relation lets the optimizer eliminate joins against it.
            df = df.limit(0)
        elif near is not None:
            pruning_exprs = (
                self._placing
                if self._dated_by in near.columns
                else {_SLOT: self._placing[_SLOT]}
            )
            # The collected sets are bounded by KEY_SLOTS or by the number of minutes the rows span.
            slots, *dates = near.agg(*map(collect_set, pruning_exprs.values())).first()
            df = df.filter(
                f"{_SLOT} IN ({', '.join(map(str, slots))})" if slots else "false"
            )
            df = df.filter(col(DATE).isin(*dates)) if dates else df
        return (df.filter(col(DATE) >= since) if since else df).drop(*self._placing)

    def append(self, rows: DataFrame, is_gathered: bool = False) -> None:
        bucketed_df = rows.withColumns(self._placing)
        clustered_df = (
            bucketed_df.hint("rebalance", DATE)
            if self._dated_by and not is_gathered
            else bucketed_df
        )
        self._warehouse.append(
            self.name, clustered_df.sortWithinPartitions(*self._partition_by, _SLOT)
        )

    def untidy_parts(self, if_doubled: bool = False) -> list[str]:
        """Return partitions with too many small files and, optionally, those that doubled since their last rewrite."""
        version = self._warehouse.require(self.name)
        compacted_bytes = version.notes.get(_TIDY_BYTES, {})
        return [
            partition
            for partition, usage in self._warehouse.usage(version).items()
            if is_fragmented(usage)
            or (if_doubled and usage.num_bytes >= 2 * compacted_bytes.get(partition, 0))
        ]

    def rewrite(
        self,
        parts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite the given partitions, applying ``transform`` to their rows."""
        if parts:
            df = self._warehouse.table(self.name)
            df = (
                df.filter(col(DATE).isin(list(map(date.fromisoformat, parts))))
                if self._dated_by
                else df
            )
            self.replace(transform(df.drop(*self._placing)), parts)

    def replace(self, rows: DataFrame, parts: Sequence[str] | None = None) -> None:
        warehouse = self._warehouse
        sort_cols = [*self._partition_by, _SLOT]
        sorted_df = (
            rows.withColumns(self._placing)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        staged = warehouse.stage(self.name, sorted_df, self._partition_by)
        sizes = {
            partition: usage.num_bytes
            for partition, usage in warehouse.usage(staged).items()
        }
        metadata = {
            _TIDY_BYTES: warehouse.require(self.name).notes.get(_TIDY_BYTES, {}) | sizes
        }
        warehouse.commit(replace(staged, notes=metadata), parts)


class DeduplicatedTable:
    """An append-only table with one row per key. The table itself serves as the deduplication state.

    Set ``is_streamed`` if a file stream reads the table. This disables compaction, since the stream would treat
    compacted files as new data.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
        is_streamed: bool = False,
    ):
        slot_expr = (
            bucket_start_micros(dated_by, MINUTE) if dated_by else _key_bucket(keys)
        )
        self._table = _AppendableTable(warehouse, name, schema, dated_by, slot_expr)
        self._keys = list(keys)
        self._is_streamed = is_streamed
        self._appends = count()

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table, optionally filtered to dates from ``since`` onward."""
        return self._table.read(since)

    def around(self, rows: DataFrame) -> DataFrame:
        """Return stored rows that could be duplicates of ``rows``: those in the same minutes, if date-partitioned."""
        return self._table.read(near=rows)

    def add(self, rows: DataFrame, is_gathered: bool = False) -> None:
        """Append the rows whose key is not yet in the table. ``rows`` must already be unique by key.

        Set ``is_gathered`` if the batch is read from a checkpoint in which each task covers a short time range.
        The batch is then written without a shuffle, unless some of its keys are already stored.
        """
        if not self._table.is_empty():
            rows = rows if is_gathered else checkpoint_eagerly(rows)
            existing_keys_df = self.around(rows).select(*self._keys)
            is_gathered = (
                is_gathered
                and semi_join(existing_keys_df, rows.select(*self._keys)).isEmpty()
            )
            rows = rows if is_gathered else anti_join_history(rows, existing_keys_df)
        self._table.append(rows, is_gathered)
        if not self._is_streamed and next(self._appends) % APPENDS_PER_TIDYING == 0:
            self._table.rewrite(self._table.untidy_parts())


class UpsertTable:
    """A merge-on-read table that supports upserts on plain Parquet.

    Changed rows are appended to ``<name>_changes`` with an increasing revision, and the view ``<name>`` returns
    the latest row for each key. Retrying revision N is idempotent as long as the writer derives it from the
    table state ``before`` N.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
    ):
        change_schema = f"{schema}, revision bigint, removed boolean"
        self._changes = _AppendableTable(
            warehouse, f"{name}_changes", change_schema, dated_by, _key_bucket(keys)
        )
        self._keys = list(keys)
        self._dated_by = dated_by
        self._columns = StructType.fromDDL(schema).names
        warehouse.define_view(name, self._latest_rows(self._changes.name))

    def read(
        self, before: int, since: date | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table built from the revisions below ``before``.

        ``since`` keeps rows on or after that date, and assumes that no revision moves a key to an earlier
        date. ``among`` filters the result with a semi join and must contain only key columns.
        """
        has_all_keys = among is not None and set(among.columns) == set(self._keys)
        changes = self._changes.read(since, among if has_all_keys else None).filter(
            col("revision") < before
        )
        if among is not None:
            changes = semi_join(changes, among)
        return changes.sparkSession.sql(self._latest_rows("changes"), changes=changes)

    def seed(self, rows: DataFrame) -> None:
        """Atomically load ``rows`` as the initial state before revision 0, if the table is empty."""
        if self._changes.is_empty():
            self._changes.replace(self._stamped(rows, -1))

    def upsert(
        self, rows: DataFrame, revision: int, removed: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``, and write tombstones for the stored rows in ``removed``."""
        changes = self._stamped(rows, revision)
        if removed is not None:
            changes = changes.unionByName(
                self._stamped(removed, revision, removed=True)
            )
        self._changes.append(changes)
        if revision and revision % APPENDS_PER_TIDYING == 0:
            # Waiting for a partition to double in size keeps compaction cost proportional to append cost.
            self._changes.rewrite(
                self._changes.untidy_parts(if_doubled=True),
                lambda df: self._folded(df, revision),
            )

    def _folded(self, changes: DataFrame, before: int) -> DataFrame:
        """Compact revisions below ``before``, which must never be replayed, to the latest row per key and date."""
        dates = [utc_date(self._dated_by)] if self._dated_by else []
        latest = max_by(struct(*changes.columns), "revision").alias("latest")
        base_df = (
            changes.filter(col("revision") < before)
            .groupBy(*self._keys, *dates)
            .agg(latest)
            .select("latest.*")
        )
        # Keep tombstones in date-partitioned tables, where they may still mask a row in an earlier partition.
        return (base_df if dates else base_df.filter("NOT removed")).union(
            changes.filter(col("revision") >= before)
        )

    def _stamped(
        self, rows: DataFrame, revision: int, removed: bool = False
    ) -> DataFrame:
        metadata_cols = {
            "revision": lit(revision).cast("bigint"),
            "removed": lit(removed),
        }
        return rows.select(*self._columns).withColumns(metadata_cols)

    def _latest_rows(self, source: str) -> str:
        keys = ", ".join(self._keys)
        values = ", ".join(
            [*(name for name in self._columns if name not in self._keys), "removed"]
        )
        select_list = ", ".join(
            name if name in self._keys else f"latest.{name} AS {name}"
            for name in self._columns
        )
        return (
            f"SELECT {select_list}"
            f" FROM (SELECT {keys}, max_by(struct({values}), revision) AS latest FROM {{{source}}} GROUP BY {keys})"
            " WHERE NOT latest.removed"
        )

"""Quarantine scripted players' rows from the catalog tables, so that reports reflect real players."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from lootline.functions.clock import parse_timestamp, utc_date
from lootline.functions.columns import saturating_sum
from lootline.ingest.events import EVENT_TABLES, from_stored_names
from lootline.models.scripts import get_latest_verdicts
from lootline.operators.joins import semi_join, anti_join
from lootline.operators.lineage import materialise
from lootline.operators.stacking import union_with_label
from lootline.session import map_concurrently
from lootline.sinks.warehouse import Warehouse

REMOVED_SUFFIX = "_removed"


def quarantine_hosts(warehouse: Warehouse, name: str, hosts: DataFrame) -> None:
    """Move the rows of ``hosts`` to ``<name>_removed`` and keep the rest in ``name``, without modifying existing files.

    Previously quarantined rows are restored if their host is no longer listed. Nothing is written if no rows need
    to move. The retained rows are published first, with a pointer to the staged quarantined rows, so an
    interrupted run loses no data.
    """
    warehouse.require_unstreamed(name)
    version = warehouse.require(name)
    quarantine_name = name + REMOVED_SUFFIX
    quarantine_version = warehouse.current(quarantine_name)
    if (quarantine_dir := version.notes.get("removed_rows")) and not (
        quarantine_version and quarantine_version.folder == quarantine_dir
    ):
        warehouse.publish(
            replace(version, name=quarantine_name, folder=quarantine_dir, notes={})
        )
    warehouse.ensure(quarantine_name, version.schema, version.partition_by)

    retained = warehouse.table(name)
    quarantined = warehouse.table(quarantine_name)
    if semi_join(retained, hosts).isEmpty() and anti_join(quarantined, hosts).isEmpty():
        return
    all_rows = retained.unionByName(quarantined)
    staged = warehouse.stage(
        quarantine_name, semi_join(all_rows, hosts), version.partition_by
    )
    warehouse.replace(
        name,
        anti_join(all_rows, hosts),
        version.partition_by,
        removed_rows=staged.folder,
    )
    warehouse.publish(staged)


def purge_scripted_players(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine hosts whose latest verdict marks them as scripted, and count kept and removed rows by table and day."""
    hosts = materialise(
        get_latest_verdicts(reviews).filter("verdict").select("host"), "scripted_hosts"
    )
    names = [table.name for table in EVENT_TABLES]
    map_concurrently(
        warehouse.spark, lambda name: quarantine_hosts(warehouse, name, hosts), names
    )

    def read_with_quarantined(name: str) -> DataFrame:
        return union_with_label(
            {
                suffix: from_stored_names(warehouse.table(name + suffix))
                for suffix in ("", REMOVED_SUFFIX)
            },
            "kind",
        )

    is_removed = col("kind") == REMOVED_SUFFIX
    return (
        union_with_label(
            {name: read_with_quarantined(name) for name in names}, "table_name"
        )
        .groupBy(
            "table_name", utc_date(parse_timestamp("event_time")).alias("event_date")
        )
        .agg(
            count_if(~is_removed).alias("rows_kept"),
            count_if(is_removed).alias("rows_removed"),
            count_distinct(when(is_removed, col("host"))).alias("players_removed"),
            saturating_sum(when(is_removed, col("cost"))).alias("revenue_removed"),
        )
    )

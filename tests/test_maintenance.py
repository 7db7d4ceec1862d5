"""Tests for landed table maintenance: catalog registration, schema evolution, file inventory and compaction."""

from pathlib import Path

import pytest

from lootline.ingest.events import PURCHASES, from_stored_names
from lootline.maintenance import catalog, compaction, files, purging, restoring
from lootline.plans import maintenance
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.landing import LandingPipeline
from tests.building import (
    DAY,
    timestamp_at,
    make_event,
    make_message,
    make_purchase,
    write_tables,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql


def test_exposed_tables_can_be_dropped_and_registered_again(
    spark, warehouse, awkward_data
):
    catalog.expose_landed_tables(warehouse, awkward_data)
    spark.sql(f"DROP TABLE {warehouse.database.qualified('landed_purchases')}")
    catalog.expose_landed_tables(warehouse, awkward_data)

    assert {"guilds", "purchases", "sword_purchases"} <= set(
        warehouse.database.list_tables()
    )
    assert all(
        awkward_data in path for path in warehouse.table("purchases").inputFiles()
    )
    actual = spark.sql(
        f"SELECT `User-Agent`, type FROM {warehouse.database.qualified('purchases')}"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        run_sql("SELECT user_agent, item_type FROM landed_purchases", awkward_data)
    )


def test_add_header_column_is_idempotent_and_preserves_existing_columns(
    warehouse, awkward_data
):
    catalog.register_landed_tables(warehouse, awkward_data, [PURCHASES])
    evolved_df = catalog.add_header_column(warehouse, "purchases", "Accept-Language")
    version = warehouse.current("purchases")
    assert_results_equal(
        evolved_df.drop("Accept-Language"),
        run_sql("FROM landed_purchases", awkward_data),
    )

    assert (
        catalog.add_header_column(warehouse, "purchases", "Accept-Language").columns
        == evolved_df.columns
    )
    assert warehouse.current("purchases") == version
    with pytest.raises(ValueError, match="only in case"):
        catalog.add_header_column(warehouse, "purchases", "Cost")


def test_file_inventory_counts_only_files_with_rows(spark, warehouse, tmp_path):
    for rows in (
        [make_purchase("ann", "edge", 5)] * 3,
        [make_purchase("bob", "edge", 5)],
    ):
        data_dir = write_tables(
            tmp_path / "data",
            landed_purchases=rows,
            landed_sword_purchases=[],
            landed_guilds=[],
        )
    table_dir = Path(data_dir, "landed_purchases.parquet")
    num_bytes = sum(path.stat().st_size for path in table_dir.iterdir())
    (table_dir / "_SUCCESS").touch()

    inventory_df = files.build_file_inventory(
        catalog.landed_tables(spark, data_dir), warehouse
    )
    assert inventory_df.columns == [
        "table_name",
        "num_rows",
        "num_files",
        "total_bytes",
        "num_small_files",
    ]
    assert collect_sorted_rows(inventory_df) == [
        ("guilds", 0, 0, 0, 0),
        ("purchases", 4, 2, num_bytes, 2),
        ("sword_purchases", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        warehouse.table(files.FILE_LISTING).select("num_rows")
    ) == [(1,), (3,)]


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_compaction_writes_one_file_per_small_date_partition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    layout = maintenance.compact_landed_tables(spark, data_dir).toArrow()
    assert_results_equal(
        layout.drop_columns("num_files"),
        run_sql(maintenance.LANDED_ROWS_BY_DATE_SQL, data_dir),
    )
    assert set(layout["num_files"].to_pylist()) == {1}


def test_compaction_splits_large_date_partition_and_preserves_rows(warehouse, tmp_path):
    rows = [make_purchase("ann", "edge", 5)] * 900 + [
        make_purchase(None, None, None, DAY),
        make_purchase("bob", "fang", 9, "soon"),
    ]
    data_dir = write_tables(tmp_path / "data", landed_purchases=rows)
    (source_file,) = Path(data_dir).rglob("part*")
    catalog.register_landed_tables(warehouse, data_dir, [PURCHASES])

    compacted_df = compaction.compact_table(
        warehouse, "purchases", target_bytes=source_file.stat().st_size // 3
    )
    assert collect_sorted_rows(
        compaction.daily_layout(compacted_df).select("num_rows", "num_files")
    ) == [(1, 1), (1, 1), (900, 3)]
    recompacted_df = compaction.compact_table(warehouse, "purchases")
    assert_results_equal(
        from_stored_names(recompacted_df).drop("event_date"),
        run_sql("FROM landed_purchases", data_dir),
    )
    assert all(
        warehouse.current("purchases").folder.removeprefix("file:") in path
        for path in recompacted_df.inputFiles()
    )


def test_rewrite_that_alters_rows_is_not_published(
    warehouse, awkward_data, monkeypatch
):
    original_stage = Warehouse.stage
    monkeypatch.setattr(
        Warehouse,
        "stage",
        lambda self, name, df, partition_by: original_stage(
            self, name, df.fillna(0), partition_by
        ),
    )
    catalog.register_landed_tables(warehouse, awkward_data, [PURCHASES])
    with pytest.raises(RuntimeError, match="differs from purchases"):
        compaction.compact_table(warehouse, "purchases")
    assert all(
        awkward_data in path for path in warehouse.table("purchases").inputFiles()
    )


def test_streaming_sink_can_only_be_rewritten_into_another_table(feed, warehouse):
    feed.send(make_message(1, make_event("purchase_sword", Cookie="c")))
    LandingPipeline(feed.topic, warehouse, "earliest").catch_up()
    with pytest.raises(ValueError, match="a stream lands in purchases"):
        compaction.compact_table(warehouse, "purchases")
    with pytest.raises(ValueError, match="a stream lands in purchases"):
        catalog.add_header_column(warehouse, "purchases", "Cookie")
    assert compaction.compact_table(warehouse, "purchases", into="archive").count() == 1
    assert (
        catalog.add_header_column(warehouse, "archive", "Cookie").first().Cookie == "c"
    )


def test_rebuilt_topic_keeps_max_event_count_across_tables_and_can_be_replayed(
    table_of, warehouse
):
    duplicate_row = make_purchase("ann", "edge", 5, 1)
    sword_only_row = make_purchase("bob", "fang", 9)
    invalid_time_row = make_purchase("cy", "edge", 5, "noon")
    rows_by_table = {
        "purchases": [duplicate_row, duplicate_row, invalid_time_row],
        "sword_purchases": [duplicate_row, sword_only_row],
    }
    topic = restoring.rebuild_topic(
        {
            name: table_of("landed_purchases", rows)
            for name, rows in rows_by_table.items()
        },
        warehouse,
    )
    assert collect_sorted_rows(topic.read().select("msg_offset", "msg_key")) == [
        (0, b"bob"),
        (1, b"ann"),
        (2, b"ann"),
    ]
    assert collect_sorted_rows(
        warehouse.table(restoring.UNTIMED_ROWS).select("table_name", "host")
    ) == [("purchases", "cy")]
    LandingPipeline(topic, warehouse, "earliest").catch_up()
    assert collect_sorted_rows(
        warehouse.table("purchases").select("raw_event", "timestamp")
    ) == [duplicate_row[:2], duplicate_row[:2], sword_only_row[:2]]


def test_purge_applies_latest_verdicts_and_recovers_from_crash(
    spark, feed, open_warehouse, monkeypatch
):
    def run_purge():
        report_df = maintenance.purge_scripted_players(
            spark, feed.folder, open_warehouse()
        )
        return collect_sorted_rows(report_df.drop("table_name", "event_date"))

    def fail_on_removed_table_update(self, version, original_publish=Warehouse.publish):
        if version.name.endswith(purging.REMOVED_SUFFIX) and self.current(version.name):
            raise OSError("disk full")
        original_publish(self, version)

    purchases = [make_purchase(host, "edge", 5) for host in ("bot", "bot", "ann", None)]
    reviews = [
        (1, "bot", timestamp_at(0), True),
        (2, "bot", timestamp_at(1), None),
        (3, None, timestamp_at(0), True),
    ]
    feed.deliver(
        landed_purchases=purchases,
        landed_sword_purchases=[],
        landed_guilds=[],
        player_reviews=reviews,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "publish", fail_on_removed_table_update)
        run_purge()
    version = open_warehouse().current("purchases")
    assert run_purge() == [(2, 2, 1, 10)]
    assert open_warehouse().current("purchases") == version

    feed.deliver(player_reviews=[(4, "bot", timestamp_at(2), False)])
    assert run_purge() == [(4, 0, 0, None)]

"""Tests for streaming ingestion from the topic into the event tables. The corrupt messages are synthetic."""

import os
import time
from dataclasses import replace

import pytest

from lootline.maintenance.files import audit_streamed_tables
from lootline.streaming import landing as landing_module
from lootline.streaming.archive import archive_table
from lootline.streaming.landing import (
    DESTINATIONS,
    LandingPipeline,
    backfill,
    live_landing,
)
from lootline.streaming.monitor import LagMonitor, get_latest_batches
from lootline.streaming.runner import drain, stop_all
from tests.awkward import generate_edge_case_tables
from tests.building import DAY, IncrementalDataSource, make_event, make_message
from tests.comparing import records, collect_sorted_rows
from tests.failures import delete_last_commits, to_local_path
from tests.measuring import count_values_read, get_persisted_rdd_ids

FAST_TRIGGER = {"processingTime": "50 milliseconds"}


def sword(offset, partition=0):
    return make_message(
        offset,
        make_event("purchase_sword", type="edge", cost=offset),
        offset,
        partition,
    )


def read_landed_costs(warehouse, table_name="purchases"):
    return [
        cost
        for (cost,) in collect_sorted_rows(warehouse.table(table_name).select("cost"))
    ]


def test_events_land_as_snappy_parquet_with_declared_columns(feed, warehouse):
    guild_purchase = make_event(
        "guild_purchase",
        type="banner",
        cost="3",
        guild_name="owl",
        guild_member_cnt=2,
        Cookie="c",
    )
    feed.send(
        sword(1),
        make_message(2, guild_purchase, 0.25),
        make_message(3, make_event("default")),
        make_message(4, b"\xff"),
    )
    LandingPipeline(feed.topic, warehouse, "earliest").catch_up()

    common_columns = [
        "raw_event",
        "timestamp",
        "Accept",
        "Host",
        "User-Agent",
        "event_type",
    ]
    for name in ("sword_purchases", "purchases"):
        assert warehouse.table(name).columns == [*common_columns, "type", "cost"]
    assert warehouse.table("guilds").columns == [
        *common_columns,
        "guild_member_cnt",
        "guild_name",
        "tot_guild_member_cnt",
    ]
    assert collect_sorted_rows(warehouse.table("guilds").drop("raw_event")) == [
        (
            "2025-03-03 00:00:00.25",
            "*/*",
            "ann.example",
            "app/1",
            "guild_purchase",
            2,
            "owl",
            None,
        )
    ]
    assert (
        read_landed_costs(warehouse),
        read_landed_costs(warehouse, "sword_purchases"),
    ) == ([None, 1], [1])
    assert collect_sorted_rows(
        warehouse.table("rejected_events").select("msg_offset", "msg_value")
    ) == [(4, b"\xff")]
    assert all(
        path.endswith(".snappy.parquet")
        for path in warehouse.table("purchases").inputFiles()
    )


def test_restart_after_crash_lands_messages_exactly_once(feed, open_warehouse):
    for offset in (1, 2):
        feed.send(sword(offset))
        warehouse = open_warehouse()
        LandingPipeline(feed.topic, warehouse, "earliest").catch_up()
        delete_last_commits(warehouse)
    assert (
        read_landed_costs(warehouse)
        == read_landed_costs(warehouse, "sword_purchases")
        == [1, 2]
    )


def test_first_start_defaults_to_latest_offsets(feed, open_warehouse):
    for messages in (
        [sword(1), sword(2)],
        [sword(3), sword(0, partition=1)],
        [sword(4)],
    ):
        feed.send(*messages)
        LandingPipeline(feed.topic, open_warehouse()).catch_up()
    assert read_landed_costs(open_warehouse()) == [0, 3, 4]


def test_reset_reprocesses_topic_and_retains_old_files(feed, warehouse):
    feed.send(sword(1))
    pipeline = LandingPipeline(feed.topic, warehouse, "earliest")
    pipeline.catch_up()
    old_dir = to_local_path(warehouse.current("purchases").folder)
    pipeline_with_offsets = replace(pipeline, keep_position=True)
    with pytest.raises(ValueError, match="reset the landing"):
        pipeline_with_offsets.catch_up()

    pipeline_with_offsets.prepare(reset=True)
    assert read_landed_costs(warehouse) == []
    pipeline_with_offsets.catch_up()
    assert collect_sorted_rows(warehouse.table("purchases").select("msg_offset")) == [
        (1,)
    ]
    assert any(old_dir.glob("*.parquet"))


def test_backfill_and_stream_have_no_gap_or_overlap(feed, warehouse):
    feed.send(sword(1), sword(2), sword(7, partition=1))
    pipeline = live_landing(feed.topic, warehouse)
    pipeline.prepare()
    feed.send(sword(3), sword(8, partition=1), sword(5, partition=2))
    pipeline.catch_up()
    for _ in range(2):
        backfill(pipeline)
    assert pipeline.handover("purchases") == {0: 2, 1: 7}
    loaded_by = dict(
        collect_sorted_rows(warehouse.table("purchases").select("cost", "loaded_by"))
    )
    assert loaded_by == {
        1: "batch",
        2: "batch",
        3: "stream",
        5: "stream",
        7: "batch",
        8: "stream",
    }
    assert warehouse.table("purchases").count() == 6


def test_backfill_reads_each_message_once_and_releases_cache(
    spark, feed, warehouse, monkeypatch
):
    feed.send(
        sword(1), make_message(2, make_event("join_guild")), make_message(3, b"oops")
    )
    pipeline = live_landing(feed.topic, warehouse)
    pipeline.prepare()
    read_count = count_values_read(spark, monkeypatch)
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    for _ in range(2):
        backfill(pipeline)
    assert read_count.value == 3
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


@pytest.mark.parametrize("starting", ["latest", "earliest"])
def test_backfill_matches_skipped_messages_for_edge_case_and_empty_backlogs(
    feed, warehouse, starting
):
    messages = generate_edge_case_tables(seed=4)["topic_messages"]
    feed.send(*messages, *messages[:20])
    pipeline = live_landing(feed.topic, warehouse, starting)
    pipeline.prepare()
    backfill(pipeline)
    for name in DESTINATIONS:
        skipped_df = pipeline.rows(
            feed.topic.read(through=pipeline.handover(name)), name
        )
        assert collect_sorted_rows(
            warehouse.table(name).drop("loaded_by")
        ) == collect_sorted_rows(skipped_df.drop("loaded_by"))


def test_backfill_uses_per_table_handover_offsets(feed, warehouse):
    feed.send(sword(1), sword(2))
    pipeline = live_landing(feed.topic, warehouse)
    warehouse.create(
        "purchases_stream",
        pipeline.rows(feed.topic.read(), "purchases").schema,
        handover={0: 1},
    )
    pipeline.prepare()
    backfill(pipeline)
    assert (
        read_landed_costs(warehouse),
        read_landed_costs(warehouse, "sword_purchases"),
    ) == ([1], [1, 2])


def test_backfilled_rows_are_kept_past_topic_retention_until_reset(
    spark, feed, warehouse, tmp_path
):
    feed.send(sword(1))
    expired_feed = IncrementalDataSource(spark, tmp_path / "expired")
    expired_feed.send(sword(2))
    for topic, reset, expected_costs in [
        (feed.topic, False, [1]),
        (expired_feed.topic, False, [1]),
        (expired_feed.topic, True, [2]),
    ]:
        pipeline = live_landing(topic, warehouse)
        pipeline.prepare(reset)
        backfill(pipeline)
        assert read_landed_costs(warehouse) == expected_costs


def test_archive_compacts_files_and_writes_each_row_exactly_once(feed, open_warehouse):
    for offset in (1, 2, 3):
        feed.send(sword(offset))
    pipeline = LandingPipeline(
        replace(feed.topic, files_per_batch=1), open_warehouse(), "earliest"
    )
    pipeline.catch_up()
    assert len(open_warehouse().table("purchases").inputFiles()) == 3
    assert len(archive_table(open_warehouse(), "purchases").inputFiles()) == 1

    delete_last_commits(open_warehouse())
    feed.send(sword(DAY))
    pipeline.catch_up()
    archived_df = archive_table(open_warehouse(), "purchases").selectExpr(
        "cost", "day(event_date)"
    )
    assert collect_sorted_rows(archived_df) == [(1, 3), (2, 3), (3, 3), (DAY, 4)]

    pipeline.prepare(reset=True)
    pipeline.catch_up()
    assert archive_table(open_warehouse(), "purchases").count() == 4


def test_large_date_partition_is_archived_by_multiple_tasks(feed, warehouse, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    for start in range(0, 2_000, 500):
        feed.send(*map(sword, range(start, start + 500)))
    LandingPipeline(feed.topic, warehouse, "earliest").catch_up()
    assert len(archive_table(warehouse, "purchases").inputFiles()) > 1


def test_file_with_old_modification_time_is_ingested(feed, open_warehouse):
    feed.send(sword(1))
    LandingPipeline(feed.topic, open_warehouse(), "earliest").catch_up()
    existing_files = set(to_local_path(feed.topic.path).iterdir())
    feed.send(sword(2))
    (backdated_file,) = set(to_local_path(feed.topic.path).iterdir()) - existing_files
    os.utime(backdated_file, (time.time() - 30 * DAY,) * 2)
    LandingPipeline(feed.topic, open_warehouse(), "earliest").catch_up()
    assert read_landed_costs(open_warehouse()) == [1, 2]


def test_all_streams_stop_when_one_terminates(spark, feed, warehouse, monkeypatch):
    monkeypatch.setattr(landing_module, "WATCH_SECONDS", 1)
    LandingPipeline(feed.topic, warehouse).run(
        FAST_TRIGGER, watch=lambda queries: queries["guilds"].stop()
    )
    assert spark.streams.active == []


def test_uncommitted_files_are_reported_but_not_read(feed, warehouse):
    feed.send(sword(1), sword(2))
    LandingPipeline(feed.topic, warehouse, "earliest").catch_up()
    assert audit_streamed_tables(warehouse, list(DESTINATIONS)).isEmpty()

    table_dir = to_local_path(warehouse.current("purchases").folder)
    content = next(table_dir.glob("*.parquet")).read_bytes()
    (table_dir / "part-retried.parquet").write_bytes(content)
    (table_dir / "part-cut-short.parquet").write_bytes(content[:100])
    audit_rows = records(audit_streamed_tables(warehouse, ["purchases", "guilds"]))
    assert {
        (row["table_name"], to_local_path(row["path"]).name, row["extra_rows"])
        for row in audit_rows
    } == {
        ("purchases", "part-retried.parquet", 2),
        ("purchases", "part-cut-short.parquet", 0),
    }
    assert read_landed_costs(warehouse) == [1, 2]


def test_monitor_tracks_lag_across_restarts_and_flags_terminated_stream(
    feed, open_warehouse
):
    feed.send(sword(0))
    for messages in ([sword(1), make_message(2, make_event("default"))], [sword(3)]):
        pipeline = LandingPipeline(feed.topic, open_warehouse())
        queries = pipeline.start(FAST_TRIGGER)
        try:
            queries["guilds"].stop()
            feed.send(*messages)
            drain(queries.values())
            report_df = LagMonitor(pipeline).report(queries)
        finally:
            stop_all(queries.values())

    batches_df = report_df.filter(
        "table_name = 'purchases' AND num_messages > 0"
    ).select("num_messages", "num_landed")
    latest_by_table = {
        row["table_name"]: (row["messages_behind"], row["status"])
        for row in records(get_latest_batches(report_df))
    }
    assert collect_sorted_rows(batches_df) == [(1, 1), (2, 1)]
    assert (latest_by_table["purchases"], latest_by_table["guilds"]) == (
        (0, "keeping_up"),
        (3, "ended"),
    )


def test_monitor_flags_stream_when_lag_exceeds_threshold(feed, warehouse):
    pipeline = LandingPipeline(feed.topic, warehouse)
    queries = pipeline.start({"processingTime": "1000 days"})
    try:
        while any(
            query.status["message"] != "Waiting for next trigger"
            for query in queries.values()
        ):
            queries["guilds"].awaitTermination(0.1)
        feed.send(sword(1), sword(2))
        for lag_threshold, status in [(1, "behind"), (2, "keeping_up")]:
            report_df = LagMonitor(pipeline, lag_threshold).report(queries)
            assert collect_sorted_rows(
                report_df.select("messages_behind", "status").distinct()
            ) == [(2, status)]
    finally:
        stop_all(queries.values())


def test_lag_is_measured_from_last_read_offset_after_messages_expire(feed, warehouse):
    feed.send(*map(sword, range(90)))
    (oldest_file,) = to_local_path(feed.topic.path).iterdir()
    feed.send(*map(sword, range(90, 100)))
    pipeline = LandingPipeline(feed.topic, warehouse, "earliest")
    queries = pipeline.start({"processingTime": "1000 days"})
    try:
        while any(
            query.status["message"] != "Waiting for next trigger"
            for query in queries.values()
        ):
            queries["guilds"].awaitTermination(0.1)
        oldest_file.unlink()
        feed.send(*map(sword, range(100, 150)))
        report_df = LagMonitor(pipeline).report(queries)
        assert collect_sorted_rows(
            report_df.select("num_messages", "messages_behind", "status").distinct()
        ) == [(100, 50, "behind")]
    finally:
        stop_all(queries.values())

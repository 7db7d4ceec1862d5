"""Tests for the streaming publisher and the end-to-end pipeline from requests to landed tables."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from lootline.chain import StreamingPipeline
from lootline.game.guilds import ARRIVAL_ORDER, get_initial_counters
from lootline.game.publishing import build_request_events
from lootline.operators.ordered import drop_copies_in_ranges
from lootline.plans import game, streaming
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_tables
from lootline.streaming import landing
from lootline.streaming.jobs import PUBLISHED_EVENTS
from lootline.streaming.publishing import LIVE_LOG, LIVE_UNROUTED, Publisher
from tests.awkward import PRICES, STARTERS, generate_edge_case_tables
from tests.building import DAY, make_request
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.failures import delete_last_commits

FAST_TRIGGER = {"processingTime": "200 milliseconds"}


@pytest.fixture
def publish(spark, feed, open_warehouse):
    """Return a function that delivers requests, runs the publisher as if restarted, and returns the logged events."""
    feed.deliver(item_prices=PRICES, starter_guilds=STARTERS)

    def run(requests):
        feed.deliver(api_requests=requests)
        return streaming.stream_publish_events(spark, feed.folder, open_warehouse())

    return run


@pytest.fixture
def shuffled(monkeypatch):
    """Record whether the physical plan of each append to the log contains a shuffle."""
    shuffle_flags = []
    original_append = Warehouse.append

    def record_and_append(self, name, df):
        if name == LIVE_LOG:
            shuffle_flags.append(
                "Exchange" in df._jdf.queryExecution().executedPlan().toString()
            )
        original_append(self, name, df)

    monkeypatch.setattr(Warehouse, "append", record_and_append)
    return shuffle_flags


def make_two_day_requests(request_ids):
    paths = [
        "/",
        "/purchase_a_sword/edge",
        "/purchase_a_shield/wall",
        "/join_guild/owl",
    ]
    return [
        make_request(request_id, paths[i % 4], 2 * DAY * i / len(request_ids))
        for i, request_id in enumerate(request_ids)
    ]


def test_small_batches_write_one_file_per_day_without_shuffle(publish, shuffled):
    publish(make_two_day_requests(range(40)))
    events_df = publish(make_two_day_requests(range(40, 80)))
    assert shuffled == [False, False]
    assert (events_df.count(), len(events_df.inputFiles())) == (80, 4)


def test_large_batch_is_written_in_parallel_by_time_range(publish, shuffled, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    events_df = publish(make_two_day_requests(range(640)))
    rows_per_file = collect_sorted_rows(events_df.groupBy(input_file_name()).count())
    assert shuffled == [False]
    # Expect 20 range partitions plus 8 for guild events. One of each may span midnight and write an extra file.
    assert 28 <= len(rows_per_file) <= 30
    assert max(num_rows for _, num_rows in rows_per_file) <= 32


def test_messages_are_repartitioned_by_day_when_prices_are_not_broadcast(
    publish, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    events_df = publish(make_two_day_requests(range(40)))
    assert (events_df.count(), len(events_df.inputFiles())) == (40, 2)


def test_heavily_duplicated_rows_are_deduplicated_before_range_partitioning(table_of):
    requests = make_two_day_requests(range(40))
    deduplicated_df = drop_copies_in_ranges(
        table_of("api_requests", requests + requests[:1] * 50), ["ts", "request_id"], 4
    )
    _, _, upstream_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("rangepartitioning")
    )
    assert "HashAggregate" in upstream_plan
    assert collect_sorted_rows(
        deduplicated_df.groupBy(spark_partition_id()).count()
    ) == [(partition_id, 10) for partition_id in range(4)]


def test_edge_case_requests_produce_same_events_regardless_of_partitioning(
    spark, feed, publish, setting
):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100")
    feed.deliver(item_prices=PRICES[:1])
    assert publish([]).isEmpty()
    same_id_requests = [
        make_request(1, "/"),
        make_request(1, "/", host=None),
        make_request(1, "/purchase_a_sword/edge", DAY),
    ]
    null_field_requests = [
        make_request(None, "/"),
        (2, None, "/", None, None, None, None),
        make_request(3, None),
    ]
    events_df = publish(
        [
            *same_id_requests,
            *null_field_requests,
            make_request(4, "/join_guild/owl", headers=[None]),
        ]
        * 2
    )
    requests_df, prices_df, starter_guilds_df = read_tables(
        spark, feed.folder, "api_requests", "item_prices", "starter_guilds"
    )
    assert_results_equal(
        events_df,
        build_request_events(
            requests_df,
            prices_df,
            get_initial_counters(starter_guilds_df),
            ARRIVAL_ORDER,
        ).drop("host"),
    )
    assert events_df.count() == 7


def test_log_matches_reference_sql_after_restart_and_replay(
    feed, publish, open_warehouse
):
    requests = sorted(
        generate_edge_case_tables(seed=5)["api_requests"], key=lambda row: row[0]
    )
    batch_size = len(requests) // 3
    for batch in (
        requests[:batch_size],
        requests[batch_size - 9 : 2 * batch_size],
        requests[2 * batch_size :] + requests[:9],
    ):
        assert_results_equal(
            publish(batch[::-1]).drop("message"),
            run_sql(streaming.ARRIVED_EVENTS_SQL, feed.folder),
        )
        delete_last_commits(open_warehouse())
    expected_unrouted = run_sql(
        f"SELECT request_id FROM ({game.ROUTE_REQUESTS_SQL}) WHERE event_type IS NULL",
        feed.folder,
    )
    assert_results_equal(
        open_warehouse().table(LIVE_UNROUTED).select("request_id"), expected_unrouted
    )


def test_time_ordered_requests_match_batch_result(spark, feed, publish):
    sorted_rows = sorted(
        generate_edge_case_tables(seed=6)["api_requests"], key=lambda row: row[1]
    )
    requests = [(request_id, *row[1:]) for request_id, row in enumerate(sorted_rows)]
    publish(requests[:100])
    assert_results_equal(
        publish(requests[100:]), game.publish_request_events(spark, feed.folder)
    )


def test_late_request_does_not_modify_published_messages(publish):
    (leave_event,) = collect_sorted_rows(
        publish([make_request(1, "/leave_guild/owl", DAY)])
    )
    events_df = publish([make_request(2, "/join_guild/owl")])
    assert collect_sorted_rows(events_df)[0] == leave_event
    assert collect_sorted_rows(
        events_df.select("request_id", "guild_member_cnt", "tot_guild_member_cnt")
    ) == [(1, None, 0), (2, 1, 1)]


def test_running_pipeline_lands_requests_in_tables(
    spark, feed, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(landing, "WATCH_SECONDS", 1)
    feed.deliver(api_requests=[], item_prices=PRICES, starter_guilds=STARTERS)
    pending_requests = [
        make_request(day, "/join_guild/owl", day * DAY) for day in range(2)
    ]

    def deliver_next_or_stop(queries):
        num_landed = warehouse.table("guilds").count()
        if num_landed == 2:
            queries["publisher"].stop()
        elif num_landed + len(pending_requests) == 2:
            feed.deliver(api_requests=[pending_requests.pop(0)])

    StreamingPipeline(*PUBLISHED_EVENTS.inputs(spark, feed.folder), warehouse).run(
        FAST_TRIGGER, deliver_next_or_stop
    )
    assert spark.streams.active == []
    assert collect_sorted_rows(
        warehouse.table("guilds").select("guild_member_cnt")
    ) == [(1,), (2,)]
    assert capsys.readouterr().out.count("|-- raw_event") == 3


def test_pipeline_stops_and_propagates_publisher_error(
    spark, feed, warehouse, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(Publisher, "__call__", fail)
    feed.deliver(
        api_requests=[make_request(1, "/")], item_prices=PRICES, starter_guilds=STARTERS
    )
    with pytest.raises(Exception, match="disk full"):
        StreamingPipeline(*PUBLISHED_EVENTS.inputs(spark, feed.folder), warehouse).run(
            FAST_TRIGGER
        )
    assert spark.streams.active == []

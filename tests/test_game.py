"""Tests for the game logic that transforms requests into published events."""

import json
from collections import Counter

import pytest

from lootline.chain import run_batch_pipeline
from lootline.game import guilds
from lootline.game.message_log import (
    MESSAGE_LOG_TABLE,
    UNROUTED_TABLE,
    snapshot_message_log,
    publish_requests,
)
from lootline.game.publishing import build_request_events
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import SCHEMAS, read_tables
from tests.awkward import PRICES, STARTERS, generate_edge_case_tables
from tests.building import DAY, make_request, write_tables
from tests.comparing import assert_results_equal, records, collect_sorted_rows

EVENT_TYPES = {
    "purchase_a_sword": "purchase_sword",
    "purchase_a_shield": "purchase_shield",
    "join_guild": "join_guild",
    "leave_guild": "leave_guild",
}


@pytest.fixture
def game_inputs(spark, tmp_path):
    """Provide a function that appends to the request log and returns the request, price and starter guild DataFrames."""
    write_tables(tmp_path / "data", item_prices=PRICES, starter_guilds=STARTERS)

    def append_and_read_inputs(requests):
        data_dir = write_tables(tmp_path / "data", api_requests=requests)
        return read_tables(
            spark, data_dir, "api_requests", "item_prices", "starter_guilds"
        )

    return append_and_read_inputs


def compute_expected_events(requests):
    """Compute each routed request's event fields and headers with a pure-Python reference implementation."""
    prices = {(f"purchase_{category}", name): cost for name, category, cost in PRICES}
    counters = Counter()
    existing_guilds = {name for (name,) in STARTERS}
    events = {}
    for request_id, _, path, *header_values, extra_headers in sorted(
        requests, key=lambda row: (row[1], row[0])
    ):
        match (path or "").split("/"):
            case _ if request_id in events:
                continue
            case ["", ""]:
                fields = {"event_type": "default"}
            case ["", "purchase_a_sword" | "purchase_a_shield" as route, name] if name:
                fields = {
                    "event_type": EVENT_TYPES[route],
                    "type": name,
                    "cost": prices.get((EVENT_TYPES[route], name)),
                }
            case ["", "join_guild" | "leave_guild" as route, name] if name:
                existing_guilds |= {name} if route == "join_guild" else set()
                delta = (1 if route == "join_guild" else -1) * (name in existing_guilds)
                counters = counters + Counter({name: delta, "/total": delta})
                fields = {
                    "event_type": route,
                    "guild_name": name,
                    "tot_guild_member_cnt": counters["/total"],
                }
                fields["guild_member_cnt"] = (
                    counters[name] if name in existing_guilds else None
                )
            case _:
                continue
        headers = [
            *zip(["Host", "User-Agent", "Accept"], header_values),
            *filter(None, extra_headers or []),
        ]
        events[request_id] = fields, dict(
            header for header in headers if None not in header
        )
    return events


@pytest.mark.parametrize("seed", [1, 2])
def test_events_match_reference_implementation(game_inputs, seed):
    header_override_request = make_request(
        -1,
        "/",
        host=None,
        headers=[("event_type", "{x},")],
        user_agent=None,
        accept=None,
    )
    requests = [
        *generate_edge_case_tables(seed)["api_requests"],
        header_override_request,
    ]
    requests_df, prices_df, starter_guilds_df = game_inputs(requests)
    expected = compute_expected_events(requests)
    events = records(
        build_request_events(
            requests_df, prices_df, guilds.get_initial_counters(starter_guilds_df)
        )
    )
    assert sorted(event["request_id"] for event in events) == sorted(expected)
    for event in events:
        fields, headers = expected[event["request_id"]]
        assert Counter(json.loads(event["message"], object_pairs_hook=list)) == Counter(
            (fields | headers).items()
        )
        assert event["item_type"] == fields.get("type")
        for column in (
            "event_type",
            "cost",
            "guild_name",
            "guild_member_cnt",
            "tot_guild_member_cnt",
        ):
            assert event[column] == fields.get(column)


def test_counters_clamp_at_zero_and_ignore_nonexistent_guilds(game_inputs):
    steps = [
        ("/leave_guild/moth", "left", 0, 0),
        ("/leave_guild/owl", "no_such_guild", None, 0),
        ("/join_guild/owl", "founded", 1, 1),
        ("/join_guild/owl", "joined", 2, 2),
        ("/leave_guild/Owl", "no_such_guild", None, 2),
        ("/leave_guild/moth", "left", 0, 1),
        ("/leave_guild/owl", "left", 1, 0),
        ("/leave_guild/owl", "left", 0, 0),
        ("/join_guild/owl", "joined", 1, 1),
    ]
    requests_df, _, starter_guilds_df = game_inputs(
        [make_request(i, path) for i, (path, *_) in enumerate(steps)][::-1]
    )
    outcomes_df = guilds.compute_request_outcomes(
        requests_df, starter_guilds_df
    ).select("request_id", "outcome")
    counts_df = guilds.with_guild_and_total_counts(
        guilds.get_guild_requests(requests_df),
        guilds.get_initial_counters(starter_guilds_df),
    )
    actual_df = outcomes_df.join(
        counts_df.select("request_id", "guild_member_cnt", "tot_guild_member_cnt"),
        "request_id",
    )
    assert collect_sorted_rows(actual_df) == [
        (i, *expected) for i, (_, *expected) in enumerate(steps)
    ]
    assert collect_sorted_rows(
        guilds.build_guild_snapshot(requests_df, starter_guilds_df)
    ) == [
        ("guild_0", True, 0, 0),
        ("moth", True, 0, 0),
        ("never_joined", True, 0, 0),
        ("owl", False, 1, 2),
    ]


def test_republishing_adds_only_new_requests(game_inputs, open_warehouse):
    first_batch = [
        make_request(1, "/purchase_a_sword/café", seconds=5),
        make_request(2, "/status"),
        make_request(2, "/status"),
    ]
    for requests in (
        first_batch,
        [],
        [make_request(3, "/", host=None), first_batch[0]],
    ):
        warehouse = open_warehouse()
        publish_requests(*game_inputs(requests), warehouse)

    log_df = snapshot_message_log(warehouse).read()
    purchase_msg, default_msg = records(log_df.orderBy("msg_offset"))
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in log_df.dtypes)
        == SCHEMAS["topic_messages"]
    )
    assert (
        purchase_msg["topic"],
        purchase_msg["msg_key"],
        purchase_msg["msg_timestamp"].second,
    ) == ("events", b"ann.example", 5)
    assert json.loads(purchase_msg["msg_value"].decode())["type"] == "café"
    assert (default_msg["msg_offset"], default_msg["msg_key"]) == (3, None)
    assert collect_sorted_rows(
        warehouse.table(UNROUTED_TABLE).select("request_id")
    ) == [(2,)]


@pytest.mark.parametrize("late_id", [0, 9])
def test_late_arriving_guild_join_corrects_report(game_inputs, open_warehouse, late_id):
    def run_and_collect_guilds_left(*requests):
        return collect_sorted_rows(
            run_batch_pipeline(*game_inputs(requests), open_warehouse()).select(
                "host", "guilds_left"
            )
        )

    assert run_and_collect_guilds_left() == []
    assert run_and_collect_guilds_left(
        make_request(1, "/leave_guild/owl", DAY + 100, "ann")
    ) == [("ann", 0)]
    assert run_and_collect_guilds_left(
        make_request(late_id, "/join_guild/owl", 50, "bob")
    ) == [("ann", 1), ("bob", 0)]
    assert (
        open_warehouse().table("guilds").count()
        == snapshot_message_log(open_warehouse()).count()
        == 2
    )


def test_incremental_publish_matches_full_rebuild(spark, game_inputs, open_warehouse):
    requests = sorted(
        generate_edge_case_tables(3)["api_requests"], key=lambda row: row[1]
    )
    midpoint = len(requests) // 2
    for batch in (
        requests[:midpoint],
        requests[midpoint + 5 :],
        requests[midpoint : midpoint + 5],
    ):
        incremental_df = publish_requests(*game_inputs(batch), open_warehouse())
    assert_results_equal(
        incremental_df,
        publish_requests(*game_inputs([]), Warehouse.scratch(spark, "fresh")),
    )


def test_in_order_requests_do_not_rewrite_earlier_partitions(game_inputs, warehouse):
    def get_partition_dirs():
        return [
            warehouse.parts(warehouse.require(name))["2025-03-03"]
            for name in (MESSAGE_LOG_TABLE, "guilds")
        ]

    run_batch_pipeline(
        *game_inputs(
            [make_request(1, "/join_guild/owl"), make_request(2, "/join_guild/moth", 5)]
        ),
        warehouse,
    )
    original_dirs = get_partition_dirs()
    run_batch_pipeline(
        *game_inputs([make_request(3, "/join_guild/owl", 2 * DAY)]), warehouse
    )
    assert get_partition_dirs() == original_dirs
    counts_df = warehouse.table("guilds").select(
        "guild_name", "guild_member_cnt", "tot_guild_member_cnt"
    )
    assert collect_sorted_rows(counts_df) == [
        ("moth", 1, 2),
        ("owl", 1, 1),
        ("owl", 2, 3),
    ]

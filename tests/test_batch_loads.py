"""Tests for full, incremental and strict loads, and totals merges. The corrupt messages are synthetic."""

from datetime import date

import pytest

from lootline.ingest.events import (
    EVENT_TABLES,
    GUILDS,
    PURCHASES,
    parse_messages,
    get_rejected_messages,
    build_table_rows,
)
from lootline.ingest.full_load import read_declared_fields, load_topic
from lootline.ingest.incremental import (
    JOB_NAME,
    LoadValidationError,
    load_new_messages,
    load_strictly,
)
from lootline.ingest.totals import merge_new_purchases, seed_totals
from lootline.sinks.run_log import RunCheckpointLog
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import POSITION_COLUMNS
from tests.awkward import generate_edge_case_tables
from tests.building import DAY, make_event, make_message, make_purchase
from tests.comparing import records, collect_sorted_rows
from tests.measuring import count_values_read, get_persisted_rdd_ids


def make_sword_message(offset, seconds=0, host="ann.example"):
    return make_message(
        offset, make_event("purchase_sword", host, type="edge", cost=5), seconds
    )


def test_invalid_messages_get_expected_rejection_reason(table_of):
    expected_reasons = {
        None: "null_value",
        **dict.fromkeys(
            [b"", b"{bad", b"NaN", b"null", b'[{"event_type": "x"}]'], "not_json_object"
        ),
        **dict.fromkeys(
            [b'{"event_type": "x", "Host": "u', b'{"event_type": "\xff"}'],
            "not_json_object",
        ),
        **dict.fromkeys(
            [b"{}", b'{"Event_Type": "x"}', b'{"event_type": "x", "event_type": null}'],
            "no_event_type",
        ),
    }
    valid_payloads = [
        b'{"event_type": ""}',
        b'{"event_type": 5}',
        b' {"event_type": "x", "cost": "six"}\n',
    ]
    messages_df = table_of(
        "topic_messages",
        [
            make_message(*args)
            for args in enumerate([*expected_reasons, *valid_payloads])
        ],
    )
    assert (
        dict(
            collect_sorted_rows(
                get_rejected_messages(messages_df).select("msg_value", "reason")
            )
        )
        == expected_reasons
    )


def test_cost_uses_last_duplicate_key_and_is_null_unless_integer(table_of):
    expected_costs = {
        '"cost": 6': 6,
        '"cost": 4, "cost": 5': 5,
        '"cost": "x", "cost": 5': 5,
        **dict.fromkeys(
            [
                '"cost": "6"',
                '"cost": 6.0',
                '"cost": true',
                '"Cost": 6',
                f'"cost": {2**63}',
            ]
        ),
        **dict.fromkeys(
            ['"cost": 4, "cost": "5"', '"cost": 4, "cost": null', '"bag": {"cost": 6}']
        ),
    }
    payloads = [
        f'{{{members}, "event_type": "purchase_sword"}}'.encode()
        for members in expected_costs
    ]
    parsed_df = parse_messages(
        table_of(
            "topic_messages", [make_message(*args) for args in enumerate(payloads)]
        ),
        ["cost"],
    )
    assert collect_sorted_rows(
        parsed_df.select("msg_offset", "event_type", "cost")
    ) == [
        (offset, "purchase_sword", cost)
        for offset, cost in enumerate(expected_costs.values())
    ]


def test_full_load_infers_columns_by_name_without_data_loss(feed, warehouse, capsys):
    conflicting_fields = {
        "timestamp": "noon",
        "Type": "gift",
        "cost": "free",
        "type": "fang",
        "event_type": "purchase_sword",
    }
    feed.send(
        make_sword_message(1),
        make_message(
            2, {**conflicting_fields, "rate": 1.5, "new": True, "a.b": None}, 1
        ),
        make_message(3, b"oops"),
    )
    load_topic(feed.topic, warehouse)

    first, second = records(warehouse.table("purchases").orderBy("timestamp"))
    assert (first["type"], first["cost"], first["Type_2"], first["other_fields"]) == (
        "edge",
        5,
        None,
        [],
    )
    assert second == {
        **{
            "timestamp": "2025-03-03 00:00:01",
            "Accept": None,
            "Host": None,
            "User-Agent": None,
        },
        **{
            "event_type": "purchase_sword",
            "type": "fang",
            "cost": None,
            "other_fields": [("cost", "free")],
        },
        **{
            "timestamp_2": "noon",
            "Type_2": "gift",
            "rate": 1.5,
            "new": True,
            "a_b": None,
        },
    }
    assert collect_sorted_rows(
        read_declared_fields(warehouse, PURCHASES).select("num_fields")
    ) == [(6,), (7,)]
    assert read_declared_fields(warehouse, GUILDS).isEmpty()
    output = capsys.readouterr().out
    assert "|-- Type_2: string" in output and "fang" in output


def test_full_load_creates_typed_column_for_every_key(feed, warehouse):
    extra_fields = {f"key{i}": i for i in range(230)}
    feed.send(
        make_message(1, make_event("purchase", **extra_fields)),
        make_message(2, make_event("guild_purchase", key0=0.5)),
    )
    load_topic(feed.topic, warehouse, preview=False)
    dtypes = dict(warehouse.table("purchases").dtypes)
    assert [dtypes[key] for key in extra_fields] == ["double", *["bigint"] * 229]
    assert collect_sorted_rows(
        warehouse.table("purchases").select("key229", "other_fields")
    ) == [(None, []), (229, [])]
    assert [
        name for name in warehouse.table("guilds").columns if name in extra_fields
    ] == ["key0"]


def test_full_load_overwrites_tables(feed, open_warehouse):
    feed.send(make_message(0, None))
    for offset in (1, 2):
        feed.send(make_sword_message(offset))
        warehouse = open_warehouse()
        load_topic(feed.topic, warehouse, preview=False)
    assert (
        warehouse.table("purchases").count(),
        warehouse.table("rejected_events").count(),
    ) == (2, 1)


def test_incremental_load_appends_only_new_messages(feed, open_warehouse):
    feed.send(make_sword_message(1), make_sword_message(2, DAY))
    assert load_new_messages(feed.topic, open_warehouse()) == 1
    assert load_new_messages(feed.topic, open_warehouse()) is None
    feed.send(make_sword_message(3))
    assert load_new_messages(feed.topic, open_warehouse()) == 2
    assert collect_sorted_rows(
        open_warehouse()
        .table("purchases")
        .select("msg_offset", "run_number", "event_date")
    ) == [
        (1, 1, date(2025, 3, 3)),
        (2, 1, date(2025, 3, 4)),
        (3, 2, date(2025, 3, 3)),
    ]


def test_incremental_load_reads_each_message_once_and_releases_cache(
    spark, feed, warehouse, monkeypatch
):
    feed.send(
        make_sword_message(1),
        make_message(2, make_event("join_guild")),
        make_message(3, make_event("default")),
        make_message(4, b"oops"),
    )
    read_count = count_values_read(spark, monkeypatch)
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    load_new_messages(feed.topic, warehouse)
    assert read_count.value == 4
    assert get_persisted_rdd_ids(spark) <= initial_rdd_ids


def test_incremental_load_matches_per_table_parsing_for_edge_cases(feed, warehouse):
    # Synthetic payloads: each is malformed only in a field that some of the tables do not read.
    malformed_payloads = [
        b'{"event_type": "purchase_sword", "guild_name": {"a": 1,}}',
        b'{"event_type": "guild_purchase", "type": {"a": 1,}}',
        b'{"event_type": "purchase_sword", "cost": -0, "guild_member_cnt": "x"}',
        b'{"event_type": "join_guild", "guild_name": "owl", "type": 1.50}',
    ]
    duplicates = [
        make_message(offset, value, partition=7)
        for offset, value in enumerate(
            [*malformed_payloads, make_event("purchase", None)]
        )
    ] * 2
    feed.send(*generate_edge_case_tables(seed=3)["topic_messages"], *duplicates)
    load_new_messages(feed.topic, warehouse)
    expected_tables = {
        table.name: build_table_rows(feed.topic.read(), table, POSITION_COLUMNS)
        for table in EVENT_TABLES
    }
    for name, expected_df in (
        expected_tables | {"rejected_events": get_rejected_messages(feed.topic.read())}
    ).items():
        actual_df = warehouse.table(name).drop("run_number", "event_date")
        assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        )


def test_first_run_on_empty_topic_creates_empty_tables(feed, warehouse):
    assert load_new_messages(feed.topic, warehouse) == 1
    assert all(
        warehouse.table(name).isEmpty()
        for name in ("purchases", "guilds", "rejected_events")
    )


def test_subsequent_run_skips_table_registration_and_adds_one_file_per_day(
    feed, warehouse, monkeypatch
):
    feed.send(make_sword_message(1))
    load_new_messages(feed.topic, warehouse)
    monkeypatch.setattr(
        warehouse.database,
        "register",
        lambda _: pytest.fail("a table was registered again"),
    )
    for offset in range(2, 8):
        feed.send(make_sword_message(offset, DAY))
    load_new_messages(feed.topic, warehouse)
    assert len(warehouse.table("purchases").inputFiles()) == 2


def test_failed_run_resumes_without_duplicating_rows(feed, warehouse, monkeypatch):
    original_append = Warehouse.append

    def fail_on_guilds_append(self, name, df):
        if name == "guilds":
            raise OSError("disk full")
        original_append(self, name, df)

    feed.send(make_sword_message(1), make_message(2, make_event("join_guild")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "append", fail_on_guilds_append)
        load_new_messages(feed.topic, warehouse)
    assert RunCheckpointLog(warehouse, JOB_NAME).saved_offsets() == {}

    feed.send(make_sword_message(3))
    assert load_new_messages(feed.topic, warehouse) == 1
    assert [
        warehouse.table(name).count()
        for name in ("sword_purchases", "purchases", "guilds")
    ] == [1, 1, 1]
    assert RunCheckpointLog(warehouse, JOB_NAME).saved_offsets() == {0: 2}


def test_strict_load_commits_batch_only_if_all_messages_are_valid(feed, warehouse):
    feed.send(make_sword_message(1), make_sword_message(2))
    assert collect_sorted_rows(load_strictly(feed.topic, warehouse)) == [
        (0, 2, 0, None, 2, True)
    ]

    feed.send(
        make_sword_message(3),
        make_message(8, make_event("default"), partition=1),
        make_message(9, b"oops", partition=1),
    )
    with pytest.raises(LoadValidationError, match="partition 1, offset 9") as exc_info:
        load_strictly(feed.topic, warehouse)
    assert collect_sorted_rows(exc_info.value.gate) == [
        (0, 1, 0, None, 1, False),
        (1, 2, 1, 9, 1, False),
    ]
    assert warehouse.table("purchases").count() == 2
    assert RunCheckpointLog(warehouse, JOB_NAME).saved_offsets() == {0: 2}


def test_purchases_are_merged_into_totals_exactly_once(feed, table_of, open_warehouse):
    history_df = table_of(
        "landed_purchases",
        [make_purchase(None, "edge", 1), make_purchase("old", "edge", None)],
    )

    def run_merge():
        warehouse = open_warehouse()
        seed_totals(history_df, warehouse)
        return collect_sorted_rows(merge_new_purchases(feed.topic, warehouse))

    feed.send(make_sword_message(1, host=None), make_sword_message(2, host="new"))
    assert (
        run_merge()
        == run_merge()
        == [
            (None, 2, 6, "updated"),
            ("new", 1, 5, "inserted"),
            ("old", 1, None, "unchanged"),
        ]
    )
    feed.send(make_sword_message(3, host="old"))
    assert run_merge() == [
        (None, 2, 6, "unchanged"),
        ("new", 1, 5, "unchanged"),
        ("old", 2, 5, "updated"),
    ]

"""Tests that the audits detect injected data quality issues. All invalid rows are synthetic."""

import json
from datetime import date, datetime

from lootline.analytics.items import build_price_history
from lootline.analytics.players import find_host_aliases
from lootline.game.requests import find_misspelled_items
from lootline.ingest.events import PURCHASES
from lootline.ingest.inspection import (
    compute_lateness_profile,
    compute_partition_health,
)
from lootline.maintenance import audits
from tests.awkward import PRICES
from tests.building import (
    DAY,
    MINUTE,
    make_event,
    make_guild_event,
    make_message,
    make_purchase,
    make_request,
)
from tests.comparing import collect_sorted_rows


def test_detects_swapped_columns(table_of):
    raw_event = json.dumps(make_event("purchase_sword", type="edge", cost=5))
    valid_row = (
        raw_event,
        "2025-03-03 10:00:00",
        "*/*",
        "ann.example",
        "app/1",
        "purchase_sword",
        "edge",
        5,
    )
    swapped_row = (
        raw_event,
        "2025-03-04 10:00:00",
        "*/*",
        "ann.example",
        "app/1",
        "purchase_sword",
        "5",
        None,
    )
    findings_df = audits.audit_columns(
        table_of("landed_purchases", [valid_row, swapped_row, swapped_row]), PURCHASES
    )
    assert collect_sorted_rows(findings_df.filter("num_different > 0")) == [
        ("cost", 3, 2, "2025-03-04 10:00:00"),
        ("item_type", 3, 2, "2025-03-04 10:00:00"),
    ]


def test_distinguishes_table_outage_from_idle_period(table_of):
    active_minutes = [*range(10), *range(600, 610)]
    tables = {
        "purchases": table_of(
            "landed_purchases",
            [
                make_purchase("ann", "edge", 5, minute * MINUTE)
                for minute in active_minutes
            ],
        ),
        "guilds": table_of(
            "landed_guilds",
            [
                make_guild_event("ann", "owl", n * MINUTE)
                for n in active_minutes
                if not 2 < n < 7
            ],
        ),
    }
    gaps_df = audits.find_landing_gaps(tables, min_minutes=4)
    assert collect_sorted_rows(gaps_df) == [
        ("guilds", datetime(2025, 3, 3, 0, 2), datetime(2025, 3, 3, 0, 7), 4)
    ]


def test_reports_leading_and_trailing_gaps_and_empty_tables(table_of):
    def make_purchases_df(minutes):
        return table_of(
            "landed_purchases",
            [make_purchase("ann", "edge", 5, minute * MINUTE) for minute in minutes],
        )

    tables = {
        "sound": make_purchases_df(range(600)),
        "died": make_purchases_df(range(60)),
        "late": make_purchases_df(range(300, 600)),
        "absent": make_purchases_df([]),
    }
    assert collect_sorted_rows(audits.find_landing_gaps(tables)) == [
        ("absent", None, None, 600),
        ("died", datetime(2025, 3, 3, 0, 59), None, 540),
        ("late", None, datetime(2025, 3, 3, 5), 300),
    ]


def test_reports_extreme_counter_jumps_without_overflow(table_of):
    counts = [
        ("owl", 0, 2**63 - 1),
        ("owl", 1, 5),
        ("wren", 0, 2**63 - 1),
        ("wren", 1, -(2**63)),
    ]
    guilds_df = table_of(
        "landed_guilds",
        [
            make_guild_event("ann", name, event_time, count=count)
            for name, event_time, count in counts
        ],
    )
    assert collect_sorted_rows(audits.guild_counter_audit(guilds_df)) == [
        ("owl", 2, 1, 2**63 - 5),
        ("wren", 2, 1, 2**63 - 1),
    ]


def test_flags_counter_resets_and_duplicate_events(table_of):
    counts = [(0, 8), (1, 9), (1, 9), (2, 1), (3, 2)]
    guilds_df = table_of(
        "landed_guilds",
        [
            make_guild_event("ann", "owl", event_time, count=count)
            for event_time, count in counts
        ],
    )
    assert collect_sorted_rows(audits.guild_counter_audit(guilds_df)) == [
        ("owl", 5, 2, 9)
    ]


def test_measures_missing_offsets_and_late_messages(table_of):
    seconds_by_offset = {10: 100, 11: 100, 14: 39.5, 15: 95, 20: 101}
    messages_df = table_of(
        "topic_messages",
        [
            make_message(offset, None, seconds)
            for offset, seconds in seconds_by_offset.items()
        ],
    )
    assert collect_sorted_rows(compute_partition_health(messages_df)) == [
        (0, 5, 10, 20, 6, 2, 2, 60_500)
    ]
    assert collect_sorted_rows(compute_lateness_profile(messages_df, [0, 5, 61])) == [
        (0, 2, 0.4),
        (5, 1, 0.2),
        (61, 0, 0.0),
    ]


def test_matches_misspelled_items_within_same_category(table_of):
    names = [
        "edg",
        "edg",
        "edges",
        "ebge",
        " EDGE ",
        "fnag",
        "ed",
        "wal",
        "edge",
        "e" * 5_000,
    ]
    requests_df = table_of(
        "api_requests",
        [
            make_request(index, f"/purchase_a_sword/{name}")
            for index, name in enumerate(names)
        ]
        * 2,
    )
    assert collect_sorted_rows(
        find_misspelled_items(requests_df, table_of("item_prices", PRICES)).drop(
            "category"
        )
    ) == [
        (" EDGE ", 1, "edge", 5),
        ("ebge", 1, "edge", 5),
        ("edg", 2, "edge", 10),
        ("edges", 1, "edge", 5),
    ]


def test_reverted_price_has_two_validity_periods(table_of):
    daily_costs = [(0, 5), (1, 5), (1, 5), (1, 1), (3, 7), (4, None), (5, 5)]
    purchases_df = table_of(
        "landed_purchases",
        [make_purchase("ann", "edge", cost, day * DAY) for day, cost in daily_costs],
    )
    assert collect_sorted_rows(
        build_price_history(purchases_df).select("valid_from", "valid_until", "cost")
    ) == [
        (date(2025, 3, 3), date(2025, 3, 6), 5),
        (date(2025, 3, 6), date(2025, 3, 8), 7),
        (date(2025, 3, 8), None, 5),
    ]


def test_maps_host_aliases_to_most_frequent_spelling(table_of):
    hosts = ["ann.example", "ann.example", "ANN.example ", "bob.example", None]
    purchases_df = table_of(
        "landed_purchases", [make_purchase(host, "edge", 5) for host in hosts]
    )
    guilds_df = table_of("landed_guilds", [make_guild_event("ann.example:8443", "owl")])
    assert collect_sorted_rows(find_host_aliases(purchases_df, guilds_df)) == [
        ("ANN.example ", "ann.example", 1),
        ("ann.example:8443", "ann.example", 1),
    ]

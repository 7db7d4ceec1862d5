"""Check queries against hand-computed results for edge cases: ties, time window boundaries, nulls and duplicates."""

from datetime import date, datetime

import pytest

from lootline.plans.index import get_named_queries
from tests.building import (
    DAY,
    make_guild_event,
    make_purchase,
    make_request,
    write_tables,
)
from tests.comparing import collect_sorted_rows

WEEK = 7 * DAY
MILLISECOND = 0.001


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects the sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        get_named_queries()[name](spark, write_tables(tmp_path / "data", **tables))
    )


def march_date(day):
    """Return a date in March 2025. Test timestamps are offsets from Monday, 3 March."""
    return date(2025, 3, day)


def second(offset_seconds):
    return datetime(2025, 3, 3, 0, 0, offset_seconds)


def join(host, guild, ts):
    return make_guild_event(host, guild, ts)


def make_leave_event(host, guild, ts):
    return make_guild_event(host, guild, ts, "leave_guild")


def test_spend_by_guild(answer):
    guild_events = [
        join("ann", "wren", 10),
        join("ann", "owl", 10),
        make_leave_event("ann", "owl", 30),
        join(None, "owl", 0),
    ]
    guild_events += [
        join("bob", "moth", 5),
        make_leave_event("bob", "moth", 5),
        make_leave_event("cy", "moth", 1),
        join("cy", "moth", 2),
    ]
    purchase_data = [
        ("ann", 1, 9),
        ("ann", 2, 10),
        ("ann", 4, 29),
        ("ann", 4, 29),
        ("ann", 8, 30),
        ("bob", 16, 6),
    ]
    purchases = [
        make_purchase(host, "edge", cost, ts)
        for host, cost, ts in [*purchase_data, (None, 32, 1), ("cy", None, 3)]
    ]
    assert answer(
        "spend_by_guild", landed_purchases=purchases, landed_guilds=guild_events
    ) == [
        (None, 4, 2, 57),
        ("moth", 1, 1, None),
        ("owl", 3, 1, 10),
    ]


def test_spend_around_first_join(answer):
    cost_by_ts = {
        -WEEK - MILLISECOND: 1,
        -WEEK: 2,
        -MILLISECOND: 4,
        0: 8,
        1: None,
        WEEK - MILLISECOND: 16,
        WEEK: 32,
        "noon": 64,
    }
    purchases = [
        make_purchase("ann", "edge", cost, ts) for ts, cost in cost_by_ts.items()
    ]
    join_events = [
        join("ann", "owl", 0),
        join("ann", "owl", DAY),
        join("ann", None, -1),
        join("bob", "owl", 7),
    ]
    join_events.append(join(None, "owl", 0))
    assert answer(
        "spend_around_first_join", landed_purchases=purchases, landed_guilds=join_events
    ) == [
        ("ann", second(0), 2, 6, 3, 24),
        ("bob", second(7), 0, 0, 0, 0),
    ]


def test_spend_concentration(answer):
    costs = [
        ("ann", 5),
        ("ann", 5),
        ("bob", 4),
        ("cy", 4),
        ("di", 2),
        ("ed", 3),
        ("ed", -3),
        ("flo", None),
        (None, 9),
    ]
    assert answer(
        "spend_concentration",
        landed_purchases=[make_purchase(host, "edge", cost) for host, cost in costs],
    ) == [
        ("ann", 10, 1, 0.25, 0.5),
        ("bob", 4, 2, 0.75, 0.9),
        ("cy", 4, 2, 0.75, 0.9),
        ("di", 2, 4, 1.0, 1.0),
    ]


def test_request_bursts(answer):
    times_by_host = {
        "ann": [0, 10, 20],
        "bob": [MILLISECOND, 10, 30, 31],
        "cy": [1, 5, 5, 5],
        None: [0, 0],
    }
    request_data = [(host, ts) for host, times in times_by_host.items() for ts in times]
    requests = [
        make_request(request_id, None, ts, host)
        for request_id, (host, ts) in enumerate(request_data)
    ]
    assert answer("request_bursts", api_requests=requests * 2) == [
        ("ann", 3, 1, second(0)),
        ("bob", 4, 2, second(10)),
        ("cy", 4, 4, second(5)),
    ]


def test_purchase_guild_funnel(answer):
    visit_path = "/"
    sword_path = "/purchase_a_sword/any"
    guild_path = "/join_guild/owl"
    steps_by_host = {
        "all at once": [(visit_path, 0), (sword_path, 0), (guild_path, 0)],
        "joins first": [(visit_path, 0), (guild_path, 0), (sword_path, 0)],
        "joins too late": [
            (visit_path, 0),
            (sword_path, WEEK - MILLISECOND),
            (guild_path, WEEK),
        ],
        "buys too late": [(visit_path, 0), (visit_path, DAY), (sword_path, WEEK)],
        "buys before": [
            (sword_path, 0),
            (visit_path, DAY),
            ("/purchase_a_shield/any", DAY),
            (guild_path, DAY),
        ],
        None: [(visit_path, 0)],
    }
    request_data = [
        (path, ts, host) for host, steps in steps_by_host.items() for path, ts in steps
    ]
    requests = [
        make_request(request_id, *step) for request_id, step in enumerate(request_data)
    ]
    assert answer("purchase_guild_funnel", api_requests=requests) == [
        (march_date(3), 4, 3, 1),
        (march_date(4), 1, 0, 0),
    ]


def test_active_players(answer):
    purchases = [
        make_purchase("ann", "edge", 5, DAY - MILLISECOND),
        make_purchase(None, "edge", 5, DAY),
    ]
    guild_events = [join("bob", "owl", day * DAY) for day in (6, 6, 7, 27, 28)]
    assert answer(
        "active_players", landed_purchases=purchases, landed_guilds=guild_events
    ) == [
        (march_date(3), 1, 1, 1, 1),
        (march_date(9), 1, 2, 2, 1),
        (march_date(10), 1, 1, 2, 0),
        (march_date(30), 1, 1, 2, 0),
        (march_date(31), 1, 1, 1, 0),
    ]


def test_retention_cohorts(answer):
    purchases = [
        make_purchase("ann", "edge", None),
        *[make_purchase("ann", "edge", 5, 2 * WEEK)] * 2,
        make_purchase(None, "edge", 9),
    ]
    guild_events = [join("bob", "owl", WEEK - MILLISECOND), join("cy", "owl", WEEK)]
    assert answer(
        "retention_cohorts", landed_purchases=purchases, landed_guilds=guild_events
    ) == [
        (march_date(3), 0, 2, 2, 1.0, 0),
        (march_date(3), 2, 2, 1, 0.5, 10),
        (march_date(10), 0, 1, 1, 1.0, 0),
    ]


def test_player_profiles(answer):
    purchase_data = [
        ("edge", 5, 1),
        ("Fang", 9, 2),
        (None, None, 3),
        (None, None, 3),
        ("edge", 5, "noon"),
    ]
    purchases = [
        *(make_purchase("ann", *row) for row in purchase_data),
        make_purchase(None, "edge", 5),
    ]
    guild_events = [
        join("ann", "owl", 4),
        join("ann", "owl", DAY),
        join("ann", None, 4),
        make_leave_event("bob", "owl", 7),
    ]
    assert answer(
        "player_profiles", landed_purchases=purchases, landed_guilds=guild_events
    ) == [
        ("ann", second(1), datetime(2025, 3, 4), 2, 4, 14, "Fang", 1),
        ("bob", second(7), second(7), 1, 0, None, None, 0),
    ]


JOIN_AND_LEAVE_EVENTS = [
    *(make_leave_event("ann", "owl", ts) for ts in (0, 3, 4, 5)),
    *(join("ann", "owl", ts) for ts in (1, 1, 2, 5, 6)),
    make_leave_event("bob", "owl", 1),
    join("bob", "owl", 1),
    make_leave_event("bob", "wren", 1),
    join(None, "owl", 1),
]


def test_guild_membership_spells(answer):
    assert answer("guild_membership_spells", landed_guilds=JOIN_AND_LEAVE_EVENTS) == [
        ("ann", "owl", 1, second(1), second(3)),
        ("ann", "owl", 2, second(5), second(5)),
        ("ann", "owl", 3, second(6), None),
        ("bob", "owl", 1, second(1), second(1)),
    ]


def test_guild_rosters(answer):
    assert answer("guild_rosters", landed_guilds=JOIN_AND_LEAVE_EVENTS) == [
        ("owl", 1, 2, 2, 2),
        ("wren", 0, 0, 0, 1),
    ]


def test_guild_daily_members(answer):
    reported_counts = [("owl", 1, 9), ("owl", 2, 3), ("owl", 2, 4), ("owl", 4 * DAY, 2)]
    reported_counts += [("wren", DAY, 1), ("wren", 2 * DAY, None)]
    guild_events = [
        make_guild_event(None, guild, ts, count=count)
        for guild, ts, count in reported_counts
    ]
    assert answer("guild_daily_members", landed_guilds=guild_events) == [
        ("owl", march_date(3), 4, None),
        ("owl", march_date(4), 4, 0),
        ("owl", march_date(7), 2, -2),
        ("wren", march_date(4), 1, None),
        ("wren", march_date(7), 1, 0),
    ]


def test_guild_switch_flows(answer):
    switches = [
        ("ann", 0, "wren", DAY),
        ("ann", 2 * DAY, "wren", 2 * DAY),
        ("bob", 0, "wren", DAY + MILLISECOND),
    ]
    switches += [
        ("cy", 0, "owl", 1),
        (None, 0, "wren", 1),
        ("di", 0, "wren", 1),
        ("di", 0, "moth", 1),
    ]
    guild_events = [
        row
        for host, leave_ts, to_guild, join_ts in switches
        for row in (
            make_leave_event(host, "owl", leave_ts),
            join(host, to_guild, join_ts),
        )
    ]
    assert answer("guild_switch_flows", landed_guilds=guild_events) == [
        ("owl", "moth", 1, 1),
        ("owl", "wren", 2, 1),
    ]


def test_item_upgrade_paths(answer):
    purchase_data = [
        ("ann", "fang", 9, 0),
        ("ann", "edge", 5, 0),
        ("ann", "edge", 6, 0),
        ("ann", "odd", None, 1),
    ]
    purchase_data += [
        ("ann", "edge", 5, 2),
        ("bob", "edge", 5, 0),
        ("bob", "fang", 9, 2),
        (None, "edge", 5, 0),
    ]
    purchases = [
        *(make_purchase(*row) for row in purchase_data * 2),
        make_purchase("bob", "ward", 3, 1, "purchase_shield"),
    ]
    assert answer("item_upgrade_paths", landed_purchases=purchases) == [
        ("purchase_sword", "edge", "fang", 2, 2, 3.5),
        ("purchase_sword", "fang", "edge", 1, 1, -4.0),
    ]

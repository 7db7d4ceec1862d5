"""Test that streaming jobs match the batch results regardless of batch boundaries, input order and restarts."""

import pytest

from lootline.plans import streaming as stated
from lootline.session import SETTINGS
from lootline.streaming import member_total
from lootline.streaming.jobs import LIVE_JOBS
from tests.awkward import generate_edge_case_tables
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    make_event,
    make_guild_event,
    make_message,
    make_purchase,
    make_request,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql
from tests.failures import delete_last_commits

REFERENCE_SQL = {
    "priced-purchases": stated.STREAM_PRICE_ENRICHMENT_SQL,
    "member-counts": stated.STREAM_GUILD_COUNTS_SQL,
    "member-total": stated.STREAM_GUILD_TOTAL_SQL,
    "player-spend": stated.STREAM_SPEND_BY_PLAYER_SQL,
    "item-ranking": stated.STREAM_ITEM_RANKING_SQL,
    "hourly-activity": stated.STREAM_HOURLY_ACTIVITY_SQL,
    "guilds-per-player": stated.STREAM_GUILDS_PER_PLAYER_SQL,
    # The approximate distinct count is exact at this low cardinality.
    "guild-reach": f"SELECT * RENAME (players AS est_players) FROM ({stated.GUILD_JOINERS_SQL})",
    "current-guilds": stated.STREAM_CURRENT_GUILDS_SQL,
    "new-buyers": stated.STREAM_NEW_BUYERS_SQL,
    "drop-resends": stated.STREAM_DROP_RESENDS_SQL,
    "sessions": stated.STREAM_PLAYER_SESSIONS_SQL,
    "purchases-after-join": stated.STREAM_PURCHASES_AFTER_JOIN_SQL,
}


@pytest.fixture
def run_job(spark, feed, open_warehouse):
    """Return a function that delivers rows, runs a job until caught up as if restarted, and returns its output table."""

    def run(job_name, rows):
        feed.deliver(**{LIVE_JOBS[job_name].streamed: rows})
        return LIVE_JOBS[job_name].catch_up(spark, feed.folder, open_warehouse())

    return run


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_job_matches_reference_sql_after_restart_and_replay(
    feed, run_job, open_warehouse, monkeypatch, name
):
    monkeypatch.setattr("lootline.sinks.idempotent.APPENDS_PER_TIDYING", 1)
    job = LIVE_JOBS[name]
    tables = generate_edge_case_tables(seed=5)
    feed.deliver(**{table: tables[table] for table in job.static})
    rows = tables[job.streamed]
    for batch in (rows[0::3], rows[1::3], rows[2::3]):
        actual = run_job(name, batch)
        expected = run_sql(REFERENCE_SQL[name], feed.folder)
        assert_results_equal(actual.select(*expected.column_names), expected)
        if batch == rows[1::3]:
            delete_last_commits(open_warehouse())
    assert expected.num_rows > 0


def test_totals_resume_from_recommended_state_store(run_job, setting):
    for key, value in SETTINGS.items():
        if "stateStore" in key:
            setting(key, value)
    run_job("player-spend", [make_message(0, make_event("purchase_sword", cost=5))])
    assert collect_sorted_rows(
        run_job("player-spend", [make_message(1, make_event("repurchase", cost=2))])
    ) == [("ann.example", 2, 7)]


def test_late_guild_join_corrects_subsequent_member_counts(feed, run_job):
    def run_member_counts(*requests):
        return collect_sorted_rows(
            run_job("member-counts", requests).select("request_id", "guild_member_cnt")
        )

    feed.deliver(starter_guilds=[])
    assert run_member_counts(make_request(1, "/leave_guild/owl", 30 * DAY)) == [
        (1, None)
    ]
    assert run_member_counts(make_request(2, "/join_guild/owl", 31 * DAY)) == [
        (1, None),
        (2, 1),
    ]
    late_requests = [
        make_request(3, "/join_guild/owl"),
        make_request(4, "/join_guild/owl"),
    ]
    assert run_member_counts(*late_requests) == [(1, 1), (2, 2), (3, 1), (4, 2)]
    assert run_member_counts(make_request(5, "/join_guild/owl", 90 * DAY))[-1] == (5, 3)


def test_member_total_carries_forward_across_idle_period(feed, run_job):
    feed.deliver(starter_guilds=[])
    run_job(
        "member-total",
        [make_request(1, "/join_guild/owl"), make_request(2, "/join_guild/owl")],
    )
    run_job("member-total", [make_request(3, "/")])
    hourly_df = run_job("member-total", [make_request(4, "/leave_guild/owl", 40 * DAY)])
    assert [closing_total for *_, closing_total in collect_sorted_rows(hourly_df)] == [
        2,
        1,
    ]


def test_late_request_reprocesses_only_affected_minutes(feed, run_job, monkeypatch):
    feed.deliver(starter_guilds=[])
    join_requests = [
        make_request(minute, "/join_guild/wren", minute * MINUTE)
        for minute in range(100)
    ]
    run_job(
        "member-total",
        [*join_requests, make_request(100, "/leave_guild/owl", HOUR + 1)],
    )

    reprocessed_rows = []
    original_by_minute = member_total._by_minute
    monkeypatch.setattr(
        member_total,
        "_by_minute",
        lambda df: reprocessed_rows.extend(df.collect()) or original_by_minute(df),
    )
    hourly_df = run_job(
        "member-total", [make_request(101, "/join_guild/owl", 5 * MINUTE)]
    )
    assert {row.request_id for row in reprocessed_rows} == {5, 101, 60, 100}
    assert [metrics for _, *metrics in collect_sorted_rows(hourly_df)] == [
        [61, 1, 61, 61],
        [41, 61, 100, 100],
    ]


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("player-spend", "money_spent"),
        ("hourly-activity", "revenue"),
        ("sessions", "money_spent"),
    ],
)
def test_bigint_overflow_clamps_output_but_keeps_exact_total(run_job, name, total):
    def run_and_get_total(*costs):
        messages = [
            make_message(abs(cost) % 100, make_event("purchase_sword", cost=cost))
            for cost in costs
        ]
        return collect_sorted_rows(run_job(name, messages).select(total))

    assert run_and_get_total(2**63 - 1, 1) == [(2**63 - 1,)]
    assert run_and_get_total(-3) == [(2**63 - 3,)]


def test_late_event_merges_sessions_across_midnight(run_job):
    def run_and_get_session_sizes(*minutes):
        messages = [
            make_message(minute + 100, make_event("default"), minute * MINUTE)
            for minute in minutes
        ]
        return collect_sorted_rows(run_job("sessions", messages).select("num_events"))

    assert run_and_get_session_sizes(-40, -20, 25) == [(1,), (2,)]
    assert run_and_get_session_sizes(5) == [(4,)]


def test_purchase_is_rematched_to_latest_preceding_guild_join(run_job):
    def run_and_get_matches(offset, value, minute):
        return collect_sorted_rows(
            run_job(
                "purchases-after-join", [make_message(offset, value, minute * MINUTE)]
            ).select("guild_name")
        )

    assert run_and_get_matches(0, make_event("purchase_sword"), 5) == []
    assert run_and_get_matches(1, make_event("join_guild", guild_name="owl"), -5) == [
        ("owl",)
    ]
    assert run_and_get_matches(2, make_event("join_guild", guild_name="wren"), -1) == [
        ("wren",)
    ]
    assert run_and_get_matches(3, make_event("join_guild", guild_name="moth"), 15) == [
        ("wren",)
    ]


def test_late_event_does_not_overwrite_newer_member_count(feed, run_job):
    def run_and_get_member_count(offset, count, seconds):
        message = make_message(
            offset,
            make_event("join_guild", guild_name="owl", guild_member_cnt=count),
            seconds,
        )
        return run_job("current-guilds", [message]).first().guild_member_cnt

    feed.deliver(
        landed_guilds=[make_guild_event("ann.example", "owl", when=50, count=7)]
    )
    assert [
        run_and_get_member_count(0, 9, 40),
        run_and_get_member_count(1, 3, 60),
        run_and_get_member_count(2, 8, 55),
    ] == [7, 3, 3]


def test_new_buyers_are_detected_when_history_has_null_host(feed, run_job):
    feed.deliver(
        landed_purchases=[
            make_purchase(None, "edge", 5),
            make_purchase("old", "edge", 5),
        ]
    )
    messages = [
        make_message(offset, make_event("purchase_sword", host))
        for offset, host in enumerate(["old", "new", "new", None])
    ]
    assert collect_sorted_rows(run_job("new-buyers", messages).select("host")) == [
        ("new",)
    ]

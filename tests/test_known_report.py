"""End-to-end pipeline test from requests to report, using a workload with known results. The hosts are synthetic."""

from lootline.analytics import report
from lootline.chain import run_batch_pipeline
from lootline.ingest.events import from_stored_names
from tests.building import make_request
from tests.comparing import collect_sorted_rows

# Item prices and starter guilds used by the workload.
PRICES = [
    ("sabre", "sword", 6),
    ("mirror_shield", "shield", 42),
    ("katana", "sword", 10),
    ("estoc", "sword", 7),
    ("leather_shield", "shield", 5),
]
STARTERS = [("house_stark",), ("grubs",)]

# One workload cycle, as (request count, host, path) tuples.
REQUEST_CYCLE = [
    (2, "p1", "/purchase_a_sword/sabre"),
    (1, "p1", "/purchase_a_shield/mirror_shield"),
    (4, "p1", "/join_guild/house_stark"),
    (3, "p1", "/leave_guild/house_stark"),
    (2, "p2", "/join_guild/grubs"),
    (1, "p3", "/join_guild/grubs"),
    (1, "p3", "/join_guild/secret_club"),
    (1, "p2", "/join_guild/secret_club"),
    (3, "p1", "/leave_guild/house_greyjoy"),
    (1, "p4", "/purchase_a_sword/katana"),
    (2, "p4", "/purchase_a_sword/estoc"),
    (1, "p5", "/purchase_a_shield/leather_shield"),
]


def test_52_cycle_workload_produces_expected_report_on_every_run(
    table_of, open_warehouse
):
    workload = [
        (host, path) for count, host, path in REQUEST_CYCLE * 52 for _ in range(count)
    ]
    spoofed_headers = [("cost", "0"), ("Host", "other")]
    requests = [
        make_request(i, path, i, host, spoofed_headers)
        for i, (host, path) in enumerate(workload)
    ]
    inputs = (
        table_of("api_requests", requests),
        table_of("item_prices", PRICES),
        table_of("starter_guilds", STARTERS),
    )
    for _ in range(2):
        warehouse = open_warehouse()
        assert collect_sorted_rows(run_batch_pipeline(*inputs, warehouse)) == [
            ("p1", 156, 2808, 1, 1),
            ("p2", 0, None, 2, 0),
            ("p3", 0, None, 2, 0),
            ("p4", 156, 1248, 0, 0),
            ("p5", 52, 260, 0, 0),
        ]

    purchases_df, guilds_df = (
        from_stored_names(warehouse.table(name)) for name in ("purchases", "guilds")
    )
    assert warehouse.table("sword_purchases").count() == 260
    assert collect_sorted_rows(report.distinct_players(purchases_df)) == [
        ("p1",),
        ("p4",),
        ("p5",),
    ]
    assert dict(collect_sorted_rows(report.purchases_by_player(purchases_df))) == {
        "p1": 156,
        "p4": 156,
        "p5": 52,
    }
    assert dict(collect_sorted_rows(report.spend_by_player(purchases_df))) == {
        "p1": 2808,
        "p4": 1248,
        "p5": 260,
    }
    purchases_by_item = dict(
        collect_sorted_rows(report.count_purchases_by_item(purchases_df))
    )
    assert purchases_by_item == {
        "sabre": 104,
        "estoc": 104,
        "mirror_shield": 52,
        "katana": 52,
        "leather_shield": 52,
    }

    assert collect_sorted_rows(report.count_guild_events(guilds_df)) == [(780, 624)]
    member_counts = dict(
        collect_sorted_rows(
            report.get_latest_member_counts(guilds_df).drop("event_time")
        )
    )
    assert member_counts == {"grubs": 156, "secret_club": 104, "house_stark": 52}
    assert collect_sorted_rows(
        report.count_guilds_by_player(guilds_df, "join_guild", "leave_guild")
    ) == [
        ("p1", "join_guild", 1),
        ("p1", "leave_guild", 1),
        ("p2", "join_guild", 2),
        ("p3", "join_guild", 2),
    ]

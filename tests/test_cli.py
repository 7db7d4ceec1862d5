"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import uuid

import pytest
from pyspark.sql import SparkSession

from lootline.cli import build_parser, main
from lootline.game.message_log import snapshot_message_log
from lootline.session import SETTINGS, build_session
from tests.awkward import PRICES, STARTERS
from tests.building import make_event, make_message, make_request, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def lootline(spark, warehouse, capsys):
    """Provide a function that runs a command against the test warehouse with an empty catalog and returns its stdout."""

    def run_cli(*args):
        main(
            [
                *args,
                "--warehouse",
                warehouse.root,
                "--database",
                f"cli_{uuid.uuid4().hex}",
            ],
            spark,
        )
        return capsys.readouterr().out

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_end_to_end_from_requests_to_compacted_archive(lootline, warehouse, tmp_path):
    requests = [
        make_request(1, "/purchase_a_sword/fang", headers=[("Via", "proxy-7")]),
        make_request(2, "/join_guild/owl"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        api_requests=requests,
        item_prices=PRICES,
        starter_guilds=STARTERS,
    )
    lootline("publish", "--data", data_dir)
    schema_output = lootline(
        "land",
        "--topic-files",
        snapshot_message_log(warehouse).path,
        "--starting",
        "earliest",
        "--once",
    )
    assert "|-- tot_guild_member_cnt: long" in schema_output

    assert "|spend    |1    |ann.example|9    |" in lootline("report")
    assert "sword_purchases" in lootline("sql", "SHOW TABLES")
    assert "User-Agent" in lootline("sql", "DESCRIBE guilds")
    assert "num_small_files" in lootline("files", "purchases", "guilds")
    assert ".parquet" not in lootline("files", "purchases", "--uncommitted")
    assert "event_date=2025-03-03" in lootline(
        "compact", "purchases", "--into", "archive"
    )
    lootline("archive", "guilds")
    assert "owl" in lootline(
        "sql", "SELECT guild_name FROM guilds_archive WHERE event_date = '2025-03-03'"
    )
    lootline("widen", "archive", "Via")
    assert "proxy-7" in lootline("sql", "SELECT via FROM archive")


@pytest.mark.parametrize(
    "command", [["load"], ["load-new", "--strict"], ["land", "--backfill", "--once"]]
)
def test_each_load_command_populates_purchases(lootline, warehouse, feed, command):
    feed.send(make_message(1, make_event("purchase_sword", cost=5)))
    lootline(*command, "--topic-files", feed.topic.path)
    assert collect_sorted_rows(warehouse.table("purchases").select("Host", "cost")) == [
        ("ann.example", 5)
    ]


def test_live_job_requires_data_dir_only_for_static_tables(lootline, warehouse, feed):
    feed.send(make_message(1, make_event("purchase_sword", cost=5)))
    lootline("live", "player-spend", "--topic-files", feed.topic.path, "--once")
    assert collect_sorted_rows(warehouse.table("live_player_spend")) == [
        ("ann.example", 1, 5)
    ]
    with pytest.raises(SystemExit, match="needs --data"):
        lootline("live", "new-buyers", "--topic-files", feed.topic.path, "--once")


def test_named_queries_write_results_to_warehouse(lootline, warehouse, awkward_data):
    assert "edge" in lootline("query", "top_item", "--data", awkward_data)
    lootline("query", "quarantine_bad_messages", "--data", awkward_data)
    assert warehouse.table("top_item").count() == 1
    assert warehouse.table("rejected_events").count() > 0


def test_sql_exposes_data_dir_under_landed_names(spark, awkward_data, capsys):
    main(
        ["sql", "--data", awkward_data, "SELECT DISTINCT `User-Agent` FROM guilds"],
        spark.newSession(),
    )
    assert "app/1" in capsys.readouterr().out


def test_help_describes_named_queries(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert "The players who bought something." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [("publish --live", "live_event_messages"), ("flow", "purchases")],
)
def test_requests_can_be_published_live(lootline, warehouse, feed, command, table):
    feed.deliver(
        api_requests=[make_request(1, "/purchase_a_sword/fang")],
        item_prices=PRICES,
        starter_guilds=STARTERS,
    )
    lootline(*command.split(), "--data", feed.folder, "--once")
    assert collect_sorted_rows(warehouse.table(table).select("cost")) == [(9,)]


def test_peek_and_sql_do_not_truncate_results(spark, feed, tmp_path, capsys):
    feed.send(
        *(
            make_message(offset, b"hello", partition=partition)
            for partition in range(60)
            for offset in range(25)
        )
    )
    main(["peek", "--topic-files", feed.topic.path], spark)
    assert capsys.readouterr().out.count("hello") == 1_200
    main(
        ["sql", "SELECT * FROM range(5000)", "--output", str(tmp_path / "result")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5_000


@pytest.mark.parametrize(
    ("hive", "catalog"),
    [(False, {}), (True, {"spark.sql.catalogImplementation": "hive"})],
)
def test_session_uses_recommended_settings_and_hive_is_opt_in(
    monkeypatch, hive, catalog
):
    monkeypatch.setattr(
        SparkSession.Builder, "getOrCreate", lambda builder: builder._options
    )
    assert build_session(hive=hive) == {
        "spark.app.name": "lootline",
        **SETTINGS,
        **catalog,
    }

"""The analytics report: player purchases, item sales and guild membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, struct, when

from lootline.functions.columns import saturating_sum
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD
from lootline.ingest.events import GUILDS, PURCHASES, from_stored_names
from lootline.operators.ranking import top_n
from lootline.operators.stacking import union_all
from lootline.sinks.warehouse import Warehouse

LEADERBOARDS_TABLE = "leaderboards"
PLAYER_REPORT_TABLE = "player_report"


def distinct_players(purchases: DataFrame) -> DataFrame:
    """Return each distinct ``host`` that made a purchase."""
    return purchases.select("host").distinct()


def purchases_by_player(purchases: DataFrame) -> DataFrame:
    """Return ``num_purchases`` per ``host``."""
    return purchases.groupBy("host").agg(count("*").alias("num_purchases"))


def spend_by_player(purchases: DataFrame) -> DataFrame:
    """Return ``money_spent`` per ``host``; null for a host that bought only unlisted items."""
    return purchases.groupBy("host").agg(F.sum("cost").alias("money_spent"))


def compute_player_totals(purchases: DataFrame) -> DataFrame:
    """Return ``num_purchases`` and ``money_spent`` per ``host``. Supports batch and streaming input."""
    return purchases.groupBy("host").agg(
        count("*").alias("num_purchases"), saturating_sum("cost").alias("money_spent")
    )


def count_purchases_by_item(purchases: DataFrame) -> DataFrame:
    """Return ``num_purchases`` per ``item_type``. Supports batch and streaming input."""
    return purchases.groupBy("item_type").agg(count("*").alias("num_purchases"))


def count_guild_events(guilds: DataFrame) -> DataFrame:
    """Count all guild events and those that refer to an existing guild."""
    return guilds.agg(
        count("*").alias("num_events"), count("guild_member_cnt").alias("num_valid")
    )


def filter_valid_guild_events(guilds: DataFrame) -> DataFrame:
    """Keep guild events with a member count. Leave events for nonexistent guilds have none."""
    return guilds.filter(col("guild_member_cnt").isNotNull())


def get_latest_member_counts(
    guilds: DataFrame, time_col: str = "event_time"
) -> DataFrame:
    """Return each guild's latest ``guild_member_cnt`` and its ``time_col``, breaking ties by highest count."""
    latest = F.max(struct(time_col, "guild_member_cnt")).alias("latest")
    return (
        filter_valid_guild_events(guilds)
        .groupBy("guild_name")
        .agg(latest)
        .select("guild_name", "latest.guild_member_cnt", f"latest.{time_col}")
    )


def count_guilds_by_player(guilds: DataFrame, *event_types: str) -> DataFrame:
    """Count distinct existing guilds per ``host`` for each of ``event_types``, as ``num_times``."""
    return (
        filter_valid_guild_events(guilds)
        .filter(col("event_type").isin(*event_types))
        .groupBy("host", "event_type")
        .agg(count_distinct("guild_name").alias("num_times"))
    )


def build_leaderboards(
    purchases: DataFrame, guilds: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` entries of each of the six leaderboards, breaking ties by name."""
    board_name = when(col("event_type") == JOIN_GUILD, "joins").otherwise("leaves")
    rankings = [
        compute_player_totals(purchases)
        .toDF("host", "purchases", "spend")
        .unpivot("host", None, "board", "score"),
        count_purchases_by_item(purchases).select(
            "item_type", lit("items"), "num_purchases"
        ),
        get_latest_member_counts(guilds).select(
            "guild_name", lit("members"), "guild_member_cnt"
        ),
        count_guilds_by_player(guilds, JOIN_GUILD, LEAVE_GUILD).select(
            "host", board_name, "num_times"
        ),
    ]
    scores = union_all(
        ranking.toDF("entry", "board", "score") for ranking in rankings
    ).dropna()
    top_entries = top_n(scores, limit, [desc("score"), "entry"], within=["board"])
    return top_entries.select("board", "place", "entry", "score")


def build_player_report(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Compute purchase count, spend, guilds joined and guilds left for each host in either table."""
    valid_guild_name = when(col("guild_member_cnt").isNotNull(), col("guild_name"))

    def count_guilds(event_type: str):
        return count(when(col("event_type") == event_type, col("guild_name")))

    distinct_guild_events = guilds.select(
        "host", "event_type", valid_guild_name.alias("guild_name")
    ).distinct()
    return (
        union_all(
            [
                purchases.select("host", "cost", lit(True).alias("bought")),
                distinct_guild_events,
            ]
        )
        .groupBy("host")
        .agg(
            count("bought").alias("num_purchases"),
            F.sum("cost").alias("money_spent"),
            count_guilds(JOIN_GUILD).alias("guilds_joined"),
            count_guilds(LEAVE_GUILD).alias("guilds_left"),
        )
    )


def _read_event_tables(warehouse: Warehouse) -> list[DataFrame]:
    return [
        from_stored_names(warehouse.table(table.name)) for table in (PURCHASES, GUILDS)
    ]


def publish_leaderboards(warehouse: Warehouse) -> DataFrame:
    """Rebuild and overwrite the leaderboards from the ``purchases`` and ``guilds`` catalog tables."""
    return warehouse.replace(
        LEADERBOARDS_TABLE, build_leaderboards(*_read_event_tables(warehouse))
    )


def publish_player_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild and overwrite the player report from the ``purchases`` and ``guilds`` catalog tables."""
    return warehouse.replace(
        PLAYER_REPORT_TABLE, build_player_report(*_read_event_tables(warehouse))
    )

"""Analytics report queries over the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from lootline.analytics import report
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD
from lootline.ingest.events import GUILDS, PURCHASES
from lootline.maintenance.catalog import register_landed_tables
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table


def purchases_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows to preview the purchases table."""
    return read_table(spark, data_dir, "landed_purchases").limit(5)


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players who bought something."""
    return report.distinct_players(read_table(spark, data_dir, "landed_purchases"))


DISTINCT_PLAYERS_SQL = "SELECT DISTINCT host FROM landed_purchases"


def purchases_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count per player, in descending order."""
    return report.purchases_by_player(
        read_table(spark, data_dir, "landed_purchases")
    ).orderBy(desc("num_purchases"))


PURCHASES_BY_PLAYER_SQL = """
SELECT host, count(*) AS num_purchases FROM landed_purchases GROUP BY host ORDER BY num_purchases DESC
"""


def spend_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend per player, in descending order."""
    return report.spend_by_player(
        read_table(spark, data_dir, "landed_purchases")
    ).orderBy(desc("money_spent"))


SPEND_BY_PLAYER_SQL = """
SELECT host, sum(cost)::BIGINT AS money_spent FROM landed_purchases GROUP BY host ORDER BY money_spent DESC NULLS LAST
"""


def most_purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count per item, in descending order."""
    return report.count_purchases_by_item(
        read_table(spark, data_dir, "landed_purchases")
    ).orderBy(desc("num_purchases"))


MOST_PURCHASED_ITEMS_SQL = """
SELECT item_type, count(*) AS num_purchases FROM landed_purchases GROUP BY item_type ORDER BY num_purchases DESC
"""


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most purchased item, breaking ties by name."""
    item_counts = report.count_purchases_by_item(
        read_table(spark, data_dir, "landed_purchases")
    ).dropna()
    return item_counts.orderBy(desc("num_purchases"), "item_type").limit(1)


TOP_ITEM_SQL = f"""
FROM ({MOST_PURCHASED_ITEMS_SQL}) WHERE item_type IS NOT NULL ORDER BY num_purchases DESC, item_type LIMIT 1
"""


def guild_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all guild events and those with a non-null member count."""
    return report.count_guild_events(read_table(spark, data_dir, "landed_guilds"))


GUILD_EVENT_COUNTS_SQL = "SELECT count(*) AS num_events, count(guild_member_cnt) AS num_valid FROM landed_guilds"


def current_guilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported member count per guild, in descending order."""
    latest_counts = report.get_latest_member_counts(
        read_table(spark, data_dir, "landed_guilds")
    )
    return latest_counts.drop("event_time").orderBy(desc("guild_member_cnt"))


CURRENT_GUILDS_SQL = """
SELECT guild_name, guild_member_cnt FROM landed_guilds WHERE guild_member_cnt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY guild_name ORDER BY event_time DESC, guild_member_cnt DESC) = 1
ORDER BY guild_member_cnt DESC
"""


def guild_joins_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct guilds each player joined, in descending order."""
    guild_events = read_table(spark, data_dir, "landed_guilds")
    return report.count_guilds_by_player(guild_events, JOIN_GUILD).orderBy(
        desc("num_times")
    )


GUILD_JOINS_BY_PLAYER_SQL = """
SELECT host, event_type, count(DISTINCT guild_name) AS num_times FROM landed_guilds
WHERE guild_member_cnt IS NOT NULL AND event_type = 'join_guild' GROUP BY ALL ORDER BY num_times DESC
"""


def guild_leaves_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct existing guilds each player left, in descending order."""
    guild_events = read_table(spark, data_dir, "landed_guilds")
    return report.count_guilds_by_player(guild_events, LEAVE_GUILD).orderBy(
        desc("num_times")
    )


GUILD_LEAVES_BY_PLAYER_SQL = """
SELECT host, event_type, count(DISTINCT guild_name) AS num_times FROM landed_guilds
WHERE guild_member_cnt IS NOT NULL AND event_type = 'leave_guild' GROUP BY ALL ORDER BY num_times DESC
"""


def report_leaderboards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the report's six top-ten leaderboards from catalog tables and write them to a table."""
    warehouse = warehouse or Warehouse.scratch(spark, "report")
    register_landed_tables(warehouse, data_dir, [PURCHASES, GUILDS])
    return report.publish_leaderboards(warehouse)


REPORT_LEADERBOARDS_SQL = f"""
WITH scores (board, entry, score) AS (
    SELECT 'purchases', * FROM ({PURCHASES_BY_PLAYER_SQL})
    UNION ALL SELECT 'spend', * FROM ({SPEND_BY_PLAYER_SQL})
    UNION ALL SELECT 'items', * FROM ({MOST_PURCHASED_ITEMS_SQL})
    UNION ALL SELECT 'members', * FROM ({CURRENT_GUILDS_SQL})
    UNION ALL SELECT 'joins', host, num_times FROM ({GUILD_JOINS_BY_PLAYER_SQL})
    UNION ALL SELECT 'leaves', host, num_times FROM ({GUILD_LEAVES_BY_PLAYER_SQL})
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, entry)::INT AS place, entry, score
FROM scores WHERE entry IS NOT NULL AND score IS NOT NULL QUALIFY place <= 10
"""

"""Queries for guild membership and relationships between guilds."""

from pyspark.sql import DataFrame, SparkSession

from lootline.analytics import guild_network, membership
from lootline.plans.sql import ACTIONS, with_event_time
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table


def guild_membership_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each player's guild membership intervals to a history table."""
    warehouse = warehouse or Warehouse.scratch(spark, "guilds")
    intervals = membership.build_membership_intervals(
        read_table(spark, data_dir, "landed_guilds")
    )
    return warehouse.replace("membership_history", intervals)


GUILD_MEMBERSHIP_SPELLS_SQL = f"""
WITH {ACTIONS},
changes AS (
    FROM {with_event_time("actions")}
    QUALIFY is_join <> lag(is_join, 1, false) OVER (PARTITION BY host, guild_name ORDER BY moment, is_join DESC)
)
SELECT host, guild_name, count(*) FILTER (is_join) OVER history::INT AS spell_number,
       moment AS joined_at, lead(moment) OVER history AS left_at
FROM changes WINDOW history AS (PARTITION BY host, guild_name ORDER BY moment, is_join DESC) QUALIFY is_join
"""


def guild_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each guild's actual members, plus the duplicate joins and non-member leaves that distort its counter."""
    return membership.build_guild_rosters(read_table(spark, data_dir, "landed_guilds"))


GUILD_ROSTERS_SQL = f"""
WITH {ACTIONS},
ordered AS (
    SELECT *, lag(is_join, 1, false) OVER history AS was_in, lead(is_join) OVER history IS NULL AS is_last
    FROM actions WINDOW history AS (PARTITION BY host, guild_name ORDER BY event_time, is_join DESC)
)
SELECT guild_name, count(*) FILTER (is_join AND is_last) AS num_members,
       count(DISTINCT host) FILTER (is_join) AS ever_members, count(*) FILTER (is_join AND was_in) AS double_joins,
       count(*) FILTER (NOT is_join AND NOT was_in) AS empty_leaves
FROM ordered GROUP BY guild_name
"""


def guild_daily_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guild's reported end-of-day member count, forward-filled over days when it had no events."""
    return membership.compute_daily_member_counts(
        read_table(spark, data_dir, "landed_guilds")
    )


GUILD_DAILY_MEMBERS_SQL = f"""
WITH reports AS (FROM {with_event_time("landed_guilds")} WHERE guild_name IS NOT NULL AND guild_member_cnt IS NOT NULL),
filled AS (
    SELECT guild_name, calendar.event_date, arg_max(guild_member_cnt, (moment, guild_member_cnt)) AS member_cnt
    FROM (SELECT DISTINCT event_date FROM reports) calendar JOIN reports ON reports.event_date <= calendar.event_date
    GROUP BY ALL
)
SELECT *, member_cnt - lag(member_cnt) OVER (PARTITION BY guild_name ORDER BY event_date) AS net_change FROM filled
"""


def guild_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player switches by source and destination guild."""
    return guild_network.count_guild_switches(
        read_table(spark, data_dir, "landed_guilds")
    )


GUILD_SWITCH_FLOWS_SQL = f"""
WITH {ACTIONS},
moves AS (
    SELECT host, lag(guild_name) OVER history AS from_guild, guild_name AS to_guild FROM {with_event_time("actions")}
    WINDOW history AS (PARTITION BY host ORDER BY moment, is_join, guild_name)
    QUALIFY is_join AND NOT lag(is_join) OVER history AND moment <= lag(moment) OVER history + INTERVAL 24 HOUR
)
SELECT from_guild, to_guild, count(*) AS num_switches, count(DISTINCT host) AS num_players
FROM moves WHERE from_guild <> to_guild GROUP BY ALL
"""


def guild_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guild pairs with overlapping players and compute their Jaccard similarity."""
    return guild_network.compute_guild_similarity(
        read_table(spark, data_dir, "landed_guilds")
    )


_GUILD_PAIRS = """
rosters AS (
    SELECT host, guild_name, count(*) OVER (PARTITION BY guild_name) AS size
    FROM actions WHERE is_join GROUP BY host, guild_name
),
pairs AS (
    SELECT a.guild_name AS guild_a, b.guild_name AS guild_b, count(*) AS shared_players,
           min(a.size) + min(b.size) - count(*) AS in_either
    FROM rosters a JOIN rosters b USING (host) GROUP BY ALL HAVING count(*) >= 2
)
"""

GUILD_OVERLAP_SQL = f"""
WITH {ACTIONS}, {_GUILD_PAIRS}
SELECT guild_a, guild_b, shared_players, shared_players / in_either AS similarity
FROM pairs WHERE guild_a < guild_b AND 10 * shared_players >= in_either
"""


def guild_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities as connected components of guilds linked by high player overlap."""
    return guild_network.find_guild_communities(
        read_table(spark, data_dir, "landed_guilds")
    )


GUILD_COMMUNITIES_SQL = f"""
WITH RECURSIVE {ACTIONS}, {_GUILD_PAIRS},
reached (guild_name, other) AS (
    SELECT guild_name, guild_name FROM rosters
    UNION SELECT guild_name, guild_b FROM reached JOIN pairs ON other = guild_a AND 4 * shared_players >= in_either
)
SELECT guild_name, min(other) AS community, count(*) OVER (PARTITION BY min(other)) AS community_size
FROM reached GROUP BY guild_name
"""


def guild_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score guilds by PageRank over the graph of player moves between guilds."""
    return guild_network.compute_guild_pagerank(
        read_table(spark, data_dir, "landed_guilds")
    )


GUILD_PRESTIGE_SQL = f"""
WITH RECURSIVE {ACTIONS},
moves AS (
    SELECT DISTINCT host, guild_name AS target,
           lag(guild_name) OVER (PARTITION BY host ORDER BY event_time, guild_name) AS source
    FROM actions WHERE is_join
),
edges AS (SELECT source, target, 1 / count(*) OVER (PARTITION BY source) AS share FROM moves WHERE source <> target),
nodes AS (SELECT target AS guild_name, 1 / count(*) OVER () AS even FROM moves GROUP BY target),
scores (step, guild_name, prestige) AS (
    SELECT 0, guild_name, even FROM nodes
    UNION ALL
    SELECT step + 1, guild_name, 0.15 * even + 0.85 * (coalesce(received, 0) + even * coalesce(
        (SELECT sum(prestige) FROM scores WHERE guild_name NOT IN (SELECT source FROM edges)), 0
    ))
    FROM scores JOIN nodes USING (guild_name) LEFT JOIN (
        SELECT target, sum(prestige * share) AS received FROM scores JOIN edges ON guild_name = source GROUP BY target
    ) ON guild_name = target
    WHERE step < 20
)
SELECT guild_name, prestige FROM scores WHERE step = 20
"""

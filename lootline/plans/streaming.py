"""Streaming queries, each run until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lootline.chain import StreamingPipeline
from lootline.game.publishing import events_from_log
from lootline.ingest.events import EVENT_TABLES, from_stored_names
from lootline.operators.stacking import union_with_label
from lootline.plans.game import GUILD_MEMBER_COUNTS_SQL
from lootline.plans.sql import MESSAGES, REQUESTS, REQUESTS_AS_ARRIVED, with_event_time
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import open_archived_topic
from lootline.streaming import jobs
from lootline.streaming.archive import archive_table
from lootline.streaming.landing import LandingPipeline


def stream_publish_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one immutable JSON event per routed request, in arrival order."""
    return events_from_log(jobs.PUBLISHED_EVENTS.catch_up(spark, data_dir, warehouse))


# The output of stream_publish_events, excluding the message payload.
ARRIVED_EVENTS_SQL = f"""
WITH {REQUESTS_AS_ARRIVED}
SELECT request_id, ts, event_type, item_name AS item_type, cost, guild_name, guild_member_cnt, tot_guild_member_cnt
FROM (
    FROM purchase_requests UNION ALL BY NAME FROM replayed UNION ALL BY NAME FROM requests WHERE event_type = 'default'
)
"""


def stream_requests_to_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish requests as messages, land them in the three catalog tables and return the union of their rows."""
    warehouse = warehouse or Warehouse.scratch(spark, "flow")
    StreamingPipeline(
        *jobs.PUBLISHED_EVENTS.inputs(spark, data_dir), warehouse
    ).catch_up()
    landed = union_with_label(
        {
            table.name: from_stored_names(warehouse.table(table.name))
            for table in EVENT_TABLES
        },
        "table_name",
    )
    return landed.drop("raw_event", "accept", "user_agent")


STREAM_REQUESTS_TO_TABLES_SQL = f"""
WITH {REQUESTS_AS_ARRIVED}
SELECT table_name, ts::VARCHAR AS event_time, host, event_type, item_name AS item_type, cost,
       guild_member_cnt, guild_name, tot_guild_member_cnt
FROM (
    SELECT 'sword_purchases' AS table_name, * FROM purchase_requests WHERE category = 'sword'
    UNION ALL BY NAME SELECT 'purchases' AS table_name, * FROM purchase_requests
    UNION ALL BY NAME SELECT 'guilds' AS table_name, * FROM replayed
)
"""


def stream_land_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the whole topic into the three catalog tables and return the union of their rows."""
    warehouse = warehouse or Warehouse.scratch(spark, "landing")
    LandingPipeline(
        open_archived_topic(spark, data_dir), warehouse, starting="earliest"
    ).catch_up()
    return union_with_label(
        {
            table.name: from_stored_names(warehouse.table(table.name))
            for table in EVENT_TABLES
        },
        "table_name",
    )


STREAM_LAND_EVENTS_SQL = f"""
WITH {MESSAGES}
SELECT table_name, raw_event, msg_timestamp::VARCHAR AS event_time, accept, host, user_agent, event_type,
       item_type, cost, guild_member_cnt, guild_name, tot_guild_member_cnt
FROM landed
"""


def stream_archive_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the topic, append new rows to each table's compacted archive and return its daily row counts."""
    warehouse = warehouse or Warehouse.scratch(spark, "landing")
    LandingPipeline(
        open_archived_topic(spark, data_dir), warehouse, starting="earliest"
    ).catch_up()
    archives = union_with_label(
        {table.name: archive_table(warehouse, table.name) for table in EVENT_TABLES},
        "table_name",
    )
    return archives.groupBy("table_name", "event_date").agg(
        count("*").alias("num_rows")
    )


STREAM_ARCHIVE_TABLES_SQL = f"""
WITH {MESSAGES} SELECT table_name, msg_timestamp::DATE AS event_date, count(*) AS num_rows FROM landed GROUP BY ALL
"""


def stream_price_enrichment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich incoming purchase requests with item prices."""
    return jobs.PRICED_PURCHASES.catch_up(spark, data_dir, warehouse).drop(
        "slot", "event_date"
    )


STREAM_PRICE_ENRICHMENT_SQL = f"""
WITH {REQUESTS} SELECT request_id, ts, host, category, item_name, cost FROM purchase_requests
"""


def stream_guild_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return every join and leave event with its guild's running member count."""
    return jobs.MEMBER_COUNTS.catch_up(spark, data_dir, warehouse).drop(
        "ts", "count_before"
    )


STREAM_GUILD_COUNTS_SQL = GUILD_MEMBER_COUNTS_SQL


def stream_guild_total(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the hourly low, high and closing values of the running member total across all guilds."""
    return jobs.MEMBER_TOTAL.catch_up(spark, data_dir, warehouse)


STREAM_GUILD_TOTAL_SQL = f"""
WITH {REQUESTS}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS num_requests, min(tot_guild_member_cnt) AS low_total,
       max(tot_guild_member_cnt) AS high_total, last(tot_guild_member_cnt ORDER BY ts, request_id) AS closing_total
FROM replayed GROUP BY ALL
"""


def stream_spend_by_player(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each player's running purchase count and total spend."""
    return jobs.PLAYER_SPEND.catch_up(spark, data_dir, warehouse)


STREAM_SPEND_BY_PLAYER_SQL = f"""
WITH {MESSAGES}
SELECT host, count(*) AS num_purchases, sum(cost)::BIGINT AS money_spent
FROM landed WHERE table_name = 'purchases' GROUP BY host
"""


def stream_item_ranking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the current top ten items by purchase count."""
    return jobs.ITEM_RANKING.catch_up(spark, data_dir, warehouse)


STREAM_ITEM_RANKING_SQL = f"""
WITH {MESSAGES}
SELECT row_number() OVER (ORDER BY count(*) DESC, item_type)::INT AS place, item_type, count(*) AS num_purchases
FROM landed WHERE table_name = 'purchases' AND item_type IS NOT NULL GROUP BY item_type QUALIFY place <= 10
"""


def stream_current_guilds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each guild's latest reported member count, seeded from landed history and updated from the topic."""
    return jobs.CURRENT_GUILDS.catch_up(spark, data_dir, warehouse)


STREAM_CURRENT_GUILDS_SQL = f"""
WITH {MESSAGES},
reports AS (
    SELECT guild_name, guild_member_cnt, msg_timestamp AS as_of FROM landed WHERE table_name = 'guilds'
    UNION ALL SELECT guild_name, guild_member_cnt, moment FROM {with_event_time("landed_guilds")}
)
FROM reports WHERE guild_name IS NOT NULL AND guild_member_cnt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY guild_name ORDER BY as_of DESC, guild_member_cnt DESC) = 1
"""


def stream_guilds_per_player(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return exact running counts of the distinct guilds each player joined and left."""
    return jobs.GUILDS_PER_PLAYER.catch_up(spark, data_dir, warehouse)


STREAM_GUILDS_PER_PLAYER_SQL = f"""
WITH {MESSAGES}
SELECT host, event_type, count(DISTINCT guild_name) AS num_times FROM game_events
WHERE event_type IN ('join_guild', 'leave_guild') AND guild_member_cnt IS NOT NULL GROUP BY ALL
"""


def stream_approx_guild_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each guild's running join count and the approximate number of distinct players who joined."""
    return jobs.GUILD_REACH.catch_up(spark, data_dir, warehouse)


# The exact counts that stream_approx_guild_reach estimates.
GUILD_JOINERS_SQL = f"""
WITH {MESSAGES}
SELECT guild_name, count(*) AS num_joins, count(DISTINCT host) AS players FROM game_events
WHERE event_type = 'join_guild' AND host IS NOT NULL AND guild_name IS NOT NULL GROUP BY guild_name
"""


def stream_new_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit one row for each player whose first-ever purchase is in the topic."""
    return jobs.NEW_BUYERS.catch_up(spark, data_dir, warehouse).select("host")


STREAM_NEW_BUYERS_SQL = f"""
WITH {MESSAGES}
SELECT host FROM landed WHERE table_name = 'purchases' AND host IS NOT NULL EXCEPT SELECT host FROM landed_purchases
"""


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate event counts and revenue by hour and event type, including late-arriving messages."""
    return jobs.HOURLY_ACTIVITY.catch_up(spark, data_dir, warehouse)


STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {MESSAGES}
SELECT date_trunc('hour', msg_timestamp) AS hour_start, event_type, count(*) AS num_events,
       sum(cost) FILTER (contains(event_type, 'purchase'))::BIGINT AS revenue
FROM game_events GROUP BY ALL
"""


def stream_drop_resends(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the topic's events, dropping messages resent by producers."""
    return jobs.DEDUPLICATE_EVENTS.catch_up(spark, data_dir, warehouse).drop(
        "digest", "slot", "event_date"
    )


STREAM_DROP_RESENDS_SQL = f"WITH {MESSAGES} SELECT DISTINCT msg_timestamp, raw_event, event_type FROM game_events"


def stream_player_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize the topic's events by player and track spend per session."""
    return jobs.SESSIONS.catch_up(spark, data_dir, warehouse).drop("exactly_spent")


STREAM_PLAYER_SESSIONS_SQL = f"""
WITH {MESSAGES},
paused AS (
    SELECT *, msg_timestamp >= lag(msg_timestamp) OVER (PARTITION BY host ORDER BY msg_timestamp) + INTERVAL 30 MINUTE
              AS is_new
    FROM game_events WHERE host IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY host ORDER BY msg_timestamp) AS session FROM paused)
SELECT host, min(msg_timestamp) AS session_start, max(msg_timestamp) AS session_end, count(*) AS num_events,
       sum(cost) FILTER (contains(event_type, 'purchase'))::BIGINT AS money_spent
FROM numbered GROUP BY host, session
"""


def stream_purchases_after_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each incoming purchase to the player's latest guild join in the preceding ten minutes."""
    return jobs.PURCHASES_AFTER_JOIN.catch_up(spark, data_dir, warehouse).drop(
        "msg_timestamp"
    )


STREAM_PURCHASES_AFTER_JOIN_SQL = f"""
WITH {MESSAGES}
SELECT p.msg_partition, p.msg_offset, p.host, p.cost, j.msg_timestamp AS joined_at, j.guild_name
FROM game_events p JOIN game_events j
  ON p.host = j.host AND j.msg_timestamp BETWEEN p.msg_timestamp - INTERVAL 10 MINUTE AND p.msg_timestamp
WHERE contains(p.event_type, 'purchase') AND j.event_type = 'join_guild' AND j.guild_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.msg_partition, p.msg_offset ORDER BY j.msg_timestamp DESC, j.guild_name) = 1
"""

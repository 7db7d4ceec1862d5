"""Queries for player profiles, activity and API usage."""

from pyspark.sql import DataFrame, SparkSession

from lootline.analytics import players, sketches, traffic
from lootline.plans.sql import ACTIVITY, REQUESTS
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table, read_tables


def player_profiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a table with one profile per player, built from purchases and guild activity."""
    warehouse = warehouse or Warehouse.scratch(spark, "players")
    profiles = players.player_profiles(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )
    return warehouse.replace("player_profiles", profiles)


PLAYER_PROFILES_SQL = f"""
WITH {ACTIVITY},
favourites AS (
    SELECT host, item_type AS favourite_item FROM activity WHERE item_type IS NOT NULL GROUP BY host, item_type
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, item_type) = 1
)
SELECT host, min(moment) AS first_seen, max(moment) AS last_seen, count(DISTINCT event_date) AS active_days,
       count(bought) AS num_purchases, sum(cost)::BIGINT AS money_spent, favourite_item,
       count(DISTINCT guild_name) FILTER (event_type = 'join_guild') AS guilds_joined
FROM activity LEFT JOIN favourites USING (host) GROUP BY ALL
"""


def host_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that are likely aliases of a more active host and therefore inflate the player count."""
    return players.find_host_aliases(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )


HOST_ALIASES_SQL = """
SELECT host,
       first(host) OVER (PARTITION BY regexp_replace(lower(trim(host)), ':[0-9]+$', '') ORDER BY count(*) DESC, host)
       AS usual_host,
       count(*) AS num_events
FROM (SELECT host FROM landed_purchases UNION ALL SELECT host FROM landed_guilds)
GROUP BY host QUALIFY host <> usual_host
"""


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active players, and new players, for each day."""
    return players.active_players(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )


ACTIVE_PLAYERS_SQL = f"""
WITH {ACTIVITY},
seen AS (SELECT DISTINCT host, event_date AS day, min(event_date) OVER (PARTITION BY host) AS first_day FROM activity)
SELECT event_date, count(DISTINCT host) FILTER (day = event_date) AS active_1d,
       count(DISTINCT host) FILTER (day > event_date - 7) AS active_7d, count(DISTINCT host) AS active_28d,
       count(DISTINCT host) FILTER (first_day = event_date) AS new_players
FROM (SELECT DISTINCT event_date FROM activity) JOIN seen ON day BETWEEN event_date - 27 AND event_date GROUP BY ALL
"""


def approx_active_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct players per day, per week and overall from stored daily sketches."""
    warehouse = warehouse or Warehouse.scratch(spark, "players")
    daily = sketches.build_daily_player_sketches(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )
    return sketches.estimate_active_players(
        warehouse.replace("daily_player_sketches", daily)
    )


# Exact counts for the values that approx_active_players estimates.
PLAYERS_BY_PERIOD_SQL = f"""
WITH {ACTIVITY}
SELECT 'day' AS grain, event_date AS period_start, count(DISTINCT host) AS players FROM activity GROUP BY ALL
UNION ALL SELECT 'week', date_trunc('week', event_date)::DATE, count(DISTINCT host) FROM activity GROUP BY ALL
UNION ALL SELECT 'all', min(event_date), count(DISTINCT host) FROM activity HAVING count(*) > 0
"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by week for each weekly player cohort."""
    return players.retention_cohorts(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )


RETENTION_COHORTS_SQL = f"""
WITH {ACTIVITY},
placed AS (SELECT *, date_trunc('week', min(event_date) OVER (PARTITION BY host))::DATE AS cohort_week FROM activity),
sizes AS (SELECT cohort_week, count(DISTINCT host) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT host) AS active_players, active_players / cohort_size AS retention,
       coalesce(sum(cost), 0)::BIGINT AS revenue
FROM placed JOIN sizes USING (cohort_week) GROUP BY cohort_week, week_number, cohort_size
"""


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's requests using a 30-minute inactivity gap."""
    return traffic.sessionize_requests(read_table(spark, data_dir, "api_requests"))


PLAYER_SESSIONS_SQL = f"""
WITH {REQUESTS},
paused AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY host ORDER BY ts, request_id) + INTERVAL 30 MINUTE AS is_new
    FROM requests WHERE host IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY host ORDER BY ts) AS session FROM paused)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_requests,
       first(url_path ORDER BY ts, request_id) AS entry_path, last(url_path ORDER BY ts, request_id) AS exit_path
FROM numbered GROUP BY host, session
"""


def purchase_guild_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from first visit to sword purchase to guild join, with a one-week conversion window."""
    return traffic.purchase_guild_funnel(read_table(spark, data_dir, "api_requests"))


PURCHASE_GUILD_FUNNEL_SQL = f"""
WITH {REQUESTS},
steps AS (SELECT *, row_number() OVER (ORDER BY ts, request_id) AS turn FROM requests WHERE host IS NOT NULL),
visits AS (SELECT host, min(turn) AS visit, min(ts) AS visited FROM steps WHERE event_type = 'default' GROUP BY host),
in_time AS (FROM steps JOIN visits USING (host) WHERE turn > visit AND ts < visited + INTERVAL 168 HOUR),
swords AS (SELECT host, min(turn) AS bought FROM in_time WHERE event_type = 'purchase_sword' GROUP BY host),
joins AS (
    SELECT host, min(turn) AS joined FROM in_time JOIN swords USING (host)
    WHERE event_type = 'join_guild' AND turn > bought GROUP BY host
)
SELECT visited::DATE AS visit_date, count(*) AS visitors, count(bought) AS sword_buyers, count(joined) AS guild_joiners
FROM visits LEFT JOIN swords USING (host) LEFT JOIN joins USING (host) GROUP BY ALL
"""


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's peak request count in a 10-second sliding window, to help set rate limits."""
    return traffic.request_bursts(read_table(spark, data_dir, "api_requests"))


REQUEST_BURSTS_SQL = f"""
WITH {REQUESTS},
loads AS (
    SELECT host, ts,
           count(*) OVER (PARTITION BY host ORDER BY epoch_us(ts) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW) AS n
    FROM requests WHERE host IS NOT NULL
)
SELECT host, count(*) AS num_requests, max(n) AS peak_load, first(ts ORDER BY n DESC, ts) AS peak_at
FROM loads GROUP BY host
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts and paths that each account for roughly 0.5% or more of all requests."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "api_requests"), ["host", "url_path"]
    )

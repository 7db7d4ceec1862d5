"""Queries that apply the game rules to the API request log."""

from pyspark.sql import DataFrame, SparkSession

from lootline import chain
from lootline.game import guilds, message_log, publishing, requests
from lootline.plans.sql import REQUESTS
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table, read_tables


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's event type and route argument. Both are null if the path matches no route."""
    return requests.route_requests(read_table(spark, data_dir, "api_requests"))


ROUTE_REQUESTS_SQL = (
    f"WITH {REQUESTS} SELECT request_id, event_type, route_arg FROM requests"
)


def price_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase request with its list price."""
    return requests.price_purchases(
        *read_tables(spark, data_dir, "api_requests", "item_prices")
    )


PRICE_ENRICHMENT_SQL = f"WITH {REQUESTS} SELECT request_id, host, category, item_name, cost FROM purchase_requests"


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested items that are missing from the price list."""
    return requests.find_unknown_items(
        *read_tables(spark, data_dir, "api_requests", "item_prices")
    )


UNKNOWN_ITEMS_SQL = f"""
WITH {REQUESTS}
SELECT category, item_name, count(*) AS num_requests, count(DISTINCT host) AS num_players, min(ts) AS first_requested,
       item_name IN (SELECT item_name FROM item_prices) AS in_other_category
FROM purchase_requests WHERE cost IS NULL GROUP BY category, item_name
"""


def misspelt_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted item names within one edit of a listed name, with the total amount left uncharged."""
    return requests.find_misspelled_items(
        *read_tables(spark, data_dir, "api_requests", "item_prices")
    )


MISSPELT_ITEMS_SQL = f"""
WITH {REQUESTS},
unlisted AS (SELECT category, item_name, count(*) AS n FROM purchase_requests WHERE cost IS NULL GROUP BY ALL),
compared AS (
    SELECT category, u.item_name, n AS num_requests, p.item_name AS meant_item, n * cost AS uncharged,
           lower(trim(u.item_name)) AS a, lower(trim(p.item_name)) AS b
    FROM unlisted u JOIN item_prices p USING (category)
)
SELECT * EXCLUDE (a, b) FROM compared
WHERE list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:]) FOR i IN range(length(b) + 1)
])
QUALIFY row_number() OVER (PARTITION BY category, item_name ORDER BY a <> b, meant_item) = 1
"""


def merge_event_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge request headers into each purchase event's fields and flag the fields they overwrite."""
    return publishing.merge_purchase_fields(
        *read_tables(spark, data_dir, "api_requests", "item_prices")
    )


MERGE_EVENT_HEADERS_SQL = f"""
WITH {REQUESTS},
lists AS (
    SELECT request_id,
           list_concat(['event_type', 'type', 'cost', 'Host', 'User-Agent', 'Accept'],
                       [header.header_name FOR header IN extra_headers]) AS names,
           list_concat([event_type, item_name, cost::VARCHAR, host, user_agent, accept],
                       [header.header_value FOR header IN extra_headers]) AS texts
    FROM purchase_requests
),
settings AS (
    SELECT request_id, unnest(names) AS field_name, unnest(texts) AS text, generate_subscripts(names, 1) AS turn
    FROM lists
)
SELECT request_id, field_name, last(text ORDER BY turn) AS field_value, count(*) > 1 AS overwritten
FROM settings WHERE turn <= 3 OR (field_name IS NOT NULL AND text IS NOT NULL) GROUP BY ALL
"""


def guild_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each guild request as founded, joined, left or no_such_guild."""
    return guilds.compute_request_outcomes(
        *read_tables(spark, data_dir, "api_requests", "starter_guilds")
    )


GUILD_REQUEST_OUTCOMES_SQL = f"""
WITH {REQUESTS}
SELECT request_id, host, guild_name,
       CASE WHEN event_type = 'join_guild' THEN if(existed, 'joined', 'founded')
            ELSE if(existed, 'left', 'no_such_guild') END AS outcome
FROM guild_requests
"""


def guild_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each guild's running member count after every join and leave."""
    return guilds.compute_member_counts(
        *read_tables(spark, data_dir, "api_requests", "starter_guilds")
    )


GUILD_MEMBER_COUNTS_SQL = f"WITH {REQUESTS} SELECT request_id, guild_name, event_type, guild_member_cnt FROM replayed"


def guild_total_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running game-wide member total after every join and leave."""
    return guilds.compute_total_counts(
        *read_tables(spark, data_dir, "api_requests", "starter_guilds")
    )


GUILD_TOTAL_COUNTS_SQL = (
    f"WITH {REQUESTS} SELECT request_id, ts, tot_guild_member_cnt FROM replayed"
)


def guild_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by day how far leaves from empty guilds have reduced the game-wide total below the sum of guild counts."""
    return guilds.compute_total_drift(
        *read_tables(spark, data_dir, "api_requests", "starter_guilds")
    )


GUILD_TOTAL_DRIFT_SQL = f"""
WITH {REQUESTS},
days AS (
    SELECT ts::DATE AS event_date, count(*) FILTER (step = -1 AND earlier = 0) AS empty_guild_leaves,
           last(tot_guild_member_cnt ORDER BY ts, request_id) AS closing_total
    FROM (
        SELECT *, lag(guild_member_cnt, 1, 0) OVER (PARTITION BY guild_name ORDER BY ts, request_id) AS earlier
        FROM replayed
    )
    GROUP BY ALL
),
closings AS (
    SELECT days.*, guild_name, coalesce(last(guild_member_cnt ORDER BY ts, request_id), 0) AS members
    FROM days JOIN replayed ON ts::DATE <= event_date GROUP BY ALL
)
SELECT event_date, empty_guild_leaves, closing_total, sum(members)::BIGINT AS sum_of_guilds,
       sum_of_guilds - closing_total AS drift
FROM closings GROUP BY event_date, empty_guild_leaves, closing_total
"""


def guild_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the final state of every guild to the snapshot table a server would load on restart."""
    warehouse = warehouse or Warehouse.scratch(spark, "game")
    snapshot = guilds.build_guild_snapshot(
        *read_tables(spark, data_dir, "api_requests", "starter_guilds")
    )
    return warehouse.replace("guild_snapshot", snapshot)


GUILD_SNAPSHOT_SQL = f"""
WITH {REQUESTS}
SELECT guild_name, guild_name IN (SELECT guild_name FROM starter_guilds) AS is_starter,
       coalesce(last(guild_member_cnt ORDER BY ts, request_id), 0) AS member_cnt,
       coalesce(max(guild_member_cnt), 0) AS peak_cnt
FROM (FROM replayed WHERE step <> 0) FULL JOIN starter_guilds USING (guild_name) GROUP BY guild_name
"""


def publish_request_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one JSON event per routed request to a message log."""
    warehouse = warehouse or Warehouse.scratch(spark, "game")
    inputs = read_tables(
        spark, data_dir, "api_requests", "item_prices", "starter_guilds"
    )
    return message_log.publish_requests(*inputs, warehouse)


def requests_to_player_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute per-player report metrics end to end, from requests through messages to landed tables."""
    warehouse = warehouse or Warehouse.scratch(spark, "game")
    inputs = read_tables(
        spark, data_dir, "api_requests", "item_prices", "starter_guilds"
    )
    return chain.run_batch_pipeline(*inputs, warehouse)


REQUESTS_TO_PLAYER_REPORT_SQL = f"""
WITH {REQUESTS}
SELECT host, count(item_name) AS num_purchases, sum(cost)::BIGINT AS money_spent,
       count(DISTINCT guild_name) FILTER (event_type = 'join_guild') AS guilds_joined,
       count(DISTINCT guild_name) FILTER (event_type = 'leave_guild' AND existed) AS guilds_left
FROM (FROM purchase_requests UNION ALL BY NAME FROM guild_requests) GROUP BY host
"""

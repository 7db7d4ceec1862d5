"""Common table expressions and helpers shared by the SQL queries."""

# DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not allow outside strings.
_IS_OBJECT = r"""
try(json_type(raw_event)) = 'OBJECT'
AND NOT regexp_matches(regexp_replace(raw_event, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
"""


def _json_field(key: str) -> str:
    return f"vals[list_position(keys, '{key}')]"


def text_field(key: str) -> str:
    """Return SQL that extracts the last value of a JSON key as text.

    Requires the ``keys`` and ``vals`` columns.
    """
    return f"({_json_field(key)} ->> '$')"


def is_integer(value: str) -> str:
    """Return a SQL predicate that checks whether a JSON value is a 64-bit integer."""
    return f"(regexp_full_match({value}::VARCHAR, '-?[0-9]+') AND try_cast({value}::VARCHAR AS BIGINT) IS NOT NULL)"


def integer_field(key: str) -> str:
    """Return SQL that extracts the last value of a JSON key, or null if it is not a 64-bit integer.

    Requires the ``keys`` and ``vals`` columns.
    """
    return f"CASE WHEN {is_integer(_json_field(key))} THEN try_cast({_json_field(key)}::VARCHAR AS BIGINT) END"


def with_json_fields(relation: str) -> str:
    """Return a subquery that adds ``keys`` and ``vals``, parsed from ``raw_event``, to ``relation``.

    Both lists are in reverse document order, and are null if ``raw_event`` is not a JSON object.
    """
    return f"""(
    SELECT *, list_reverse(json_keys(doc)) AS keys, list_reverse(json_extract(doc, '$.*')) AS vals
    FROM (SELECT *, CASE WHEN {_IS_OBJECT} THEN raw_event END AS doc FROM {relation})
)"""


def with_event_time(relation: str) -> str:
    """Return a subquery that parses ``event_time`` into ``moment`` and ``event_date``, dropping unparseable rows."""
    return f"""(
    SELECT *, moment::DATE AS event_date
    FROM (SELECT *, try_cast(event_time AS TIMESTAMP) AS moment FROM {relation})
    WHERE regexp_full_match(event_time, '[0-9-]{{10}} [0-9:]{{8}}([.][0-9]+)?')
      AND strftime(moment, '%Y-%m-%d %H:%M:%S') = event_time[:19]
)"""


MESSAGES = f"""
messages AS (
    SELECT msg_partition, msg_offset, msg_value, raw_event, keys, vals,
           make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
           {text_field("Accept")} AS accept, {text_field("Host")} AS host,
           {text_field("User-Agent")} AS user_agent, {text_field("event_type")} AS event_type,
           {text_field("type")} AS item_type, {integer_field("cost")} AS cost,
           {integer_field("guild_member_cnt")} AS guild_member_cnt, {text_field("guild_name")} AS guild_name,
           {integer_field("tot_guild_member_cnt")} AS tot_guild_member_cnt
    FROM {with_json_fields("(SELECT *, try(decode(msg_value)) AS raw_event FROM topic_messages)")}
),
game_events AS (SELECT * FROM messages WHERE event_type IS NOT NULL),
members AS (
    SELECT *, vals[list_position(keys, key)] AS val
    FROM (SELECT *, unnest(list_distinct(keys)) AS key FROM game_events)
),
landed AS (
    SELECT 'sword_purchases' AS table_name, * EXCLUDE (guild_member_cnt, guild_name, tot_guild_member_cnt)
    FROM game_events WHERE event_type = 'purchase_sword'
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, * EXCLUDE (guild_member_cnt, guild_name, tot_guild_member_cnt)
    FROM game_events WHERE contains(event_type, 'purchase')
    UNION ALL BY NAME
    SELECT 'guilds' AS table_name, * EXCLUDE (item_type, cost) FROM game_events WHERE contains(event_type, 'guild')
),
extents AS (SELECT msg_partition, min(msg_offset) AS low, max(msg_offset) AS high FROM topic_messages GROUP BY ALL)
"""

_REQUESTS = """
requests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(ts)) AS ts),
           CASE WHEN url_path = '/' THEN 'default'
                WHEN regexp_full_match(url_path, '/purchase_a_sword/[^/]+') THEN 'purchase_sword'
                WHEN regexp_full_match(url_path, '/purchase_a_shield/[^/]+') THEN 'purchase_shield'
                WHEN regexp_full_match(url_path, '/join_guild/[^/]+') THEN 'join_guild'
                WHEN regexp_full_match(url_path, '/leave_guild/[^/]+') THEN 'leave_guild' END AS event_type,
           CASE WHEN event_type <> 'default' THEN split_part(url_path, '/', 3) END AS route_arg
    FROM api_requests
),
purchase_requests AS (
    SELECT *
    FROM (SELECT *, event_type[10:] AS category, route_arg AS item_name FROM requests WHERE event_type LIKE 'purchase%')
    LEFT JOIN item_prices USING (category, item_name)
),
guild_requests AS (
    SELECT *, route_arg AS guild_name,
           route_arg IN (SELECT guild_name FROM starter_guilds) OR count(*) FILTER (event_type = 'join_guild') OVER (
               PARTITION BY route_arg ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) > 0 AS existed
    FROM requests WHERE event_type LIKE '%guild'
),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY guild_name ORDER BY {order}) AS own_level,
           sum(step) OVER (ORDER BY {order}) AS total_level
    FROM (
        SELECT *, CASE WHEN event_type = 'join_guild' THEN 1 WHEN existed THEN -1 ELSE 0 END AS step FROM guild_requests
    )
),
replayed AS (
    SELECT *,
           CASE WHEN step <> 0
                THEN own_level - least(0, min(own_level) OVER (PARTITION BY guild_name ORDER BY {order}))
           END::BIGINT AS guild_member_cnt,
           (total_level - least(0, min(total_level) OVER (ORDER BY {order})))::BIGINT AS tot_guild_member_cnt
    FROM levels
)
"""
REQUESTS = _REQUESTS.format(order="ts, request_id")
REQUESTS_AS_ARRIVED = _REQUESTS.format(order="request_id")

ACTIVITY = f"""
activity AS (
    SELECT * FROM {with_event_time("(SELECT *, true AS bought FROM landed_purchases UNION ALL BY NAME FROM landed_guilds)")}
    WHERE host IS NOT NULL
)
"""

ACTIONS = """
actions AS (
    SELECT host, guild_name, event_time, event_type = 'join_guild' AS is_join
    FROM landed_guilds
    WHERE event_type IN ('join_guild', 'leave_guild') AND host IS NOT NULL AND guild_name IS NOT NULL
)
"""

LANDED_TABLES = """
landed_tables AS (
    SELECT 'purchases' AS table_name, * FROM landed_purchases
    UNION ALL BY NAME SELECT 'sword_purchases' AS table_name, * FROM landed_sword_purchases
    UNION ALL BY NAME SELECT 'guilds' AS table_name, * FROM landed_guilds
)
"""

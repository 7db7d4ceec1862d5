"""Queries that inspect the topic and load it into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lootline.ingest import full_load, incremental, inspection, totals
from lootline.ingest.events import (
    EVENT_TABLES,
    FIELDS,
    GUILDS,
    PURCHASES,
    SWORD_PURCHASES,
    from_stored_names,
    build_table_rows,
)
from lootline.operators.stacking import union_with_label
from lootline.plans.sql import MESSAGES, is_integer
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table
from lootline.sources.topic import open_archived_topic


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic from earliest to latest offset, casting each message's value and timestamp to strings."""
    return inspection.decode_messages(open_archived_topic(spark, data_dir).read())


SCAN_MESSAGES_SQL = f"""
WITH {MESSAGES} SELECT msg_partition, msg_offset, msg_timestamp::VARCHAR AS event_time, raw_event FROM messages
"""


def extract_sword_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sword purchases from the topic as flat rows without writing them."""
    return from_stored_names(
        build_table_rows(open_archived_topic(spark, data_dir).read(), SWORD_PURCHASES)
    )


_SHARED_COLUMNS = "raw_event, msg_timestamp::VARCHAR AS event_time, accept, host, user_agent, event_type"

EXTRACT_SWORD_PURCHASES_SQL = f"""
WITH {MESSAGES} SELECT {_SHARED_COLUMNS}, item_type, cost FROM landed WHERE table_name = 'sword_purchases'
"""


def extract_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all purchases from the topic as flat rows without writing them."""
    return from_stored_names(
        build_table_rows(open_archived_topic(spark, data_dir).read(), PURCHASES)
    )


EXTRACT_PURCHASES_SQL = f"""
WITH {MESSAGES} SELECT {_SHARED_COLUMNS}, item_type, cost FROM landed WHERE table_name = 'purchases'
"""


def extract_guilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract guild events from the topic as flat rows without writing them."""
    return from_stored_names(
        build_table_rows(open_archived_topic(spark, data_dir).read(), GUILDS)
    )


EXTRACT_GUILDS_SQL = f"""
WITH {MESSAGES}
SELECT {_SHARED_COLUMNS}, guild_member_cnt, guild_name, tot_guild_member_cnt FROM landed WHERE table_name = 'guilds'
"""


def batch_load_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the topic into tables with inferred schemas and return each event's declared fields and field count."""
    warehouse = warehouse or Warehouse.scratch(spark, "load")
    full_load.load_topic(open_archived_topic(spark, data_dir), warehouse)
    loaded_tables = {
        table.name: full_load.read_declared_fields(warehouse, table)
        for table in full_load.LOADED_TABLES
    }
    return union_with_label(loaded_tables, "table_name").select(
        "table_name", "event_time", *FIELDS, "num_fields"
    )


BATCH_LOAD_TABLES_SQL = f"""
WITH {MESSAGES},
sizes AS (
    SELECT msg_partition, msg_offset, count(*) FILTER (json_type(val) <> 'NULL')::INT AS num_fields
    FROM members GROUP BY ALL
)
SELECT table_name, msg_timestamp::VARCHAR AS event_time, accept, host, user_agent, event_type, item_type, cost,
       guild_member_cnt, guild_name, tot_guild_member_cnt, num_fields
FROM landed JOIN sizes USING (msg_partition, msg_offset) WHERE table_name <> 'sword_purchases'
"""


def incremental_batch_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the topic in three incremental runs and return row counts by table, run and date."""
    warehouse = warehouse or Warehouse.scratch(spark, "load")
    incremental.catch_up(open_archived_topic(spark, data_dir), warehouse, runs=3)
    loaded_df = union_with_label(
        {table.name: warehouse.table(table.name) for table in EVENT_TABLES},
        "table_name",
    )
    return loaded_df.groupBy("table_name", "run_number", "event_date").agg(
        count("*").alias("num_rows")
    )


INCREMENTAL_BATCH_LOAD_SQL = f"""
WITH {MESSAGES}
SELECT table_name, (1 + 3 * (msg_offset - low) // (high - low + 1))::INT AS run_number,
       msg_timestamp::DATE AS event_date, count(*) AS num_rows
FROM landed JOIN extents USING (msg_partition) GROUP BY ALL
"""


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write invalid messages to the quarantine table with their raw bytes and rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark, "load")
    return full_load.quarantine_messages(
        read_table(spark, data_dir, "topic_messages"), warehouse
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, msg_timestamp, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value' WHEN keys IS NULL THEN 'not_json_object'
            ELSE 'no_event_type' END AS reason
FROM messages WHERE event_type IS NULL
"""


def strict_load_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Attempt a strict load and report whether validation passed, with the first invalid offset per partition."""
    warehouse = warehouse or Warehouse.scratch(spark, "load")
    try:
        return incremental.load_strictly(
            open_archived_topic(spark, data_dir), warehouse
        )
    except incremental.LoadValidationError as exc:
        return exc.gate


STRICT_LOAD_GATE_SQL = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, min(msg_offset) FILTER (event_type IS NULL) OVER (PARTITION BY msg_partition) AS first_bad_offset
    FROM messages
)
SELECT msg_partition, count(*) AS num_messages, count(*) FILTER (event_type IS NULL) AS num_bad, first_bad_offset,
       count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset) AS clean_before,
       NOT EXISTS (FROM messages WHERE event_type IS NULL) AS may_load
FROM marked GROUP BY msg_partition, first_bad_offset
"""


def merge_player_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed per-player totals from the landed history, then upsert totals from the topic's purchases."""
    warehouse = warehouse or Warehouse.scratch(spark, "totals")
    totals.seed_totals(read_table(spark, data_dir, "landed_purchases"), warehouse)
    return totals.merge_new_purchases(open_archived_topic(spark, data_dir), warehouse)


MERGE_PLAYER_TOTALS_SQL = f"""
WITH {MESSAGES},
bought AS (
    SELECT host, cost, true AS is_new FROM landed WHERE table_name = 'purchases'
    UNION ALL SELECT host, cost, false FROM landed_purchases
)
SELECT host, count(*) AS num_purchases, sum(cost)::BIGINT AS money_spent,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM bought GROUP BY host
"""


def peek_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 messages of each partition."""
    return inspection.peek(open_archived_topic(spark, data_dir))


PEEK_MESSAGES_SQL = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, msg_timestamp, raw_event FROM messages
QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) <= 20 ORDER BY msg_partition, msg_offset
"""


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by event type and destination (a table, unrouted or rejected)."""
    return inspection.route_counts(read_table(spark, data_dir, "topic_messages"))


ROUTE_COUNTS_SQL = f"""
WITH {MESSAGES}
SELECT coalesce(table_name, if(event_type IS NULL, 'rejected', 'unrouted')) AS destination, event_type,
       count(*) AS num_messages
FROM messages LEFT JOIN (SELECT table_name, msg_partition, msg_offset FROM landed) USING (msg_partition, msg_offset)
GROUP BY ALL
"""


def user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topic's traffic and spend by user agent."""
    return inspection.summarize_user_agents(
        read_table(spark, data_dir, "topic_messages")
    )


USER_AGENTS_SQL = f"""
WITH {MESSAGES}
SELECT user_agent, count(*) AS num_events, count(DISTINCT host) AS num_players,
       count(*) FILTER (contains(event_type, 'purchase')) AS num_purchases,
       sum(cost) FILTER (contains(event_type, 'purchase'))::BIGINT AS money_spent
FROM game_events GROUP BY user_agent
"""


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each event type's field names and data types, and report when each field first appeared."""
    return inspection.infer_event_schema(read_table(spark, data_dir, "topic_messages"))


INFER_EVENT_SCHEMA_SQL = f"""
WITH {MESSAGES},
typed AS (SELECT *, nullif(json_type(val), 'NULL') AS kind FROM members)
SELECT event_type, key AS field_name,
       CASE WHEN bool_and({is_integer("val")}) FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) AS num_present, count(*) - count(kind) AS num_null, min(msg_timestamp) AS first_seen
FROM typed GROUP BY ALL
"""


def validate_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or mistyped declared fields that ingestion would silently coerce to null or string."""
    return inspection.find_schema_violations(
        read_table(spark, data_dir, "topic_messages")
    )


VALIDATE_EVENT_FIELDS_SQL = f"""
WITH {MESSAGES},
declared (word, field_name, is_number) AS (
    VALUES ('', 'Accept', false), ('', 'Host', false), ('', 'User-Agent', false),
           ('purchase', 'type', false), ('purchase', 'cost', true),
           ('guild', 'guild_name', false), ('guild', 'guild_member_cnt', true), ('guild', 'tot_guild_member_cnt', true)
),
found AS (
    SELECT *, vals[list_position(keys, field_name)] AS val FROM game_events JOIN declared ON contains(event_type, word)
)
SELECT msg_partition, msg_offset, field_name, if(list_contains(keys, field_name), 'wrong_type', 'absent') AS problem
FROM found
WHERE NOT list_contains(keys, field_name)
   OR (json_type(val) <> 'NULL' AND NOT if(is_number, {is_integer("val")}, json_type(val) = 'VARCHAR'))
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, missing offsets and lateness for each topic partition."""
    return inspection.compute_partition_health(
        read_table(spark, data_dir, "topic_messages")
    )


_STEPS = """
steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER arrival - 1 AS skipped,
           epoch_us(max(msg_timestamp) OVER arrival) - epoch_us(msg_timestamp) AS late_by
    FROM topic_messages WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
"""

TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {_STEPS}
SELECT msg_partition, count(*) AS num_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS num_gaps,
       count(*) FILTER (late_by > 0) AS num_late, max(late_by) // 1000 AS max_late_ms
FROM steps GROUP BY msg_partition
"""


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages whose lateness exceeds each candidate delay, to help choose a consumer's watermark."""
    return inspection.compute_lateness_profile(
        read_table(spark, data_dir, "topic_messages")
    )


LATENESS_PROFILE_SQL = f"""
WITH {_STEPS}
SELECT delay_seconds, count(*) FILTER (late_by > delay_seconds * 1e6) AS num_later,
       num_later / nullif(count(late_by), 0) AS share_later
FROM (SELECT unnest({list(inspection.WATERMARK_DELAYS)}) AS delay_seconds) LEFT JOIN steps ON true
GROUP BY delay_seconds
"""

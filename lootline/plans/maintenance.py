"""Maintenance and audit queries for the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lootline.ingest.events import EVENT_TABLES, FIELDS, PURCHASES
from lootline.maintenance import audits, catalog, compaction, files, purging, restoring
from lootline.operators.stacking import union_with_label
from lootline.plans.sql import (
    LANDED_TABLES,
    integer_field,
    text_field,
    with_event_time,
    with_json_fields,
)
from lootline.session import map_concurrently
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table, read_tables


def describe_landed_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the landed tables in the catalog and return each column's name, type and non-null count."""
    warehouse = warehouse or Warehouse.scratch(spark, "catalog")
    catalog.expose_landed_tables(warehouse, data_dir)
    return catalog.describe_event_tables(warehouse)


DESCRIBE_LANDED_TABLES_SQL = f"""
WITH {LANDED_TABLES},
layout (table_name, column_names) AS (
    VALUES ('purchases', ['type', 'cost']), ('sword_purchases', ['type', 'cost']),
           ('guilds', ['guild_member_cnt', 'guild_name', 'tot_guild_member_cnt'])
),
described AS (
    SELECT table_name, generate_subscripts(names, 1)::INT AS ordinal, unnest(names) AS column_name
    FROM (
        SELECT *, ['raw_event', 'timestamp', 'accept', 'host', 'user-agent', 'event_type'] || column_names AS names
        FROM layout
    )
),
counts AS (
    SELECT table_name, count(COLUMNS(* EXCLUDE (table_name)))
    FROM (SELECT * RENAME (event_time AS "timestamp", user_agent AS "user-agent", item_type AS type) FROM landed_tables)
    GROUP BY table_name
)
SELECT table_name, ordinal, column_name,
       if(column_name = 'cost' OR column_name LIKE '%cnt', 'bigint', 'string') AS data_type,
       coalesce(num_filled, 0) AS num_filled
FROM described
LEFT JOIN (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE num_filled)
USING (table_name, column_name)
"""


def landed_file_inventory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a file inventory and return row, file, byte and small-file counts for each landed table."""
    warehouse = warehouse or Warehouse.scratch(spark, "inventory")
    return files.build_file_inventory(catalog.landed_tables(spark, data_dir), warehouse)


def compact_landed_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the landed tables into a few large files per day and return daily row, raw byte and file counts."""
    warehouse = warehouse or Warehouse.scratch(spark, "compaction")
    catalog.register_landed_tables(warehouse, data_dir)
    names = [table.name for table in EVENT_TABLES]
    map_concurrently(
        spark, lambda name: compaction.compact_table(warehouse, name), names
    )
    return union_with_label(
        {name: compaction.daily_layout(warehouse.table(name)) for name in names},
        "table_name",
    )


# Matches compact_landed_tables except for the file count, which depends on the physical layout.
LANDED_ROWS_BY_DATE_SQL = f"""
WITH {LANDED_TABLES}
SELECT table_name, event_date, count(*) AS num_rows, sum(strlen(raw_event))::BIGINT AS raw_bytes
FROM landed_tables LEFT JOIN {with_event_time("(SELECT DISTINCT event_time FROM landed_tables)")} USING (event_time) GROUP BY ALL
"""


def backfill_header_column(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Widen the purchases table by the Accept-Language header, taken from the kept raw text."""
    warehouse = warehouse or Warehouse.scratch(spark, "catalog")
    catalog.register_landed_tables(warehouse, data_dir, [PURCHASES])
    backfilled_df = catalog.add_header_column(
        warehouse, PURCHASES.name, "Accept-Language"
    )
    language = col("Accept-Language").alias("accept_language")
    return backfilled_df.select(
        "event_time", "host", "event_type", "item_type", "cost", language
    )


BACKFILL_HEADER_COLUMN_SQL = f"""
SELECT event_time, host, event_type, item_type, cost, {text_field("Accept-Language")} AS accept_language
FROM {with_json_fields("landed_purchases")}
"""


def reconcile_sword_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sword purchases whose row counts differ between the sword_purchases and purchases tables."""
    return audits.reconcile_swords(
        *read_tables(spark, data_dir, "landed_purchases", "landed_sword_purchases")
    )


RECONCILE_SWORD_PURCHASES_SQL = """
SELECT raw_event, event_time, coalesce(p.copies, 0) AS in_purchases, coalesce(s.copies, 0) AS in_sword_purchases
FROM (
    SELECT raw_event, event_time, count(*) AS copies FROM landed_purchases
    WHERE event_type = 'purchase_sword' GROUP BY ALL
) p
FULL JOIN (SELECT raw_event, event_time, count(*) AS copies FROM landed_sword_purchases GROUP BY ALL) s
USING (raw_event, event_time)
WHERE p.copies IS DISTINCT FROM s.copies
"""


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landed purchases whose cost differs from the current list price."""
    return audits.audit_prices(
        *read_tables(spark, data_dir, "landed_purchases", "item_prices")
    )


PRICE_AUDIT_SQL = """
SELECT event_type[10:] AS category, item_type, p.cost, i.cost AS list_cost, count(*) AS num_purchases,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM landed_purchases p LEFT JOIN item_prices i ON event_type = 'purchase_' || i.category AND item_type = item_name
WHERE event_type IN ('purchase_sword', 'purchase_shield') AND p.cost IS DISTINCT FROM i.cost GROUP BY ALL
"""


def guild_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpected jumps in each guild's member counter, a sign of lost events, duplicates or server restarts."""
    return audits.guild_counter_audit(read_table(spark, data_dir, "landed_guilds"))


GUILD_COUNTER_AUDIT_SQL = """
WITH reports AS (
    SELECT *, event_type = 'join_guild' AS is_join, lag(guild_member_cnt) OVER (
        PARTITION BY guild_name ORDER BY event_time, event_type, if(is_join, guild_member_cnt, -guild_member_cnt)
    ) AS earlier
    FROM landed_guilds
    WHERE event_type IN ('join_guild', 'leave_guild') AND guild_name IS NOT NULL AND guild_member_cnt IS NOT NULL
),
jumps AS (
    SELECT guild_name,
           if(earlier IS NULL, 0, abs(guild_member_cnt - if(is_join, earlier + 1, greatest(earlier - 1, 0)))) AS jump
    FROM reports
)
SELECT guild_name, count(*) AS num_events, count(*) FILTER (jump > 0) AS num_breaks, max(jump) AS largest_jump
FROM jumps GROUP BY guild_name
"""


def landed_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the landed tables, count rows whose stored value differs from the raw event."""
    landed = catalog.landed_tables(spark, data_dir)
    return union_with_label(
        {
            table.name: audits.audit_columns(landed[table.name], table)
            for table in EVENT_TABLES
        },
        "table_name",
    )


LANDED_COLUMN_AUDIT_SQL = "UNION ALL".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
           count(*) FILTER (differs) AS num_different, min(event_time) FILTER (differs) AS first_time
    FROM (
        SELECT *, {column} IS DISTINCT FROM {(text_field if data_type == "string" else integer_field)(key)} AS differs
        FROM {with_json_fields(f"landed_{table.name}")}
    )
    """
    for table in EVENT_TABLES
    for column, (key, data_type) in FIELDS.items()
    if column in table.fields
)


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which one landed table received no rows while others did, a sign of data loss."""
    return audits.find_landing_gaps(catalog.landed_tables(spark, data_dir))


LANDING_GAPS_SQL = f"""
WITH {LANDED_TABLES},
minutes AS (
    SELECT DISTINCT table_name, date_trunc('minute', moment) AS minute, dense_rank() OVER (ORDER BY minute) AS number
    FROM {with_event_time("landed_tables")}
),
ends AS (SELECT unnest(['purchases', 'sword_purchases', 'guilds']), NULL, max(number) + 1 FROM minutes)
SELECT table_name, lag(minute) OVER own AS last_minute, minute AS next_minute,
       number - lag(number, 1, 0) OVER own - 1 AS minutes_missed
FROM (FROM minutes UNION ALL FROM ends)
WINDOW own AS (PARTITION BY table_name ORDER BY number) QUALIFY minutes_missed >= 30
"""


def rebuild_topic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild a lost topic from the raw events in the landed tables and return its decoded messages."""
    warehouse = warehouse or Warehouse.scratch(spark, "rebuild")
    topic = restoring.rebuild_topic(catalog.landed_tables(spark, data_dir), warehouse)
    return topic.read().select(
        "msg_offset",
        "msg_timestamp",
        col("msg_value").cast("string").alias("raw_event"),
    )


REBUILD_TOPIC_SQL = f"""
WITH {LANDED_TABLES},
copies AS (
    SELECT DISTINCT moment, raw_event, row_number() OVER (PARTITION BY table_name, moment, raw_event)
    FROM {with_event_time("landed_tables")}
)
SELECT row_number() OVER (ORDER BY moment, raw_event) - 1 AS msg_offset, moment AS msg_timestamp, raw_event FROM copies
"""


def purge_scripted_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Move confirmed scripted players' rows out of the landed tables and return daily kept and removed counts."""
    warehouse = warehouse or Warehouse.scratch(spark, "purge")
    catalog.register_landed_tables(warehouse, data_dir)
    return purging.purge_scripted_players(
        read_table(spark, data_dir, "player_reviews"), warehouse
    )


PURGE_SCRIPTED_PLAYERS_SQL = f"""
WITH {LANDED_TABLES},
verdicts AS (
    SELECT host, last(is_scripted ORDER BY reviewed_at, review_id) AS removed
    FROM player_reviews WHERE is_scripted IS NOT NULL GROUP BY host
),
dates AS (SELECT DISTINCT event_time, event_date FROM {with_event_time("landed_tables")})
SELECT table_name, event_date, count(*) FILTER (removed IS NOT true) AS rows_kept,
       count(*) FILTER (removed) AS rows_removed, count(DISTINCT host) FILTER (removed) AS players_removed,
       sum(cost) FILTER (removed)::BIGINT AS revenue_removed
FROM landed_tables LEFT JOIN verdicts USING (host) LEFT JOIN dates USING (event_time) GROUP BY ALL
"""

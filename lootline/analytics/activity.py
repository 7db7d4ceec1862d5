"""Base views over the ingested event tables, shared by most analytics queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from lootline.functions.clock import parse_timestamp, utc_date
from lootline.functions.columns import evaluate_once
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD
from lootline.operators.joins import lookup_join
from lootline.operators.stacking import union_all


def with_event_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``event_time`` into the timestamp ``at`` and its UTC ``event_date``, dropping unparseable rows."""
    parsed = df.withColumn("at", evaluate_once(parse_timestamp("event_time"))).filter(
        col("at").isNotNull()
    )
    return parsed.withColumn("event_date", utc_date("at"))


def get_player_activity(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Union the purchase and guild events that have a non-null host, flagging the source with ``is_purchase``."""
    purchase_events = purchases.select(
        "host", "event_time", lit(True).alias("is_purchase"), "item_type", "cost"
    )
    guild_events = guilds.select(
        "host",
        "event_time",
        lit(False).alias("is_purchase"),
        col("event_type").alias("guild_event"),
        "guild_name",
    )
    return union_all([purchase_events, guild_events]).filter(col("host").isNotNull())


def get_guild_actions(guilds: DataFrame) -> DataFrame:
    """Return joins and leaves with a non-null host and guild: ``host``, ``guild_name``, ``event_time``, ``is_join``."""
    return (
        guilds.filter(col("event_type").isin(JOIN_GUILD, LEAVE_GUILD))
        .filter(col("host").isNotNull() & col("guild_name").isNotNull())
        .select(
            "host",
            "guild_name",
            "event_time",
            (col("event_type") == JOIN_GUILD).alias("is_join"),
        )
    )


def join_purchases_to_items(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join purchases to ``items``, returning ``host``, ``event_date`` and the item columns."""
    join_keys = {
        "event_type": concat(lit("purchase_"), "category"),
        "item_type": col("item_name"),
    }
    purchase_events = with_event_timestamp(purchases).select(
        "host", "event_date", *join_keys
    )
    return lookup_join(
        purchase_events, items.withColumns(join_keys), list(join_keys), "inner"
    ).drop(*join_keys)

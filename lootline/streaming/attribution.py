"""Streaming attribution of purchases to the buyer's most recent guild join.

A stream-stream join would pair every purchase of a high-volume host with each of its guild joins, and requires
a watermark that drops late events. Instead, guild joins and purchases are appended to an event log, and each
micro-batch recomputes the attribution of purchases that are close in time to its own events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, struct, when
from pyspark.sql.streaming import StreamingQuery

from lootline.functions.clock import (
    MINUTE,
    bucket_start_micros,
    elapsed_micros,
    utc_date,
)
from lootline.functions.routes import JOIN_GUILD
from lootline.ingest.events import PURCHASES, parse_valid_events
from lootline.operators.joins import semi_join, anti_join
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import OrderedGroups
from lootline.sinks.idempotent import DeduplicatedTable, UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import POSITION_COLUMNS
from lootline.streaming.runner import EVERY_TEN_SECONDS, Trigger, for_each_batch

MATCHES = "purchases_after_join"
EVENT_LOG = "join_and_purchase_log"
ATTRIBUTION_WINDOW = 10 * MINUTE

_EVENT_SCHEMA = "msg_partition int, msg_offset bigint, msg_timestamp timestamp, host string, cost bigint"


def match_purchases(
    events: DataFrame, window_micros: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Match each purchase in ``events`` to its host's latest guild join at most ``window_micros`` earlier.

    Rows with a ``guild_name`` are guild joins; all others are purchases. Ties between joins with the same
    timestamp are broken by the smallest guild name.
    """
    is_purchase = col("guild_name").isNull()
    # With a null partition and offset, joins that share a timestamp collapse into one row that sorts before purchases.
    timeline = events.withColumns(
        {name: when(is_purchase, col(name)) for name in (*POSITION_COLUMNS, "cost")}
    )
    order_columns = ["msg_timestamp", *POSITION_COLUMNS, "cost"]

    def deduplicate_ties(df: DataFrame) -> DataFrame:
        return df.groupBy("host", *order_columns).agg(
            F.min("guild_name").alias("guild_name")
        )

    guild_join = struct(col("msg_timestamp").alias("joined_at"), "guild_name")
    return (
        OrderedGroups.by(timeline, ["host"], order_columns, deduplicate_ties)
        .running_max(latest=when(~is_purchase, guild_join))
        .rows.filter(
            is_purchase
            & (elapsed_micros("latest.joined_at", "msg_timestamp") <= window_micros)
        )
        .select(*POSITION_COLUMNS, "msg_timestamp", "host", "cost", "latest.*")
    )


def track_purchases_after_join(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert purchases within ``ATTRIBUTION_WINDOW`` after a guild join into ``MATCHES``, in any arrival order."""
    event_log = DeduplicatedTable(
        warehouse,
        EVENT_LOG,
        f"{_EVENT_SCHEMA}, guild_name string",
        POSITION_COLUMNS,
        dated_by="msg_timestamp",
    )
    schema = f"{_EVENT_SCHEMA}, joined_at timestamp, guild_name string"
    matches_table = UpsertTable(
        warehouse, MATCHES, schema, POSITION_COLUMNS, dated_by="msg_timestamp"
    )
    bucket = bucket_start_micros("msg_timestamp", ATTRIBUTION_WINDOW)

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        new_events = checkpoint_eagerly(batch_df)
        (start_date,) = new_events.agg(
            date_sub(F.min(utc_date("msg_timestamp")), 1)
        ).first()
        if start_date is None:
            return
        # A new event can only match events in its own time bucket or the two adjacent ones. A purchase at the edge
        # of that range may have its guild join outside it; it then gets no match, and its stored match is unchanged.
        candidate_buckets = explode(
            array(bucket - ATTRIBUTION_WINDOW, bucket, bucket + ATTRIBUTION_WINDOW)
        ).alias("cell")
        affected_buckets = new_events.select("host", candidate_buckets).distinct()
        nearby_events = checkpoint_eagerly(
            semi_join(
                event_log.read(since=start_date).withColumn("cell", bucket),
                affected_buckets,
            ).drop("cell")
        )
        stored_matches = matches_table.read(
            before=batch_id,
            since=start_date,
            among=nearby_events.select(*POSITION_COLUMNS),
        )
        matches_table.upsert(
            anti_join(
                match_purchases(new_events.unionByName(nearby_events)), stored_matches
            ),
            batch_id,
        )
        event_log.add(new_events)

    joined_guild = when(col("event_type") == JOIN_GUILD, col("guild_name"))
    events = (
        parse_valid_events(messages, ["host", "cost", "guild_name"])
        .filter(
            col("host").isNotNull() & (PURCHASES.takes() | joined_guild.isNotNull())
        )
        .select(
            *POSITION_COLUMNS,
            "msg_timestamp",
            "host",
            "cost",
            joined_guild.alias("guild_name"),
        )
    )
    return for_each_batch(events, upsert_matches, warehouse, MATCHES, trigger)

"""Deduplicating streams that append each record once, regardless of how often or how late it arrives.

Spark's streaming deduplication would either drop late rows behind a watermark or keep every key in state
indefinitely, and it sends all duplicates of a key to one task. Instead, each micro-batch is combined map-side and
checked against the output table. Duplicates share a timestamp, so only the matching minutes are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    sha2,
    timestamp_seconds,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from lootline.analytics.report import distinct_players
from lootline.game.requests import get_purchase_requests, with_price
from lootline.ingest.events import PURCHASES, parse_valid_events, get_table_events
from lootline.sinks.idempotent import DeduplicatedTable
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.runner import (
    EVERY_TEN_SECONDS,
    Trigger,
    for_each_batch,
    create_seed_stream,
)

PRICED_PURCHASES = "priced_purchases"
UNIQUE_EVENTS = "unique_events"
NEW_BUYERS = "new_buyers"
EARLIER_BUYERS = "earlier_buyers"


def land_priced_purchases(
    requests: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Append every purchase request with its price to ``PRICED_PURCHASES``."""
    schema = "request_id bigint, ts timestamp, host string, category string, item_name string, cost bigint"
    table = DeduplicatedTable(
        warehouse, PRICED_PURCHASES, schema, ["request_id"], dated_by="ts"
    )

    def append_purchases(purchases: DataFrame, _batch_id: int) -> None:
        table.add(with_price(purchases.distinct(), prices))

    return for_each_batch(
        get_purchase_requests(requests, "ts", "host"),
        append_purchases,
        warehouse,
        PRICED_PURCHASES,
        trigger,
    )


def land_without_resends(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Append events to ``UNIQUE_EVENTS``, deduplicated by timestamp and payload bytes.

    Stored events are matched on a SHA-256 ``digest`` to avoid rereading their payloads.
    """
    schema = (
        "msg_timestamp timestamp, raw_event string, event_type string, digest binary"
    )
    table = DeduplicatedTable(
        warehouse,
        UNIQUE_EVENTS,
        schema,
        ["msg_timestamp", "digest"],
        dated_by="msg_timestamp",
    )
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    events = parse_valid_events(messages).select(
        "msg_timestamp", "raw_event", "event_type", digest
    )
    return for_each_batch(
        events,
        lambda batch_df, _: table.add(batch_df.distinct()),
        warehouse,
        UNIQUE_EVENTS,
        trigger,
    )


def announce_new_buyers(
    messages: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Append each host to ``NEW_BUYERS`` on its first purchase, unless it already has a purchase in ``history``.

    Spark's state store is seeded from the history and tracks the timestamps of the first and last batch in which
    each host appeared. A host is new while the two timestamps are equal.
    """
    table = DeduplicatedTable(
        warehouse,
        NEW_BUYERS,
        "host string, announced_at timestamp",
        ["host"],
        dated_by="announced_at",
    )
    unix_epoch = timestamp_seconds(lit(0))
    first_seen = col("announced_at")
    last_seen = col("last_seen")

    def append_new_buyers(batch_df: DataFrame, _batch_id: int) -> None:
        table.add(
            batch_df.filter((first_seen == last_seen) & (first_seen > unix_epoch))
        )

    historical_buyers = create_seed_stream(
        distinct_players(history), warehouse, EARLIER_BUYERS
    ).withColumn("seen", unix_epoch)
    buyers = get_table_events(messages, PURCHASES, ["host"]).select(
        "host", current_timestamp().alias("seen")
    )
    grouped_by_host = (
        buyers.unionByName(historical_buyers)
        .filter(col("host").isNotNull())
        .groupBy("host")
    )
    buyer_activity = grouped_by_host.agg(
        F.min("seen").alias("announced_at"), F.max("seen").alias("last_seen")
    )
    return for_each_batch(
        buyer_activity, append_new_buyers, warehouse, NEW_BUYERS, trigger, mode="update"
    )

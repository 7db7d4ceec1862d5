"""Streaming job that applies the game rules to incoming requests and publishes each event exactly once.

Requests are applied in arrival order, as on a game server, so published events are immutable. Each micro-batch
reads the counters for its own guilds, and the log entries for its own minutes to detect duplicate requests.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lootline.game.guilds import (
    ARRIVAL_ORDER,
    COUNTERS_SCHEMA,
    GUILD_KEYS,
    get_closing_counters,
    get_guild_requests,
    get_initial_counters,
)
from lootline.game.publishing import (
    LOG_SCHEMA,
    events_to_messages,
    build_request_events,
    get_unrouted_requests,
)
from lootline.operators.balance import estimate_task_count
from lootline.operators.joins import is_broadcastable, anti_join_history
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import drop_copies_in_ranges
from lootline.session import run_concurrently
from lootline.sinks.idempotent import DeduplicatedTable, UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import SCHEMAS
from lootline.sources.topic import FileTopic
from lootline.streaming.runner import EVERY_TEN_SECONDS, Trigger, for_each_batch

LIVE_LOG = "live_event_messages"
LIVE_UNROUTED = "live_unrouted_requests"
LIVE_COUNTERS = "published_counters"

# Approximate size of a compressed message, used only to choose the number of write tasks per batch.
_MESSAGE_BYTES = 128


class Publisher:
    """Appends each batch's events to ``LIVE_LOG``, and requests that match no route to ``LIVE_UNROUTED``.

    A batch depends only on the output of earlier batches, so a retry computes the same events and appends
    only the missing ones.

    Messages are much larger than requests, so they are written without a further shuffle. Purchases and visits are
    range-partitioned by time during deduplication, and guild events come out of the replay in arrival order, which
    approximates time order.
    """

    def __init__(self, prices: DataFrame, starters: DataFrame, warehouse: Warehouse):
        self._prices = prices
        schema = f"{LOG_SCHEMA}, batch_id bigint"
        self._log = DeduplicatedTable(
            warehouse,
            LIVE_LOG,
            schema,
            ["msg_offset"],
            dated_by="msg_timestamp",
            is_streamed=True,
        )
        self._unrouted = DeduplicatedTable(
            warehouse,
            LIVE_UNROUTED,
            SCHEMAS["api_requests"],
            ["request_id"],
            dated_by="ts",
        )
        self._counters = UpsertTable(
            warehouse, LIVE_COUNTERS, COUNTERS_SCHEMA, GUILD_KEYS
        )
        self._counters.seed(get_initial_counters(starters))

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        published_messages = self._log.around(
            requests.select(col("ts").alias("msg_timestamp"))
        )
        processed_ids = published_messages.filter(col("batch_id") < batch_id).select(
            col("msg_offset").alias("request_id")
        )
        new_requests = checkpoint_eagerly(anti_join_history(requests, processed_ids))

        counter_keys = (
            get_guild_requests(new_requests)
            .rollup(*GUILD_KEYS)
            .count()
            .select(*GUILD_KEYS)
        )
        counters = checkpoint_eagerly(
            self._counters.read(before=batch_id, among=counter_keys)
        )
        num_tasks = estimate_task_count(
            requests.sparkSession, new_requests.count() * _MESSAGE_BYTES
        )
        deduplicate = partial(
            drop_copies_in_ranges, along=["ts", "request_id"], tasks=num_tasks
        )
        events = checkpoint_eagerly(
            build_request_events(
                new_requests, self._prices, counters, ARRIVAL_ORDER, deduplicate
            )
        )
        # The log is never compacted, so a small batch writes only one file per day.
        messages = events_to_messages(
            events.coalesce(1) if num_tasks == 1 else events
        ).withColumn("batch_id", lit(batch_id))
        run_concurrently(
            requests.sparkSession,
            lambda: self._counters.upsert(
                get_closing_counters(events, ARRIVAL_ORDER), batch_id
            ),
            lambda: self._unrouted.add(get_unrouted_requests(new_requests)),
            lambda: self._log.add(messages, is_gathered=is_broadcastable(self._prices)),
        )


def publish_live(
    requests: DataFrame,
    prices: DataFrame,
    starters: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Start a :class:`Publisher` on a stream of requests. Each batch must include all requests available by then."""
    return for_each_batch(
        requests, Publisher(prices, starters, warehouse), warehouse, LIVE_LOG, trigger
    )


def open_live_topic(warehouse: Warehouse) -> FileTopic:
    """Open the output of :func:`publish_live` as an append-only topic."""
    return FileTopic(warehouse.spark, warehouse.require(LIVE_LOG).folder, nested=True)

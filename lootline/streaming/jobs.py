"""Registry of the streaming jobs that maintain a result table, with their input and output tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import FILES_PER_BATCH, read_tables, stream_table
from lootline.streaming import (
    attribution,
    guilds,
    member_total,
    once,
    publishing,
    sessions,
    totals,
)
from lootline.streaming.runner import AVAILABLE_NOW, finish

TOPIC = "topic_messages"
REQUESTS = "api_requests"


@dataclass(frozen=True)
class LiveJob:
    """A streaming job definition.

    ``start`` takes the ``streamed`` table as a stream, then the ``static`` tables, a warehouse and a trigger.
    """

    start: Callable[..., StreamingQuery]
    result: str
    streamed: str = TOPIC
    static: tuple[str, ...] = ()
    files_per_batch: int | None = FILES_PER_BATCH

    def inputs(self, spark: SparkSession, data_dir: str) -> list[DataFrame]:
        """Read the input stream and the static tables from ``data_dir``."""
        stream = stream_table(spark, data_dir, self.streamed, self.files_per_batch)
        return [stream, *read_tables(spark, data_dir, *self.static)]

    def catch_up(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
    ) -> DataFrame:
        """Process the data added to ``data_dir`` since the last checkpoint and return the result table."""
        warehouse = warehouse or Warehouse.scratch(spark, self.result)
        finish(self.start(*self.inputs(spark, data_dir), warehouse, AVAILABLE_NOW))
        return warehouse.table(self.result)


# File order is unrelated to request order, so each batch must read all available files.
PUBLISHED_EVENTS = LiveJob(
    publishing.publish_live,
    publishing.LIVE_LOG,
    REQUESTS,
    ("item_prices", "starter_guilds"),
    files_per_batch=None,
)
PRICED_PURCHASES = LiveJob(
    once.land_priced_purchases, once.PRICED_PURCHASES, REQUESTS, ("item_prices",)
)
MEMBER_COUNTS = LiveJob(
    guilds.track_member_counts, guilds.COUNTED_EVENTS, REQUESTS, ("starter_guilds",)
)
MEMBER_TOTAL = LiveJob(
    member_total.track_member_total,
    member_total.HOURLY_TOTALS,
    REQUESTS,
    ("starter_guilds",),
)
PLAYER_SPEND = LiveJob(totals.track_player_spend, totals.PLAYER_SPEND)
ITEM_RANKING = LiveJob(totals.track_item_ranking, totals.ITEM_RANKING)
HOURLY_ACTIVITY = LiveJob(totals.track_hourly_activity, totals.HOURLY_ACTIVITY)
GUILDS_PER_PLAYER = LiveJob(totals.track_guilds_per_player, totals.GUILDS_PER_PLAYER)
GUILD_REACH = LiveJob(totals.track_guild_reach, totals.GUILD_REACH)
CURRENT_GUILDS = LiveJob(
    totals.track_current_guilds, totals.CURRENT_GUILDS, TOPIC, ("landed_guilds",)
)
NEW_BUYERS = LiveJob(
    once.announce_new_buyers, once.NEW_BUYERS, TOPIC, ("landed_purchases",)
)
DEDUPLICATE_EVENTS = LiveJob(once.land_without_resends, once.UNIQUE_EVENTS)
SESSIONS = LiveJob(sessions.track_sessions, sessions.SESSIONS)
PURCHASES_AFTER_JOIN = LiveJob(
    attribution.track_purchases_after_join, attribution.MATCHES
)

LIVE_JOBS = {
    "priced-purchases": PRICED_PURCHASES,
    "member-counts": MEMBER_COUNTS,
    "member-total": MEMBER_TOTAL,
    "player-spend": PLAYER_SPEND,
    "item-ranking": ITEM_RANKING,
    "hourly-activity": HOURLY_ACTIVITY,
    "guilds-per-player": GUILDS_PER_PLAYER,
    "guild-reach": GUILD_REACH,
    "current-guilds": CURRENT_GUILDS,
    "new-buyers": NEW_BUYERS,
    "drop-resends": DEDUPLICATE_EVENTS,
    "sessions": SESSIONS,
    "purchases-after-join": PURCHASES_AFTER_JOIN,
}

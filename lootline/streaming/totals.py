"""Streaming versions of the report's aggregates.

These use Spark's built-in streaming aggregation with map-side partial aggregation, so a hot player or item key
shuffles one row per task. There is no watermark because late messages must always be counted; state is one small
row per player, item, guild or hour. Each micro-batch upserts only the rows it changed. Monetary sums are exact,
and a total that overflows a bigint is clamped to the bigint range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, hll_sketch_estimate, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lootline.analytics.activity import with_event_timestamp
from lootline.analytics.report import (
    get_latest_member_counts,
    compute_player_totals,
    count_purchases_by_item,
    filter_valid_guild_events,
)
from lootline.functions.clock import utc_hour
from lootline.functions.columns import saturating_sum
from lootline.functions.distinct import build_hll_sketch
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD
from lootline.ingest.events import (
    GUILDS,
    PURCHASES,
    parse_valid_events,
    get_table_events,
)
from lootline.operators.ranking import top_n
from lootline.sinks.idempotent import UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.runner import (
    EVERY_TEN_SECONDS,
    Trigger,
    for_each_batch,
    create_seed_stream,
)

PLAYER_SPEND = "live_player_spend"
ITEM_RANKING = "live_item_ranking"
HOURLY_ACTIVITY = "live_hourly_activity"
GUILDS_PER_PLAYER = "live_guilds_per_player"
GUILD_REACH = "live_guild_reach"
CURRENT_GUILDS = "live_current_guilds"


def _start_upsert_stream(
    totals_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    table_name: str,
    trigger: Trigger,
) -> StreamingQuery:
    table = UpsertTable(
        warehouse, table_name, totals_df.schema.toNullable().toDDL(), keys
    )
    return for_each_batch(
        totals_df, table.upsert, warehouse, table_name, trigger, mode="update"
    )


def track_player_spend(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert each host's purchase count and total spend into ``PLAYER_SPEND``."""
    totals_df = compute_player_totals(
        get_table_events(messages, PURCHASES, ["host", "cost"])
    )
    return _start_upsert_stream(totals_df, ["host"], warehouse, PLAYER_SPEND, trigger)


def track_item_ranking(
    messages: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
    places: int = 10,
) -> StreamingQuery:
    """Overwrite ``ITEM_RANKING`` after every micro-batch with the most purchased items so far.

    Counts only increase, so the new ranking is computed from the previous one and the items updated in the batch.
    """
    warehouse.ensure(
        ITEM_RANKING,
        StructType.fromDDL("place int, item_type string, num_purchases bigint"),
    )
    counts_df = count_purchases_by_item(
        get_table_events(messages, PURCHASES, ["item_type"]).filter(
            col("item_type").isNotNull()
        )
    )

    def write_ranking(updates_df: DataFrame, _batch_id: int) -> None:
        candidates_df = updates_df.unionByName(
            warehouse.table(ITEM_RANKING).drop("place")
        )
        latest_df = candidates_df.groupBy("item_type").agg(
            F.max("num_purchases").alias("num_purchases")
        )
        top_items_df = top_n(latest_df, places, [desc("num_purchases"), "item_type"])
        warehouse.replace(
            ITEM_RANKING, top_items_df.select("place", "item_type", "num_purchases")
        )

    return for_each_batch(
        counts_df, write_ranking, warehouse, ITEM_RANKING, trigger, mode="update"
    )


def track_hourly_activity(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert counts and revenue per hour and event type into ``HOURLY_ACTIVITY``; late messages update their hour."""
    totals_df = (
        parse_valid_events(messages, ["cost"])
        .groupBy(utc_hour("msg_timestamp").alias("hour_start"), "event_type")
        .agg(
            count("*").alias("num_events"),
            saturating_sum(when(PURCHASES.takes(), col("cost"))).alias("revenue"),
        )
    )
    return _start_upsert_stream(
        totals_df, ["hour_start", "event_type"], warehouse, HOURLY_ACTIVITY, trigger
    )


def track_guilds_per_player(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert the number of distinct guilds each host has joined, and has left, into ``GUILDS_PER_PLAYER``.

    Streaming does not support distinct counts, and a set per host would grow without bound. Instead, events are
    deduplicated on host, event type and guild before they are counted.
    """
    keys = ["host", "event_type"]
    events_df = filter_valid_guild_events(
        get_table_events(messages, GUILDS, ["host", "guild_name", "guild_member_cnt"])
    )
    membership_df = events_df.filter(
        col("event_type").isin(JOIN_GUILD, LEAVE_GUILD)
    ).select(*keys, "guild_name")
    counts_df = (
        membership_df.dropDuplicates()
        .groupBy(*keys)
        .agg(count("guild_name").alias("num_times"))
    )
    return _start_upsert_stream(counts_df, keys, warehouse, GUILDS_PER_PLAYER, trigger)


def track_guild_reach(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Upsert each guild's exact join count and HLL estimate of distinct joining players into ``GUILD_REACH``."""
    totals_df = (
        get_table_events(messages, GUILDS, ["host", "guild_name"])
        .filter(
            (col("event_type") == JOIN_GUILD)
            & col("host").isNotNull()
            & col("guild_name").isNotNull()
        )
        .groupBy("guild_name")
        .agg(
            count("*").alias("num_joins"),
            hll_sketch_estimate(build_hll_sketch("host")).alias("est_players"),
        )
    )
    return _start_upsert_stream(
        totals_df, ["guild_name"], warehouse, GUILD_REACH, trigger
    )


def track_current_guilds(
    messages: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Upsert each guild's latest reported member count into ``CURRENT_GUILDS``, seeded from ``history``."""
    has_guild_name = col("guild_name").isNotNull()
    seed_df = get_latest_member_counts(
        with_event_timestamp(history.filter(has_guild_name)).withColumnRenamed(
            "at", "as_of"
        ),
        "as_of",
    )
    events_df = get_table_events(
        messages, GUILDS, ["guild_name", "guild_member_cnt"]
    ).filter(has_guild_name)
    counts_df = events_df.select(
        "guild_name", "guild_member_cnt", col("msg_timestamp").alias("as_of")
    )
    counts_df = counts_df.unionByName(
        create_seed_stream(seed_df, warehouse, f"{CURRENT_GUILDS}_history")
    )
    return _start_upsert_stream(
        get_latest_member_counts(counts_df, "as_of"),
        ["guild_name"],
        warehouse,
        CURRENT_GUILDS,
        trigger,
    )

"""Revenue breakdowns by day, purchase type, player and guild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from lootline.analytics.activity import get_guild_actions, with_event_timestamp
from lootline.analytics.report import spend_by_player
from lootline.functions.clock import WEEK, elapsed_micros
from lootline.operators.balance import detect_hot_groups
from lootline.operators.joins import lookup_join, salted_lookup_join
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import OrderedGroups
from lootline.operators.stacking import union_all

# Tie-break order for a player's events with the same timestamp.
_JOIN, _LEAVE, _PURCHASE = range(3)


def compute_revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue by day and purchase type, with subtotals and a grand total."""
    # Pre-aggregate per buyer, because a cube replicates its input once per grouping set.
    buyer_totals = (
        with_event_timestamp(purchases)
        .groupBy("event_date", "event_type", "host")
        .agg(
            count("*").alias("bought"),
            count("cost").alias("priced"),
            F.sum("cost").alias("spent"),
        )
    )
    grain = get(lit(["day_type", "day", "type", "total"]), grouping_id().cast("int"))
    return (
        buyer_totals.cube("event_date", "event_type")
        .agg(
            grain.alias("grain"),
            F.sum("bought").alias("num_purchases"),
            F.sum(col("bought") - col("priced")).alias("num_unpriced"),
            count_distinct("host").alias("num_buyers"),
            F.sum("spent").alias("revenue"),
        )
        .select(
            "grain",
            "event_date",
            "event_type",
            "num_purchases",
            "num_unpriced",
            "num_buyers",
            "revenue",
        )
    )


def spend_concentration(purchases: DataFrame) -> DataFrame:
    """Rank paying players by spend, with the cumulative share of players and revenue at each rank.

    Only distinct spend amounts are ranked; the ranks are then joined back to the players.
    """
    spend = col("money_spent")
    payers = checkpoint_eagerly(
        spend_by_player(purchases).filter(col("host").isNotNull() & (spend > 0))
    )
    totals = payers.agg(
        struct(count("*").alias("players"), F.sum(spend).alias("revenue"))
    ).scalar()
    spend_counts = (
        payers.groupBy("money_spent").count().withColumn("largest_first", -spend)
    )
    spend_ranks = (
        OrderedGroups.by(spend_counts, [], ["largest_first"])
        .running_sum(players=col("count"), revenue=col("count") * spend)
        .rows.select(
            "money_spent",
            (col("players") - col("count") + 1).alias("spend_rank"),
            (col("players") / totals["players"]).alias("player_share"),
            (col("revenue") / totals["revenue"]).alias("revenue_share"),
        )
    )
    return lookup_join(payers, spend_ranks, ["money_spent"], "inner")


def spend_by_guild(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Aggregate purchases by the buyer's last joined guild, or null if they had left it or never joined one.

    This is an as-of join, implemented as one pass over each player's joins, leaves and purchases in time order.
    """
    event_kind = col("turn")
    actions = get_guild_actions(guilds).withColumn(
        "turn", when(col("is_join"), _JOIN).otherwise(_LEAVE)
    )
    purchase_events = purchases.select(
        "host", "event_time", "cost", lit(_PURCHASE).alias("turn")
    )
    order_cols = ["event_time", "turn", "left_guild"]
    events = union_all([actions, purchase_events]).withColumn(
        "left_guild", when(event_kind == _LEAVE, col("guild_name"))
    )

    def aggregate_ties(df: DataFrame) -> DataFrame:
        return df.groupBy("host", *order_cols).agg(
            F.min("guild_name").alias("guild_name"),
            count("*").alias("bought"),
            F.sum("cost").alias("spent"),
        )

    leaves_current_guild = col("left_guild") == col("joined.guild_name")
    timeline = (
        OrderedGroups.by(events, ["host"], order_cols, aggregate_ties)
        .running_max(
            joined=when(event_kind == _JOIN, struct("event_time", "guild_name"))
        )
        .running_max(left_at=when(leaves_current_guild, col("event_time")))
        .rows
    )
    is_member = col("left_at").isNull() | (col("left_at") < col("joined.event_time"))
    return (
        timeline.filter(event_kind == _PURCHASE)
        .groupBy(when(is_member, col("joined.guild_name")).alias("guild_name"))
        .agg(
            F.sum("bought").alias("num_purchases"),
            count_distinct("host").alias("num_buyers"),
            F.sum("spent").alias("revenue"),
        )
    )


def spend_around_first_join(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Compute purchase count and spend for the week before and the week after each player's first guild join."""
    first_joins = (
        with_event_timestamp(get_guild_actions(guilds).filter("is_join"))
        .groupBy("host")
        .agg(F.min("at").alias("first_join"))
    )
    micros_since_join = elapsed_micros("first_join", "at")

    def build_week_aggregates(suffix: str, offset_micros: int) -> list[Column]:
        in_window = (micros_since_join >= offset_micros) & (
            micros_since_join < offset_micros + WEEK
        )
        spend = coalesce(F.sum(when(in_window, col("cost"))), lit(0))
        return [
            count_if(in_window).alias(f"purchases_{suffix}"),
            spend.alias(f"spend_{suffix}"),
        ]

    purchase_events = with_event_timestamp(
        purchases.filter(col("host").isNotNull())
    ).select("host", "at", "cost")
    joiner_purchases = salted_lookup_join(
        purchase_events,
        first_joins,
        ["host"],
        detect_hot_groups(purchases, ["host"]),
        "inner",
    )
    return (
        union_all([joiner_purchases, first_joins])
        .groupBy("host", "first_join")
        .agg(
            *build_week_aggregates("before", -WEEK), *build_week_aggregates("after", 0)
        )
    )

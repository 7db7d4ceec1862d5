"""Player analytics: profiles, active player counts and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_replace,
    row_number,
    sequence,
    struct,
    trim,
    when,
)

from lootline.analytics.activity import get_player_activity, with_event_timestamp
from lootline.functions.clock import week_start
from lootline.functions.routes import JOIN_GUILD
from lootline.operators.joins import lookup_join

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def player_profiles(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Build one row per player summarizing activity dates, purchases and the number of guilds joined."""
    joined_guild = when(col("guild_event") == JOIN_GUILD, col("guild_name"))
    # Aggregate by day and by item or guild. An event never has both, so they can share a grouping set.
    day_keys = ["host", "event_date"]
    item_guild_keys = ["host", "item_type", "joined"]
    subtotals = (
        with_event_timestamp(get_player_activity(purchases, guilds))
        .withColumn("joined", joined_guild)
        .groupingSets([day_keys, item_guild_keys], "event_date", *item_guild_keys)
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count_if("is_purchase").alias("bought"),
            F.sum("cost").alias("spent"),
        )
    )
    is_daily_row = col("event_date").isNotNull()
    item_sort_key = when(
        col("item_type").isNotNull(), struct(-col("bought"), "item_type")
    )
    return subtotals.groupBy("host").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        count("event_date").alias("active_days"),
        F.sum(when(is_daily_row, col("bought"))).alias("num_purchases"),
        F.sum(when(is_daily_row, col("spent"))).alias("money_spent"),
        F.min(item_sort_key)["item_type"].alias("favourite_item"),
        count("joined").alias("guilds_joined"),
    )


def active_players(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active players, and new players, for each day with activity.

    Each active day opens an interval that ends by the player's next one, so a player is counted once per date
    without a distinct count. The intervals are aggregated before being exploded into days.
    """
    player_window = Window.partitionBy("host").orderBy("event_date")
    days_until_next = date_diff(lead("event_date").over(player_window), "event_date")
    interval_counts = (
        with_event_timestamp(get_player_activity(purchases, guilds))
        .select("host", "event_date")
        .distinct()
        .withColumn("days", least(days_until_next, lit(max(ACTIVE_WINDOW_DAYS))))
        .withColumn("is_first", row_number().over(player_window) == 1)
        .groupBy("event_date", "days", "is_first")
        .count()
    )
    days_since_active = col("age")

    def count_players_if(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("event_date", days_since_active).alias("event_date"))
        .agg(
            *(
                count_players_if(days_since_active < window_days).alias(
                    f"active_{window_days}d"
                )
                for window_days in ACTIVE_WINDOW_DAYS
            ),
            count_players_if(col("is_first") & (days_since_active == 0)).alias(
                "new_players"
            ),
        )
        .filter(col("active_1d") > 0)
    )


def retention_cohorts(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for each cohort of players first seen in the same week."""
    weekly_activity = (
        with_event_timestamp(get_player_activity(purchases, guilds))
        .groupBy("host", week_start("event_date").alias("week"))
        .agg(F.sum("cost").alias("spent"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("host")))
    )
    week_number = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_activity.groupBy("cohort_week", week_number.alias("week_number"))
        .agg(
            count("*").alias("active_players"),
            coalesce(F.sum("spent"), lit(0)).alias("revenue"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_players").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_players") / col("cohort_size"))
        .select(
            "cohort_week",
            "week_number",
            "cohort_size",
            "active_players",
            "retention",
            "revenue",
        )
    )


def find_host_aliases(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Find hosts that differ from a more active host only in case, surrounding spaces or port.

    Reports count each such ``host`` as a separate player, although it is probably an alias of ``usual_host``.
    """
    normalized_host = regexp_replace(lower(trim("host")), r":\d+\z", "").alias("name")
    host_counts = (
        get_player_activity(purchases, guilds)
        .groupBy("host")
        .agg(count("*").alias("num_events"), normalized_host)
    )
    canonical_hosts = host_counts.groupBy("name").agg(
        F.min(struct(-col("num_events"), "host"))["host"].alias("usual_host")
    )
    aliases = lookup_join(host_counts, canonical_hosts, ["name"], "inner").filter(
        col("host") != col("usual_host")
    )
    return aliases.select("host", "usual_host", "num_events")

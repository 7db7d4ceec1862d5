"""Guild membership reconstructed from join and leave events. The game itself only keeps counters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from lootline.analytics.activity import get_guild_actions, with_event_timestamp
from lootline.analytics.report import filter_valid_guild_events
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import OrderedGroups

MEMBERSHIP_KEYS = ["host", "guild_name"]


def _build_action_history(actions: DataFrame, time_col: str) -> OrderedGroups:
    """Order actions per player and guild by ``time_col``, joins first on ties, counting duplicates in ``copies``."""
    order_cols = [time_col, "is_leave"]

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*MEMBERSHIP_KEYS, *order_cols).agg(count("*").alias("copies"))

    membership_events = actions.withColumn("is_leave", ~col("is_join")).select(
        *MEMBERSHIP_KEYS, *order_cols
    )
    return OrderedGroups.by(
        membership_events, MEMBERSHIP_KEYS, order_cols, count_duplicates
    ).with_previous("is_leave")


def _was_non_member() -> Column:
    return coalesce("previous.is_leave", lit(True))


def _starts_membership() -> Column:
    return ~col("is_leave") & _was_non_member()


def _ends_membership() -> Column:
    return col("is_leave") & ~_was_non_member()


def build_membership_intervals(guilds: DataFrame) -> DataFrame:
    """Build membership intervals per player and guild. ``left_at`` is null for ongoing memberships."""
    return (
        _build_action_history(with_event_timestamp(get_guild_actions(guilds)), "at")
        .running_sum(entries=_starts_membership().cast("int"))
        .rows.filter(_starts_membership() | _ends_membership())
        .groupBy(*MEMBERSHIP_KEYS, col("entries").cast("int").alias("spell_number"))
        .agg(
            F.min("at").alias("joined_at"),
            F.max(when(col("is_leave"), col("at"))).alias("left_at"),
        )
    )


def build_guild_rosters(guilds: DataFrame) -> DataFrame:
    """Count each guild's actual members, plus the duplicate joins and non-member leaves that distort its counter."""
    is_leave = col("is_leave")
    effective_joins = count_if(_starts_membership())
    effective_leaves = count_if(_ends_membership())
    total_leaves = F.sum(when(is_leave, col("copies")).otherwise(0))
    return (
        _build_action_history(get_guild_actions(guilds), "event_time")
        .rows.groupBy("guild_name")
        .agg(
            (effective_joins - effective_leaves).alias("num_members"),
            count_distinct(when(~is_leave, col("host"))).alias("ever_members"),
            (F.sum("copies") - total_leaves - effective_joins).alias("double_joins"),
            (total_leaves - effective_leaves).alias("empty_leaves"),
        )
    )


def compute_daily_member_counts(guilds: DataFrame) -> DataFrame:
    """Forward-fill each guild's end-of-day member count, from its first report, over dates when any guild reported."""
    end_of_day_counts = checkpoint_eagerly(
        with_event_timestamp(
            filter_valid_guild_events(guilds).filter(col("guild_name").isNotNull())
        )
        .groupBy("guild_name", col("event_date").alias("reported"))
        .agg(
            F.max(struct("at", "guild_member_cnt"))["guild_member_cnt"].alias(
                "member_cnt"
            )
        )
    )
    # The date array and each window partition (one row per guild and day) are bounded by the number of days.
    report_dates = end_of_day_counts.agg(sort_array(collect_set("reported"))).scalar()
    guild_window = Window.partitionBy("guild_name").orderBy("day")
    next_report_index = coalesce(lead("day").over(guild_window), size(report_dates) + 1)
    return (
        end_of_day_counts.withColumn(
            "day", array_position(report_dates, col("reported")).cast("int")
        )
        .withColumn("days_valid", next_report_index - col("day"))
        .withColumn("change", col("member_cnt") - lag("member_cnt").over(guild_window))
        .withColumn("dates", F.slice(report_dates, col("day"), col("days_valid")))
        .select("*", posexplode("dates").alias("quiet_days", "event_date"))
        .withColumn(
            "net_change", when(col("quiet_days") == 0, col("change")).otherwise(0)
        )
        .select("guild_name", "event_date", "member_cnt", "net_change")
    )

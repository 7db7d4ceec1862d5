"""Consistency checks of the landed tables against each other, the price list and the game's rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    some,
    struct,
    timestamp_micros,
    when,
)

from lootline.analytics.activity import with_event_timestamp
from lootline.functions.clock import MINUTE, bucket_start_micros
from lootline.functions.columns import clamp_to_bigint
from lootline.functions.routes import (
    ITEM_CATEGORIES,
    JOIN_GUILD,
    LEAVE_GUILD,
    PURCHASE_SWORD,
    get_item_category,
)
from lootline.ingest.events import EventTable, parse_raw_events
from lootline.operators.joins import lookup_join
from lootline.operators.ordered import OrderedGroups
from lootline.operators.stacking import union_with_label
from lootline.sources.literals import create_literal_df


def audit_columns(df: DataFrame, table: EventTable) -> DataFrame:
    """For each field of a landed table, count the rows whose stored value differs from the one in ``raw_event``."""

    def summarize_mismatches(field: str) -> Column:
        is_mismatch = ~col(field).eqNullSafe(col("stored")[field])
        return struct(
            lit(field).alias("column_name"),
            count("*").alias("num_rows"),
            count_if(is_mismatch).alias("num_different"),
            F.min(when(is_mismatch, col("event_time"))).alias("first_time"),
        )

    stored = df.select("raw_event", "event_time", struct(*table.fields).alias("stored"))
    summary = parse_raw_events(stored, table.fields).agg(
        array(*map(summarize_mismatches, table.fields)).alias("fields")
    )
    return summary.select(inline("fields"))


def find_landing_gaps(
    tables: Mapping[str, DataFrame], min_minutes: int = 30
) -> DataFrame:
    """Find gaps where a table received no rows while the others did in at least ``min_minutes`` distinct minutes.

    All tables consume the same topic, so activity in the others distinguishes a stream outage or lost files from
    low traffic. ``last_minute`` is null if the table has no rows before the gap, and ``next_minute`` is null if
    it has none after.
    """
    activity = with_event_timestamp(
        union_with_label(
            {name: df.select("event_time") for name, df in tables.items()}, "table_name"
        )
    )
    activity = activity.select(
        "table_name",
        timestamp_micros(bucket_start_micros("at", MINUTE)).alias("minute"),
    )
    # Add a sentinel row per table that sorts last, to close any gaps that are still open.
    sentinels = create_literal_df(
        activity.sparkSession,
        [(name, None) for name in tables],
        "name string, minute timestamp",
    )
    presence_flags = (some(col("table_name") == name).alias(name) for name in tables)
    minutes = (
        activity.union(sentinels)
        .groupBy("minute")
        .agg(*presence_flags)
        .withColumn("is_end", isnull("minute"))
    )
    position = struct("number", "minute")
    timeline = (
        OrderedGroups.by(minutes, [], ["is_end", "minute"])
        .running_sum(number=lit(1))
        .earlier_max(
            **{f"last_in_{name}": when(col(name), position) for name in tables}
        )
        .rows
    )
    initial_position = struct(lit(0).alias("number"), lit(None).alias("minute"))
    previous_positions = [
        when(col(name), coalesce(f"last_in_{name}", initial_position)).alias(name)
        for name in tables
    ]
    return (
        timeline.unpivot(["number", "minute"], previous_positions, "table_name", "last")
        .select(
            "table_name",
            col("last.minute").alias("last_minute"),
            col("minute").alias("next_minute"),
            (col("number") - col("last.number") - 1).alias("minutes_missed"),
        )
        .filter(col("minutes_missed") >= min_minutes)
    )


def reconcile_swords(purchases: DataFrame, sword_purchases: DataFrame) -> DataFrame:
    """Return the sword purchases whose row counts differ between the two tables."""
    event_keys = ["raw_event", "event_time"]
    from_purchases = purchases.filter(col("event_type") == PURCHASE_SWORD).select(
        *event_keys, lit(True).alias("general")
    )
    return (
        from_purchases.unionByName(
            sword_purchases.select(*event_keys, lit(False).alias("general"))
        )
        .groupBy(*event_keys)
        .agg(
            count_if("general").alias("in_purchases"),
            count_if(~col("general")).alias("in_sword_purchases"),
        )
        .filter(col("in_purchases") != col("in_sword_purchases"))
    )


def audit_prices(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Return charged prices that differ from the item's current list price, with purchase counts and time ranges."""
    charged_prices = (
        purchases.filter(col("event_type").isin(*ITEM_CATEGORIES))
        .groupBy(
            get_item_category(col("event_type")).alias("category"), "item_type", "cost"
        )
        .agg(
            count("*").alias("num_purchases"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    list_prices = prices.select(
        "category", col("item_name").alias("item_type"), col("cost").alias("list_cost")
    )
    return (
        lookup_join(charged_prices, list_prices, ["category", "item_type"])
        .filter(~col("cost").eqNullSafe(col("list_cost")))
        .select(
            "category",
            "item_type",
            "cost",
            "list_cost",
            "num_purchases",
            "first_time",
            "last_time",
        )
    )


def guild_counter_audit(guilds: DataFrame) -> DataFrame:
    """For each guild, report how often and how far the member count deviates from what the previous event implies.

    Events with the same timestamp are ordered as a correct counter would emit them: joins by ascending count,
    then leaves by descending count. A deviation that overflows a bigint is clamped to the maximum value.
    """
    member_count = col("guild_member_cnt")
    is_leave = col("is_leave")
    events = (
        guilds.filter(col("event_type").isin(JOIN_GUILD, LEAVE_GUILD))
        .filter(col("guild_name").isNotNull() & member_count.isNotNull())
        .select(
            "guild_name",
            "event_time",
            (col("event_type") == LEAVE_GUILD).alias("is_leave"),
            member_count,
        )
    )

    def count_duplicates(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*events.columns).agg(count("*").alias("copies"))
        return counts.withColumn(
            "turn", when(is_leave, bitwise_not(member_count)).otherwise(member_count)
        )

    def compute_deviation(previous_count: Column) -> Column:
        previous_count = previous_count.cast("decimal(20,0)")
        expected = (
            when(~is_leave, previous_count + 1)
            .when(previous_count > 0, previous_count - 1)
            .when(previous_count <= 0, 0)
        )
        return F.abs(member_count - expected)

    # Compare an event's first occurrence with the previous event, and each duplicate with the event itself.
    first_deviation = compute_deviation(col("previous.guild_member_cnt"))
    duplicate_deviation = when(col("copies") > 1, compute_deviation(member_count))
    num_mismatches = when(first_deviation > 0, 1).otherwise(0) + when(
        duplicate_deviation > 0, col("copies") - 1
    ).otherwise(0)
    return (
        OrderedGroups.by(
            events, ["guild_name"], ["event_time", "is_leave", "turn"], count_duplicates
        )
        .with_previous("guild_member_cnt")
        .rows.groupBy("guild_name")
        .agg(
            F.sum("copies").alias("num_events"),
            F.sum(num_mismatches).alias("num_breaks"),
            clamp_to_bigint(
                F.max(greatest(first_deviation, duplicate_deviation, lit(0)))
            ).alias("largest_jump"),
        )
    )

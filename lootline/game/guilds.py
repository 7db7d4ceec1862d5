"""Guild counters, computed by replaying the request log in (``ts``, ``request_id``) order.

Starter guilds exist from the beginning, other guilds are created by their first join, and guilds are never
deleted. A join increments the guild's count and the game-wide total. Leaving an existing guild decrements
both, each floored at zero; leaving a nonexistent guild is a no-op. The requester's identity is ignored.

A counter floored at zero looks sequential, but it has a closed form. If ``level`` is the running sum of the
deltas and ``low`` is the running minimum of ``level``, the counter equals ``level + max(opening, -low)``.
Both are running aggregates, so the replay is distributed across all tasks even for a single guild.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from lootline.functions.clock import utc_date
from lootline.functions.routes import JOIN_GUILD, LEAVE_GUILD, matches_route
from lootline.game.requests import with_route
from lootline.operators.balance import detect_hot_groups
from lootline.operators.joins import lookup_join, salted_lookup_join
from lootline.operators.ordered import OrderedGroups, drop_copies

REPLAY_ORDER = ("ts", "request_id")
ARRIVAL_ORDER = ("request_id",)
GUILD_KEYS = ["guild_name"]
# Game state: one row per existing guild, plus a row with a null name for the total once it has been computed.
COUNTERS_SCHEMA = "guild_name string, member_cnt bigint"


def replay_position() -> Column:
    """Return a request's replay sort key as a comparable struct."""
    return struct(*REPLAY_ORDER)


def _is_join() -> Column:
    return col("event_type") == JOIN_GUILD


def get_guild_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``request_id``, ``ts``, ``extra_cols``, ``guild_name`` and ``event_type`` of joins and leaves, keeping duplicates."""
    routed_requests = with_route(
        requests.filter(matches_route(col("url_path"), JOIN_GUILD, LEAVE_GUILD))
    )
    return routed_requests.select(
        "request_id",
        "ts",
        *extra_cols,
        col("route_arg").alias("guild_name"),
        "event_type",
    )


def get_first_joins(actions: DataFrame) -> DataFrame:
    """Return each guild's ``first_join`` replay position (null if never joined) from batch or streaming actions."""
    return actions.groupBy(*GUILD_KEYS).agg(
        F.min(when(_is_join(), replay_position())).alias("first_join")
    )


def build_guild_registry(
    starter_guilds: DataFrame, guild_stats: DataFrame
) -> DataFrame:
    """Full outer join the starter guilds, flagged by ``is_starter``, with per-guild stats such as the first join."""
    return starter_guilds.select("guild_name", lit(True).alias("is_starter")).join(
        guild_stats, GUILD_KEYS, "full"
    )


def get_initial_counters(starter_guilds: DataFrame) -> DataFrame:
    """Return a zero counter for each starter guild, in ``COUNTERS_SCHEMA``."""
    return starter_guilds.select(
        "guild_name", lit(0).cast("bigint").alias("member_cnt")
    )


def get_closing_counters(
    events: DataFrame, order_cols: Sequence[str], *group_cols: str
) -> DataFrame:
    """Return the last value by ``order_cols`` of each counter in ``events``, per ``group_cols`` (see ``COUNTERS_SCHEMA``)."""
    stacked_counts = stack(
        lit(2), "guild_name", "guild_member_cnt", lit(None), "tot_guild_member_cnt"
    )
    updates = events.filter(col("guild_member_cnt").isNotNull()).select(
        *group_cols, *order_cols, stacked_counts.alias(*GUILD_KEYS, "member_cnt")
    )
    latest_count = max_by("member_cnt", struct(*order_cols)).alias("member_cnt")
    return (
        updates.groupBy(*GUILD_KEYS, *group_cols)
        .agg(latest_count)
        .select(*GUILD_KEYS, "member_cnt", *group_cols)
    )


def with_existence_flag(actions: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``existed``: whether the guild existed immediately before the request."""
    existed = coalesce(
        col("is_starter") | (col("first_join") < replay_position()), lit(False)
    )
    enriched_actions = salted_lookup_join(
        actions, registry, GUILD_KEYS, detect_hot_groups(actions, GUILD_KEYS)
    )
    return enriched_actions.select(*actions.columns, existed.alias("existed"))


def _with_running_sums(
    groups: OrderedGroups, delta: Column, **extra_sums: Column
) -> DataFrame:
    """Add the running aggregates of ``delta`` that :func:`_counter_before` needs, plus running ``extra_sums``."""
    return (
        groups.running_sum(_level=delta, **extra_sums)
        .running_min(_low=col("_level") - delta)
        .rows
    )


def _counter_before(delta: Column, opening_count: Column) -> Column:
    return col("_level") - delta + greatest(opening_count, -col("_low"))


def with_member_counts(
    actions: DataFrame,
    opening_counts: DataFrame,
    order_cols: Sequence[str] = REPLAY_ORDER,
) -> DataFrame:
    """Deduplicate actions and add ``count_before`` and ``guild_member_cnt`` (after), null until the guild exists.

    ``opening_counts`` provides ``opening_cnt`` for guilds that exist before their first action.
    """
    delta = when(_is_join(), 1).otherwise(-1)
    join_flag = _is_join().cast("int")
    running_sums = _with_running_sums(
        OrderedGroups.by(actions, GUILD_KEYS, order_cols, drop_copies),
        delta,
        joins=join_flag,
    )
    count_before = _counter_before(delta, coalesce("opening_cnt", lit(0)))
    has_opening_count = col("opening_cnt").isNotNull()
    return lookup_join(running_sums, opening_counts, GUILD_KEYS).select(
        *actions.columns,
        when(has_opening_count | (col("joins") > join_flag), count_before).alias(
            "count_before"
        ),
        when(
            has_opening_count | (col("joins") > 0),
            greatest(count_before + delta, lit(0)),
        ).alias("guild_member_cnt"),
    )


def total_count_delta() -> Column:
    """Return an action's change to the game-wide total, before flooring at zero. Requires the ``existed`` column."""
    return when(_is_join(), 1).when(col("existed"), -1).otherwise(0)


def with_total_member_count(
    actions: DataFrame, opening_total: int = 0, order_cols: Sequence[str] = REPLAY_ORDER
) -> DataFrame:
    """Add ``tot_guild_member_cnt``, the game-wide total after each action. Requires deduplicated input with ``existed``."""
    delta = total_count_delta()
    total = greatest(_counter_before(delta, lit(opening_total)) + delta, lit(0))
    running_sums = _with_running_sums(OrderedGroups.by(actions, [], order_cols), delta)
    return running_sums.select(*actions.columns, total.alias("tot_guild_member_cnt"))


def with_guild_and_total_counts(
    actions: DataFrame, counters: DataFrame, order_cols: Sequence[str] = REPLAY_ORDER
) -> DataFrame:
    """Apply :func:`with_member_counts` and :func:`with_total_member_count`, resuming from ``counters`` (``COUNTERS_SCHEMA``)."""
    (opening_total,) = (
        counters.filter(col("guild_name").isNull()).agg(F.max("member_cnt")).first()
    )
    member_counts = with_member_counts(
        actions, counters.withColumnRenamed("member_cnt", "opening_cnt"), order_cols
    )
    return with_total_member_count(
        member_counts.withColumn("existed", col("count_before").isNotNull()),
        opening_total or 0,
        order_cols,
    )


def _replay_member_counts(requests: DataFrame, starter_guilds: DataFrame) -> DataFrame:
    return with_member_counts(
        get_guild_requests(requests),
        get_initial_counters(starter_guilds).toDF(*GUILD_KEYS, "opening_cnt"),
    )


def _replay_existence(
    requests: DataFrame, starter_guilds: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return ``request_id``, ``event_type``, ``existed`` and ``extra_cols`` for each distinct guild request."""
    actions = get_guild_requests(requests, "host")
    registry = build_guild_registry(
        starter_guilds, get_first_joins(actions.filter(_is_join()))
    )
    return (
        with_existence_flag(actions, registry)
        .select("request_id", "event_type", "existed", *extra_cols)
        .distinct()
    )


def compute_request_outcomes(
    requests: DataFrame, starter_guilds: DataFrame
) -> DataFrame:
    """Classify each guild request as ``joined``, ``founded``, ``left`` or ``no_such_guild``."""
    existed = col("existed")
    outcome = (
        when(_is_join() & existed, "joined")
        .when(_is_join(), "founded")
        .when(existed, "left")
        .otherwise("no_such_guild")
    )
    actions = _replay_existence(requests, starter_guilds, "host", "guild_name")
    return actions.select("request_id", "host", "guild_name", outcome.alias("outcome"))


def compute_member_counts(requests: DataFrame, starter_guilds: DataFrame) -> DataFrame:
    """Compute the guild's member count after each guild request."""
    return _replay_member_counts(requests, starter_guilds).select(
        "request_id", "guild_name", "event_type", "guild_member_cnt"
    )


def compute_total_counts(requests: DataFrame, starter_guilds: DataFrame) -> DataFrame:
    """Compute the game-wide member total after each guild request."""
    return with_total_member_count(
        _replay_existence(requests, starter_guilds, "ts")
    ).select("request_id", "ts", "tot_guild_member_cnt")


def compute_total_drift(requests: DataFrame, starter_guilds: DataFrame) -> DataFrame:
    """Compute how far the game-wide total is below the sum of the per-guild counts at the end of each day.

    The two diverge when a player leaves an empty guild, which decrements only the total.
    """
    member_delta = coalesce("guild_member_cnt", lit(0)) - coalesce(
        "count_before", lit(0)
    )
    daily_stats = (
        with_guild_and_total_counts(
            get_guild_requests(requests), get_initial_counters(starter_guilds)
        )
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(
            count_if(~_is_join() & (col("count_before") == 0)).alias(
                "empty_guild_leaves"
            ),
            max_by("tot_guild_member_cnt", replay_position()).alias("closing_total"),
            F.sum(member_delta).alias("gained"),
        )
    )
    cumulative_stats = (
        OrderedGroups.by(daily_stats, [], ["event_date"])
        .running_sum(sum_of_guilds=col("gained"))
        .rows.drop("gained")
    )
    return cumulative_stats.withColumn(
        "drift", col("sum_of_guilds") - col("closing_total")
    )


def build_guild_snapshot(requests: DataFrame, starter_guilds: DataFrame) -> DataFrame:
    """Return the final and peak member counts of every guild that exists after the last request."""
    guild_stats = (
        _replay_member_counts(requests, starter_guilds)
        .filter(col("guild_member_cnt").isNotNull())
        .groupBy("guild_name")
        .agg(
            max_by("guild_member_cnt", replay_position()).alias("final"),
            F.max("guild_member_cnt").alias("peak"),
        )
    )
    return build_guild_registry(starter_guilds, guild_stats).select(
        "guild_name",
        col("is_starter").isNotNull().alias("is_starter"),
        coalesce("final", lit(0)).alias("member_cnt"),
        coalesce("peak", lit(0)).alias("peak_cnt"),
    )

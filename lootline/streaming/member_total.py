"""Streaming game-wide member total that stays exact regardless of how late a request arrives.

A sequence of deltas applied to a counter clamped at zero can be summarized by four values that do not depend on the
initial count: the sum (``net``), the minimum and maximum running sums (``low`` and ``high``), and the peak count when
starting from zero (``rise``). These summaries are stored per minute. Each micro-batch rereads requests only for the
affected minutes, then recomputes the hourly totals from the summaries, starting at the earliest affected hour.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from lootline.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start_micros,
    utc_date,
    utc_hour,
)
from lootline.game.guilds import (
    GUILD_KEYS,
    REPLAY_ORDER,
    get_first_joins,
    get_guild_requests,
    build_guild_registry,
    total_count_delta,
    with_existence_flag,
)
from lootline.operators.joins import semi_join
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.ordered import OrderedGroups
from lootline.operators.stacking import union_all
from lootline.session import run_concurrently
from lootline.sinks.idempotent import DeduplicatedTable, UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.guilds import GUILD_REQUEST_SCHEMA
from lootline.streaming.runner import EVERY_TEN_SECONDS, Trigger, for_each_batch

HOURLY_TOTALS = "live_hourly_member_total"
MINUTE_SUMMARIES = "member_total_minutes"
STEP_LOG = "member_total_steps"
IDLE_LEAVES = "leaves_of_unknown_guilds"

_STEP = "request_id bigint, ts timestamp, step int"
_SUMMARY = "minute timestamp, num_requests bigint, net bigint, low bigint, high bigint, rise bigint"
_HOUR = "hour_start timestamp, num_requests bigint, low_total bigint, high_total bigint, closing_total bigint"


class MemberTotalCounter:
    """Maintains the hourly minimum, maximum and closing game-wide member totals in ``HOURLY_TOTALS``.

    Each micro-batch contains guild requests, plus one row per guild with its earliest known join (``first_join``).
    """

    def __init__(self, starters: DataFrame, warehouse: Warehouse):
        self._starters = starters
        # The key includes step: a no-op leave gets a second row if a late-arriving join makes it count.
        self._steps = DeduplicatedTable(
            warehouse, STEP_LOG, _STEP, ["request_id", "step"], dated_by="ts"
        )
        self._idle = DeduplicatedTable(
            warehouse, IDLE_LEAVES, GUILD_REQUEST_SCHEMA, ["request_id"], dated_by="ts"
        )
        self._minutes = UpsertTable(
            warehouse, MINUTE_SUMMARIES, _SUMMARY, ["minute"], dated_by="minute"
        )
        self._hours = UpsertTable(warehouse, HOURLY_TOTALS, _HOUR, ["hour_start"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_eagerly(batch_df)
        start_date, start_hour_micros = batch_df.agg(
            F.min(utc_date("ts")), F.min(bucket_start_micros("ts", HOUR))
        ).first()
        if start_date is None:
            return
        new_requests = batch_df.filter(col("request_id").isNotNull()).drop("first_join")
        first_joins = batch_df.filter(col("first_join").isNotNull()).select(
            *GUILD_KEYS, "first_join"
        )
        new_first_joins = semi_join(
            first_joins.select(*GUILD_KEYS, "first_join.request_id"),
            new_requests.select("request_id"),
        )
        leaves_to_reprocess = semi_join(
            self._idle.read(since=start_date), new_first_joins.select(*GUILD_KEYS)
        )
        guild_requests = with_existence_flag(
            new_requests.unionByName(leaves_to_reprocess),
            build_guild_registry(self._starters, first_joins),
        ).distinct()
        steps = checkpoint_eagerly(
            guild_requests.withColumn("step", total_count_delta())
        )
        affected_steps = checkpoint_eagerly(
            self._steps.around(steps).union(steps.select("request_id", "ts", "step"))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._steps.add(steps),
            lambda: self._idle.add(steps.filter(col("step") == 0)),
            lambda: self._sum_up(
                affected_steps, start_date, start_hour_micros, batch_id
            ),
        )

    def _sum_up(
        self,
        affected_steps: DataFrame,
        start_date: date,
        start_hour_micros: int,
        batch_id: int,
    ) -> None:
        self._minutes.upsert(_by_minute(affected_steps), batch_id)
        recompute_from = timestamp_micros(lit(start_hour_micros))
        prior_hours = self._hours.read(before=batch_id).filter(
            col("hour_start") < recompute_from
        )
        (opening_total,) = prior_hours.agg(
            max_by("closing_total", "hour_start")
        ).first()
        minute_summaries = self._minutes.read(
            before=batch_id + 1, since=start_date
        ).filter(col("minute") >= recompute_from)
        self._hours.upsert(
            _aggregate_by_hour(minute_summaries, opening_total or 0), batch_id
        )


def _by_minute(steps: DataFrame) -> DataFrame:
    def deduplicate_requests(df: DataFrame) -> DataFrame:
        return df.groupBy("minute", *REPLAY_ORDER).agg(F.min("step").alias("step"))

    level = col("level")
    steps = steps.withColumn(
        "minute", timestamp_micros(bucket_start_micros("ts", MINUTE))
    )
    return (
        OrderedGroups.by(steps, ["minute"], REPLAY_ORDER, deduplicate_requests)
        .running_sum(level=col("step"))
        .running_min(floor=least(level, lit(0)))
        .rows.groupBy("minute")
        .agg(
            count("*").alias("num_requests"),
            F.sum("step").alias("net"),
            F.min(level).alias("low"),
            F.max(level).alias("high"),
            F.max(level - col("floor")).alias("rise"),
        )
    )


def _aggregate_by_hour(minute_summaries: DataFrame, opening_total: int) -> DataFrame:
    net = col("net")
    low = col("low")
    high = col("high")
    prior_net = col("level") - net
    minute_start_total = prior_net + greatest(lit(opening_total), "deficit")
    return (
        OrderedGroups.by(minute_summaries, [], ["minute"])
        .running_sum(level=net)
        .earlier_max(deficit=-prior_net - low)
        .rows.groupBy(utc_hour("minute").alias("hour_start"))
        .agg(
            F.sum("num_requests").alias("num_requests"),
            F.min(greatest(minute_start_total + low, lit(0))).alias("low_total"),
            F.max(greatest(minute_start_total + high, "rise")).alias("high_total"),
            max_by(greatest(minute_start_total, -low) + net, "minute").alias(
                "closing_total"
            ),
        )
    )


def track_member_total(
    requests: DataFrame,
    starters: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Start a :class:`MemberTotalCounter` on a request stream. Each guild's first join is kept in the state store."""
    guild_requests = get_guild_requests(requests.select("request_id", "ts", "url_path"))
    stream_df = union_all([guild_requests, get_first_joins(guild_requests)])
    counter = MemberTotalCounter(starters, warehouse)
    return for_each_batch(
        stream_df, counter, warehouse, HOURLY_TOTALS, trigger, mode="update"
    )

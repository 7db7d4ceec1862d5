"""Streaming guild member counts that stay exact when requests arrive out of order.

A late request changes every subsequent count, so forward-only state would be incorrect. Instead, each
micro-batch rewinds to its earliest request and replays from there using the batch operators. An in-order
batch has almost nothing to replay. State between batches is stored in tables, and a hot guild is
distributed across tasks like any other.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from lootline.functions.clock import utc_date
from lootline.game.guilds import (
    COUNTERS_SCHEMA,
    GUILD_KEYS,
    get_guild_requests,
    replay_position,
    get_initial_counters,
    with_member_counts,
)
from lootline.operators.joins import anti_join
from lootline.operators.lineage import checkpoint_eagerly
from lootline.sinks.idempotent import UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.runner import EVERY_TEN_SECONDS, Trigger, for_each_batch

COUNTED_EVENTS = "counted_guild_events"
MEMBER_COUNTS = "live_member_counts"

GUILD_REQUEST_SCHEMA = (
    "request_id bigint, ts timestamp, guild_name string, event_type string"
)


class MemberCounter:
    """Writes each guild request with its member count to ``COUNTED_EVENTS`` and maintains ``MEMBER_COUNTS``."""

    def __init__(self, starters: DataFrame, warehouse: Warehouse):
        events_schema = (
            f"{GUILD_REQUEST_SCHEMA}, count_before bigint, guild_member_cnt bigint"
        )
        # With guild and timestamp in the key, Spark can filter to the events to replay before resolving revisions.
        self._events = UpsertTable(
            warehouse,
            COUNTED_EVENTS,
            events_schema,
            ["request_id", "ts", *GUILD_KEYS],
            dated_by="ts",
        )
        self._counts = UpsertTable(
            warehouse, MEMBER_COUNTS, COUNTERS_SCHEMA, GUILD_KEYS
        )
        self._counts.seed(get_initial_counters(starters))

    def __call__(self, requests: DataFrame, batch_id: int) -> None:
        new_requests = checkpoint_eagerly(get_guild_requests(requests))
        (start_date,) = new_requests.agg(F.min(utc_date("ts"))).first()
        if start_date is None:
            return
        rewind_positions = new_requests.groupBy(*GUILD_KEYS).agg(
            F.min(replay_position()).alias("rewind_to")
        )
        current_counts = self._counts.read(
            before=batch_id, among=rewind_positions.select(*GUILD_KEYS)
        )
        affected_events = self._events_from(rewind_positions, start_date, batch_id)
        requests_to_replay = new_requests.unionByName(
            affected_events.select(*new_requests.columns)
        )
        replayed_events = checkpoint_eagerly(
            with_member_counts(
                requests_to_replay, _get_opening_counts(affected_events, current_counts)
            )
        )

        self._events.upsert(anti_join(replayed_events, affected_events), batch_id)
        closing_counts = replayed_events.groupBy(*GUILD_KEYS).agg(
            max_by("guild_member_cnt", replay_position()).alias("member_cnt")
        )
        self._counts.upsert(
            closing_counts.filter(col("member_cnt").isNotNull()), batch_id
        )

    def _events_from(
        self, rewind_positions: DataFrame, start_date: date, batch_id: int
    ) -> DataFrame:
        """Return the stored events at or after their guild's ``rewind_to`` position."""
        needs_replay = col("guild_name").eqNullSafe(col("rewound")) & (
            replay_position() >= col("rewind_to")
        )
        recent_events = self._events.read(before=batch_id, since=start_date)
        return checkpoint_eagerly(
            recent_events.join(
                rewind_positions.withColumnRenamed("guild_name", "rewound"),
                needs_replay,
                "left_semi",
            )
        )


def _get_opening_counts(
    affected_events: DataFrame, current_counts: DataFrame
) -> DataFrame:
    """Return each guild's count before its first affected event, or its current count if it has none."""
    rewound_counts = affected_events.groupBy(*GUILD_KEYS).agg(
        min_by("count_before", replay_position()).alias("opening_cnt")
    )
    return rewound_counts.unionByName(
        anti_join(current_counts, rewound_counts.select(*GUILD_KEYS)).withColumnRenamed(
            "member_cnt", "opening_cnt"
        )
    )


def track_member_counts(
    requests: DataFrame,
    starters: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Start a :class:`MemberCounter` on a stream of requests."""
    request_paths = requests.select("request_id", "ts", "url_path")
    return for_each_batch(
        request_paths,
        MemberCounter(starters, warehouse),
        warehouse,
        COUNTED_EVENTS,
        trigger,
    )

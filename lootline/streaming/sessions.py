"""Streaming sessionization of player events, with spend per session.

Spark's session windows drop events behind a watermark and do not emit open sessions. Instead, the session table
serves as the state, so open sessions are visible and an arbitrarily late event can still extend one or merge two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, when
from pyspark.sql.streaming import StreamingQuery

from lootline.functions.clock import elapsed_micros, utc_date
from lootline.functions.columns import (
    WIDE_DECIMAL_TYPE,
    clamp_to_bigint,
    to_wide_decimal,
)
from lootline.ingest.events import PURCHASES, parse_valid_events
from lootline.operators.joins import anti_join
from lootline.operators.lineage import checkpoint_eagerly
from lootline.operators.sessions import SESSION_GAP, merge_sessions
from lootline.sinks.idempotent import UpsertTable
from lootline.sinks.warehouse import Warehouse
from lootline.streaming.runner import EVERY_TEN_SECONDS, Trigger, for_each_batch

SESSIONS = "live_sessions"
_SESSION_SCHEMA = (
    "host string, session_start timestamp, session_end timestamp, num_events bigint, money_spent bigint,"
    f" exactly_spent {WIDE_DECIMAL_TYPE}"
)
_SESSION_KEY_COLUMNS = ["host", "session_start"]


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    merged_sessions = merge_sessions(
        intervals,
        "host",
        [F.sum(name).alias(name) for name in ("num_events", "exactly_spent")],
    )
    return merged_sessions.withColumn(
        "money_spent", clamp_to_bigint(col("exactly_spent"))
    )


def track_sessions(
    messages: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_TEN_SECONDS
) -> StreamingQuery:
    """Maintain each host's sessions, including open ones, in ``SESSIONS``."""
    # An upsert table's partition date must never decrease for a key, which holds for session_end.
    table = UpsertTable(
        warehouse,
        SESSIONS,
        _SESSION_SCHEMA,
        _SESSION_KEY_COLUMNS,
        dated_by="session_end",
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = checkpoint_eagerly(_merge_sessions(batch_df))
        (start_date,) = new_sessions.agg(
            date_sub(F.min(utc_date("session_start")), 1)
        ).first()
        if start_date is None:
            return
        earliest_starts = new_sessions.groupBy("host").agg(
            F.min("session_start").alias("earliest")
        )
        merge_candidates = (
            table.read(
                before=batch_id, since=start_date, among=earliest_starts.select("host")
            )
            .join(earliest_starts, "host")
            .filter(elapsed_micros("session_end", "earliest") < SESSION_GAP)
            .drop("earliest")
        )
        merged_sessions = checkpoint_eagerly(
            _merge_sessions(new_sessions.unionByName(merge_candidates))
        )
        table.upsert(
            anti_join(merged_sessions, merge_candidates),
            batch_id,
            removed=anti_join(
                merge_candidates, merged_sessions.select(*_SESSION_KEY_COLUMNS)
            ),
        )

    events = (
        parse_valid_events(messages, ["host", "cost"])
        .filter(col("host").isNotNull())
        .select(
            "host",
            col("msg_timestamp").alias("session_start"),
            col("msg_timestamp").alias("session_end"),
            lit(1).alias("num_events"),
            when(PURCHASES.takes(), to_wide_decimal("cost")).alias("exactly_spent"),
        )
    )
    return for_each_batch(events, upsert_sessions, warehouse, SESSIONS, trigger)

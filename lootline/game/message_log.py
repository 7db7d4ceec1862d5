"""Publish the request log in scheduled batch runs, in event-time order regardless of arrival order.

A late-arriving request changes the guild counts of subsequent events. The message log is therefore partitioned by
date, and each run overwrites partitions from the earliest date with new requests onward, resuming from the previous
day's closing counters. Earlier partitions are neither replayed nor rewritten, and the log never contains duplicates.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from lootline.functions.clock import utc_date
from lootline.game.guilds import (
    REPLAY_ORDER,
    get_closing_counters,
    get_initial_counters,
)
from lootline.game.publishing import (
    events_to_messages,
    events_from_log,
    build_request_events,
    get_unrouted_requests,
)
from lootline.operators.stacking import union_all
from lootline.session import run_concurrently
from lootline.sinks.database import TableVersion
from lootline.sinks.idempotent import DATE
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import FileTopic

MESSAGE_LOG_TABLE = "event_messages"
UNROUTED_TABLE = "unrouted_requests"
CLOSING_COUNTERS_TABLE = "daily_closing_counters"


def _compute_progress(requests: DataFrame, saved_progress: Mapping) -> dict:
    """Return the log's row counts ``by_day`` and its ``last_id``. IDs increase on arrival, so usually only new rows are read."""

    def merge_progress(previous: Mapping, new_requests: DataFrame) -> dict:
        daily_stats = (
            new_requests.groupBy(utc_date("ts").cast("string"))
            .agg(F.count("*"), F.max("request_id"))
            .collect()
        )
        counts_by_day = Counter(previous.get("by_day")) + Counter(
            {day: count for day, count, _ in daily_stats}
        )
        return {
            "by_day": counts_by_day,
            "last_id": max(
                (max_id for *_, max_id in daily_stats), default=previous.get("last_id")
            ),
        }

    if saved_progress.get("last_id") is not None:
        progress = merge_progress(
            saved_progress,
            requests.filter(col("request_id") > saved_progress["last_id"]),
        )
        if progress["by_day"].total() == requests.count():
            return progress
    return merge_progress({}, requests)


def refresh_derived_table(
    warehouse: Warehouse, table_name: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Incrementally refresh a table by applying ``transform`` to the message log's new or rewritten date partitions."""
    source_partitions = warehouse.parts(warehouse.require(MESSAGE_LOG_TABLE))
    current_version = warehouse.current(table_name)
    if current_version and "sources" not in current_version.notes:
        raise ValueError(
            f"{table_name} was not made from the message log; use a different warehouse"
        )
    stale_days = [
        day
        for day, path in source_partitions.items()
        if not current_version or current_version.notes["sources"].get(day) != path
    ]
    if current_version and not stale_days:
        return warehouse.table(table_name)
    messages = warehouse.table(MESSAGE_LOG_TABLE).filter(
        col(DATE).isin(list(map(date.fromisoformat, stale_days)))
    )
    return warehouse.commit(
        warehouse.stage(
            table_name, transform(messages), [DATE], sources=source_partitions
        ),
        stale_days,
    )


def _get_daily_closing_counters(messages: DataFrame) -> DataFrame:
    return get_closing_counters(
        events_from_log(messages, DATE), REPLAY_ORDER, DATE
    ).hint("rebalance", DATE)


def _get_counters_before(
    day: date, starter_guilds: DataFrame, warehouse: Warehouse
) -> DataFrame:
    if warehouse.current(MESSAGE_LOG_TABLE) is None:
        return get_initial_counters(starter_guilds)
    closing_counters = refresh_derived_table(
        warehouse, CLOSING_COUNTERS_TABLE, _get_daily_closing_counters
    ).filter(col(DATE) < day)
    counter_history = union_all(
        [get_initial_counters(starter_guilds), closing_counters]
    )
    return counter_history.groupBy("guild_name").agg(
        max_by("member_cnt", struct(DATE)).alias("member_cnt")
    )


def publish_requests(
    requests: DataFrame,
    prices: DataFrame,
    starter_guilds: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Update ``MESSAGE_LOG_TABLE`` from the request log and return all of its events.

    Requests matching no route go to ``UNROUTED_TABLE``. Progress is saved with the message log, which is committed last.
    """
    log_version = warehouse.current(MESSAGE_LOG_TABLE)
    saved_progress = log_version.notes if log_version else {}
    progress = _compute_progress(requests, saved_progress)
    new_counts_by_day = progress["by_day"] - Counter(saved_progress.get("by_day"))
    if log_version and not new_counts_by_day:
        return events_from_log(warehouse.table(MESSAGE_LOG_TABLE))

    first_day = min(new_counts_by_day, default=date.max.isoformat())
    replay_days = [day for day in progress["by_day"] if day >= first_day]
    replay_requests = requests.filter(
        col("ts") >= lit(f"{first_day} 00:00:00Z").cast("timestamp")
    )

    def stage_table(
        table_name: str, df: DataFrame, timestamp_col: str = "ts", **metadata: object
    ) -> TableVersion:
        return warehouse.stage(
            table_name,
            df.withColumn(DATE, utc_date(timestamp_col)).hint("rebalance", DATE),
            [DATE],
            **metadata,
        )

    def stage_messages() -> TableVersion:
        events = build_request_events(
            replay_requests,
            prices,
            _get_counters_before(
                date.fromisoformat(first_day), starter_guilds, warehouse
            ),
        )
        return stage_table(
            MESSAGE_LOG_TABLE, events_to_messages(events), "msg_timestamp", **progress
        )

    staged_messages, staged_unrouted = run_concurrently(
        warehouse.spark,
        stage_messages,
        partial(stage_table, UNROUTED_TABLE, get_unrouted_requests(replay_requests)),
    )
    warehouse.commit(staged_unrouted, replay_days)
    return events_from_log(warehouse.commit(staged_messages, replay_days))


def snapshot_message_log(warehouse: Warehouse) -> FileTopic:
    """Return a point-in-time snapshot of the messages written by :func:`publish_requests`, as a topic."""
    log_version = warehouse.require(MESSAGE_LOG_TABLE)
    table_path = log_version.folder.rpartition("/")[0]
    partition_paths = [
        path.removeprefix(f"{table_path}/")
        for path in warehouse.parts(log_version).values()
    ]
    return FileTopic(
        warehouse.spark,
        (
            f"{table_path}/{{{','.join(partition_paths)}}}"
            if partition_paths
            else log_version.folder
        ),
        nested=True,
    )

"""Monitoring for the landing streams: per-batch metrics, consumer lag and query status."""

import json
from collections.abc import Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lootline.operators.ranking import top_n
from lootline.sinks.idempotent import DeduplicatedTable
from lootline.sources.literals import create_literal_df
from lootline.streaming.landing import LANDED_METRICS, READ_METRICS, LandingPipeline

BATCH_LOG = "landing_batches"
_BATCH_SCHEMA = (
    "stream_id string, batch_id bigint, num_messages bigint, num_landed bigint, duration_ms bigint, newest bigint,"
    " reached map<int, bigint>"
)


class LagMonitor:
    """Logs batch metrics for a landing pipeline's streams and measures their offset lag against the topic.

    Spark retains progress for only a stream's last 100 batches, so :meth:`record` must be called more often
    than that, and once more when the streams stop.
    """

    def __init__(self, pipeline: LandingPipeline, tolerated_lag: int = 0):
        self._landing = pipeline
        self._tolerated_lag = tolerated_lag
        self._spark = pipeline.warehouse.spark
        self._log = DeduplicatedTable(
            pipeline.warehouse, BATCH_LOG, _BATCH_SCHEMA, ["stream_id", "batch_id"]
        )
        self._recorded: dict[str, int] = {}

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Append the streams' recent batches to the log."""
        batches = [
            batch for query in queries.values() for batch in self._new_batches(query)
        ]
        self._log.add(create_literal_df(self._spark, batches, _BATCH_SCHEMA))

    def report(self, queries: Mapping[str, StreamingQuery]) -> DataFrame:
        """Return one row per stream and batch, or a single row for a stream with no batches.

        ``messages_behind`` counts the messages currently in the topic after the stream's last consumed offsets; for an
        earlier batch it also includes those read by later batches. ``status`` is the stream's current status:
        ``failed``, ``ended``, ``behind`` or ``keeping_up``.
        """
        self.record(queries)
        consumed_offsets = {
            query.id: dict(self._landing.handover(name))
            for name, query in queries.items()
        }
        logged_offsets = (
            self._log.read()
            .filter(col("stream_id").isin(*consumed_offsets))
            .select("stream_id", explode("reached"))
        )
        for stream_id, partition, offset in (
            logged_offsets.groupBy("stream_id", "key").max("value").collect()
        ):
            consumed_offsets[stream_id][partition] = max(
                offset, consumed_offsets[stream_id].get(partition, offset)
            )
        count_unread = cache(lambda offsets: self._landing.topic.count(dict(offsets)))
        streams = create_literal_df(
            self._spark,
            [
                (
                    name,
                    query.id,
                    count_unread(frozenset(consumed_offsets[query.id].items())),
                    _end_of(query),
                )
                for name, query in queries.items()
            ],
            "table_name string, stream_id string, unread bigint, ending string",
        )
        later_batches_window = (
            Window.partitionBy("stream_id")
            .orderBy(desc("batch_id"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        lag_status = when(col("unread") > self._tolerated_lag, "behind").otherwise(
            "keeping_up"
        )
        return (
            streams.join(self._log.read(), "stream_id", "left")
            .withColumn(
                "messages_behind",
                col("unread")
                + coalesce(F.sum("num_messages").over(later_batches_window), lit(0)),
            )
            .withColumns(
                {
                    "newest_message": timestamp_micros("newest"),
                    "status": coalesce("ending", lag_status),
                }
            )
            .drop("stream_id", "unread", "ending", "newest", "reached")
        )

    def _new_batches(self, query: StreamingQuery) -> Iterator[tuple]:
        """Yield a row per batch since the last poll. The last row holds their combined end offsets in ``reached``."""
        batches = [
            batch
            for batch in (
                json.loads(progress.json) for progress in query.recentProgress
            )
            if READ_METRICS in batch.get("observedMetrics", ())
            and "addBatch" in batch["durationMs"]
            if batch["batchId"] > self._recorded.get(query.id, -1)
        ]
        input_files = set()
        for batch in batches:
            read_metrics, landed_metrics = (
                batch["observedMetrics"][name]
                for name in (READ_METRICS, LANDED_METRICS)
            )
            input_files.update(read_metrics["files"])
            end_offset = batch["sources"][0]["endOffset"]
            consumed_offsets = (
                self._landing.topic.reached(input_files, end_offset)
                if batch is batches[-1]
                else {}
            )
            batch_metrics = (
                read_metrics["messages"],
                landed_metrics["rows"],
                batch["batchDuration"],
                read_metrics["newest"],
            )
            self._recorded[query.id] = batch["batchId"]
            yield query.id, batch["batchId"], *batch_metrics, consumed_offsets


def get_latest_batches(report: DataFrame) -> DataFrame:
    """Return the latest row for each stream in a :meth:`LagMonitor.report`."""
    return top_n(report, 1, [desc("batch_id")], within=["table_name"]).drop("place")


def _end_of(query: StreamingQuery) -> str | None:
    if query.isActive:
        return None
    return "failed" if query.exception() else "ended"

"""Rebuild a lost or expired topic from the raw events stored in the landed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
)

from lootline.analytics.activity import with_event_timestamp
from lootline.functions.clock import parse_timestamp
from lootline.functions.json_text import extract_text_field
from lootline.operators.ordered import OrderedGroups
from lootline.operators.stacking import union_with_label
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import TOPIC_NAME, FileTopic

REBUILT_MESSAGES = "rebuilt_messages"
UNTIMED_ROWS = "untimed_rows"

_COPIES_PER_CHUNK = 10_000


def rebuild_topic(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> FileTopic:
    """Overwrite ``REBUILT_MESSAGES`` with a single-partition topic of the events, ordered by time, then raw text.

    The tables overlap and each is missing different rows, so an event is restored as many times as its highest
    count in any one table. Rows with an unparseable timestamp are written to ``UNTIMED_ROWS``.
    """
    all_rows = union_with_label(tables, "table_name")
    warehouse.replace(
        UNTIMED_ROWS, all_rows.filter(parse_timestamp("event_time").isNull())
    )

    max_copies = array_max(
        array(*(count_if(col("table_name") == name) for name in tables))
    )
    events = (
        with_event_timestamp(all_rows)
        .groupBy("at", "raw_event")
        .agg(max_copies.alias("copies"))
    )
    with_offsets = (
        OrderedGroups.by(events, [], ["at", "raw_event"])
        .running_sum(end=col("copies"))
        .rows
    )
    start_offset = col("first")
    end_offset = col("end")
    chunks = with_offsets.withColumn(
        "first",
        explode(
            sequence(end_offset - col("copies"), end_offset - 1, lit(_COPIES_PER_CHUNK))
        ),
    )
    messages = chunks.select(
        explode(
            sequence(
                start_offset, least(start_offset + _COPIES_PER_CHUNK, end_offset) - 1
            )
        ).alias("msg_offset"),
        lit(0).alias("msg_partition"),
        lit(TOPIC_NAME).alias("topic"),
        extract_text_field(col("raw_event"), "Host").cast("binary").alias("msg_key"),
        col("raw_event").cast("binary").alias("msg_value"),
        col("at").alias("msg_timestamp"),
        lit(0).alias("timestamp_type"),
    )
    warehouse.replace(REBUILT_MESSAGES, messages)
    return FileTopic(warehouse.spark, warehouse.require(REBUILT_MESSAGES).folder)

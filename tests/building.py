"""Helpers for building input rows and writing them as tables. All test hosts, items and guilds are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lootline.sources.topic import open_archived_topic

START = datetime(2025, 3, 3, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3_600, 86_400

_TEXT = pa.string()
_LONG = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_LANDED_COLUMN_TYPES = dict.fromkeys(
    ["raw_event", "event_time", "accept", "host", "user_agent", "event_type"], _TEXT
)
_TABLE_COLUMN_TYPES = {
    "topic_messages": {
        "msg_offset": _LONG,
        "msg_partition": pa.int32(),
        "topic": _TEXT,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_timestamp": _INSTANT,
        "timestamp_type": pa.int32(),
    },
    "api_requests": {
        "request_id": _LONG,
        "ts": _INSTANT,
        **dict.fromkeys(["url_path", "host", "user_agent", "accept"], _TEXT),
        "extra_headers": pa.list_(
            pa.struct({"header_name": _TEXT, "header_value": _TEXT})
        ),
    },
    "landed_purchases": {**_LANDED_COLUMN_TYPES, "item_type": _TEXT, "cost": _LONG},
    "landed_sword_purchases": {
        **_LANDED_COLUMN_TYPES,
        "item_type": _TEXT,
        "cost": _LONG,
    },
    "landed_guilds": {
        **_LANDED_COLUMN_TYPES,
        "guild_member_cnt": _LONG,
        "guild_name": _TEXT,
        "tot_guild_member_cnt": _LONG,
    },
    "item_prices": {"item_name": _TEXT, "category": _TEXT, "cost": _LONG},
    "starter_guilds": {"guild_name": _TEXT},
    "player_reviews": {
        "review_id": _LONG,
        "host": _TEXT,
        "reviewed_at": _INSTANT,
        "is_scripted": pa.bool_(),
    },
}


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after ``START``, rounded to the millisecond."""
    return START + timedelta(milliseconds=round(seconds * 1_000))


def make_message(offset, value, seconds=0, partition=0):
    """Build a topic message row. A dict value is serialised as JSON; bytes and None pass through unchanged."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return (offset, partition, "events", None, payload, timestamp_at(seconds), 0)


def make_event(event_type, host="ann.example", **fields):
    """Build the event payload for a topic message."""
    return {
        "event_type": event_type,
        "Host": host,
        "User-Agent": "app/1",
        "Accept": "*/*",
        **fields,
    }


def make_request(
    request_id,
    path,
    seconds=0,
    host="ann.example",
    headers=(),
    user_agent="app/1",
    accept="*/*",
):
    return (request_id, timestamp_at(seconds), path, host, user_agent, accept, headers)


def _make_landed_row(host, event_type, when, *extra_values):
    event_time = (
        when
        if isinstance(when, str)
        else f"{timestamp_at(when):%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
    )
    raw_event = json.dumps(
        {
            "event_type": event_type,
            "Host": host,
            "own": extra_values,
            "Accept-Language": extra_values[-1],
        }
    )
    return (raw_event, event_time, "*/*", host, "app/1", event_type, *extra_values)


def make_purchase(host, item, cost, when=0, event_type="purchase_sword"):
    """Build a landed purchase row. ``when`` is seconds after ``START`` or a literal ``event_time`` string."""
    return _make_landed_row(host, event_type, when, item, cost)


def make_guild_event(host, guild, when=0, event_type="join_guild", count=1):
    """Build a landed guild event row."""
    return _make_landed_row(host, event_type, when, count, guild, count)


def write_tables(folder, **tables):
    """Append one Parquet file to each named table under ``folder`` and return the directory path."""
    for name, rows in tables.items():
        schema = pa.schema(_TABLE_COLUMN_TYPES[name])
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_file = table_dir / f"_{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            ),
            staging_file,
        )
        staging_file.rename(table_dir / f"part{staging_file.name}")
    return str(folder)


class IncrementalDataSource:
    """A data directory that tests append rows to incrementally. Its ``topic`` directory is created up front."""

    def __init__(self, spark, folder):
        self.folder = str(folder)
        self.topic = open_archived_topic(spark, self.folder)
        Path(self.topic.path).mkdir(parents=True)

    def deliver(self, **tables):
        write_tables(self.folder, **tables)

    def send(self, *messages):
        self.deliver(topic_messages=messages)

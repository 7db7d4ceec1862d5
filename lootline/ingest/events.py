"""Event parsing, routing rules and event table schemas.

An event is a message whose value is a UTF-8 JSON object with a non-null ``event_type``. Every other
message is quarantined. These functions work row by row and, except for :func:`by_destination`, support both batch
and streaming DataFrames.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from lootline.functions.clock import format_timestamp
from lootline.functions.columns import evaluate_once
from lootline.functions.json_members import (
    get_member,
    parse_members,
    text_of,
    deduplicate_members,
)
from lootline.functions.json_text import (
    declared_integer,
    declared_text,
    is_json_object,
    is_lossless_parse,
    parse_declared_fields,
    decode_utf8,
)
from lootline.functions.routes import PURCHASE_SWORD
from lootline.operators.balance import ensure_parallelism
from lootline.sources.topic import POSITION_COLUMNS

# Declared event fields: column name -> (JSON key, type).
FIELDS = {
    "accept": ("Accept", "string"),
    "host": ("Host", "string"),
    "user_agent": ("User-Agent", "string"),
    "event_type": ("event_type", "string"),
    "item_type": ("type", "string"),
    "cost": ("cost", "bigint"),
    "guild_member_cnt": ("guild_member_cnt", "bigint"),
    "guild_name": ("guild_name", "string"),
    "tot_guild_member_cnt": ("tot_guild_member_cnt", "bigint"),
}
HEADER_FIELDS = ("accept", "host", "user_agent")

# Catalog tables name their columns after the JSON keys; the library uses names that need no quoting.
STORED_NAMES = {
    "event_time": "timestamp",
    **{column: key for column, (key, _) in FIELDS.items()},
}

REJECTED_TABLE = "rejected_events"

# Flags messages whose fields were already parsed by the fast path.
_IS_PARSED_COLUMN = "_settled"


@dataclass(frozen=True)
class EventTable:
    """A table of events whose type contains ``word`` or, if ``exact``, equals it. Matching is case-sensitive."""

    name: str
    word: str
    own_fields: tuple[str, ...]
    exact: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        """The event fields that the table stores, in column order."""
        return (*HEADER_FIELDS, "event_type", *self.own_fields)

    def takes(self) -> Column:
        """Return a predicate matching rows whose ``event_type`` is routed to this table."""
        event_type = col("event_type")
        return event_type == self.word if self.exact else event_type.contains(self.word)


SWORD_PURCHASES = EventTable(
    "sword_purchases", PURCHASE_SWORD, ("item_type", "cost"), exact=True
)
PURCHASES = EventTable("purchases", "purchase", ("item_type", "cost"))
GUILDS = EventTable(
    "guilds", "guild", ("guild_member_cnt", "guild_name", "tot_guild_member_cnt")
)
EVENT_TABLES = (SWORD_PURCHASES, PURCHASES, GUILDS)


def with_raw_event(messages: DataFrame) -> DataFrame:
    """Add ``raw_event``: the decoded message value, or null if it is not valid UTF-8."""
    return messages.withColumn("raw_event", decode_utf8(col("msg_value")))


def parse_raw_events(df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add ``event_type`` and ``fields`` parsed from ``raw_event``. ``event_type`` is null for invalid events."""
    field_specs = {column: FIELDS[column] for column in ("event_type", *fields)}
    raw, parsed = col("raw_event"), col("_parsed")
    columns = {
        column: (declared_integer if data_type == "bigint" else declared_text)(
            parsed, raw, key
        )
        for column, (key, data_type) in field_specs.items()
    }
    parsed_df = df.withColumn(
        "_parsed", evaluate_once(parse_declared_fields(raw, dict(field_specs.values())))
    )
    return parsed_df.withColumns(columns).drop("_parsed")


def parse_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Decode each message into ``raw_event`` and parse it with :func:`parse_raw_events`."""
    return parse_raw_events(with_raw_event(messages), fields)


def with_json_members(messages: DataFrame) -> DataFrame:
    """Like :func:`parse_messages`, but parse all keys, declared or not, into the map column ``members``."""
    members = col("members")
    return (
        with_raw_event(ensure_parallelism(messages, POSITION_COLUMNS))
        .withColumn("members", evaluate_once(parse_members(col("raw_event"))))
        .withColumn("members", deduplicate_members(members))
        .withColumn(
            "event_type", evaluate_once(text_of(get_member(members, "event_type")))
        )
    )


def parse_valid_events(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse messages and keep only the valid events."""
    return parse_messages(messages, fields).filter(col("event_type").isNotNull())


def _parse_fast_path(messages: DataFrame) -> DataFrame:
    """Populate all ``FIELDS`` for events that parse losslessly in one pass, and flag them in ``_IS_PARSED_COLUMN``.

    Other messages are deferred, because how Spark parses malformed JSON depends on the requested fields.
    """
    parsed = col("_parsed")
    types = dict(FIELDS.values())
    fields = (
        when(col(_IS_PARSED_COLUMN), parsed[key]).alias(column)
        for column, (key, _) in FIELDS.items()
    )
    return (
        with_raw_event(messages)
        .withColumn(
            "_parsed", evaluate_once(parse_declared_fields(col("raw_event"), types))
        )
        .withColumn(
            _IS_PARSED_COLUMN,
            evaluate_once(
                parsed["event_type"].isNotNull() & is_lossless_parse(parsed, types)
            ),
        )
        .select(
            *POSITION_COLUMNS, "msg_timestamp", "msg_value", _IS_PARSED_COLUMN, *fields
        )
    )


def _parse_fallback(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply :func:`parse_messages` only to the values deferred by :func:`_parse_fast_path`, and merge the results."""
    backup_names = {
        column: f"_earlier_{column}" for column in ("msg_value", "event_type", *fields)
    }
    unparsed_value = when(~col(_IS_PARSED_COLUMN), col(backup_names["msg_value"]))
    parsed = parse_messages(
        messages.withColumnsRenamed(backup_names).withColumn(
            "msg_value", unparsed_value
        ),
        fields,
    )
    merged = parsed.withColumns(
        {column: coalesce(backup, column) for column, backup in backup_names.items()}
    )
    return with_raw_event(merged.drop(_IS_PARSED_COLUMN, *backup_names.values()))


@contextmanager
def by_destination(messages: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Read and parse a batch once, and yield the candidate messages for each event table and ``REJECTED_TABLE``.

    The results are inputs to :func:`build_table_rows` and :func:`get_rejected_messages`, and stay persisted on executor
    disks until the context exits. Pass a fixed offset range, because a lost executor's partitions are reread.
    """
    is_unparsed = ~col(_IS_PARSED_COLUMN)
    predicates = {table.name: table.takes() | is_unparsed for table in EVENT_TABLES} | {
        REJECTED_TABLE: is_unparsed
    }
    persisted = (
        _parse_fast_path(messages)
        .filter(reduce(or_, predicates.values()))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Materialize the batch now so that concurrent writers don't each read the source.
        persisted.select().write.save(format="noop", mode="append")
        yield {
            name: persisted.filter(predicate) for name, predicate in predicates.items()
        }
    finally:
        persisted.unpersist()


def get_table_events(
    messages: DataFrame, table: EventTable, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the parsed events routed to ``table``, with ``fields`` (by default, all of the table's fields)."""
    fields = table.fields if fields is None else fields
    if _IS_PARSED_COLUMN in messages.columns:
        return _parse_fallback(messages, fields).filter(table.takes())
    # Prefilter to skip parsing: the type can only match if the text contains the keyword or a Unicode escape.
    text = col("msg_value").cast("string")
    candidates = messages.filter(text.contains(table.word) | text.contains("\\u"))
    return parse_messages(candidates, fields).filter(table.takes())


def build_table_rows(
    messages: DataFrame, table: EventTable, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Build the rows of ``table`` from ``messages``, using its stored column names and appending ``extra_columns``."""
    event_time = format_timestamp("msg_timestamp").alias("event_time")
    return to_stored_names(
        get_table_events(messages, table).select(
            "raw_event", event_time, *table.fields, *extra_columns
        )
    )


def get_rejected_messages(
    messages: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Return invalid messages with their partition, offset, timestamp, raw bytes and rejection ``reason``."""
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(is_json_object(col("raw_event")), "no_event_type")
        .otherwise("not_json_object")
    )
    rejected = parse_messages(messages).filter(col("event_type").isNull())
    return rejected.select(
        *POSITION_COLUMNS,
        "msg_timestamp",
        "msg_value",
        reason.alias("reason"),
        *extra_columns,
    )


def to_stored_names(df: DataFrame) -> DataFrame:
    """Rename columns to their catalog table names, such as ``User-Agent`` and ``timestamp``."""
    return df.withColumnsRenamed(STORED_NAMES)


def from_stored_names(df: DataFrame) -> DataFrame:
    """Rename the columns of a catalog table to the names the library's functions expect."""
    return df.withColumnsRenamed(
        {stored: column for column, stored in STORED_NAMES.items()}
    )

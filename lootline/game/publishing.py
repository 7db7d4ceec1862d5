"""Transform requests into the JSON events published to the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from lootline.functions.columns import keep_last_per_key
from lootline.functions.routes import ITEM_CATEGORIES, matches_route, get_item_category
from lootline.game.guilds import (
    REPLAY_ORDER,
    get_guild_requests,
    with_guild_and_total_counts,
)
from lootline.game.requests import with_price, with_route
from lootline.ingest.events import FIELDS
from lootline.operators.ordered import Fold, drop_copies
from lootline.operators.stacking import union_all
from lootline.sources.topic import MESSAGE_SCHEMA, TOPIC_NAME

TOPIC_PARTITIONS = 8

# Headers with dedicated columns in the request log, in the order they are applied.
HEADER_COLUMNS = {"Host": "host", "User-Agent": "user_agent", "Accept": "accept"}
GUILD_COUNT_COLUMNS = ("guild_member_cnt", "tot_guild_member_cnt")
# Stored as separate log columns because a header may overwrite them in the message payload.
DERIVED_FIELDS = ("event_type", "item_type", "cost", "guild_name", *GUILD_COUNT_COLUMNS)
LOG_SCHEMA = ", ".join(
    [MESSAGE_SCHEMA, *(f"{name} {FIELDS[name][1]}" for name in DERIVED_FIELDS)]
)


def _route_and_deduplicate(
    requests: DataFrame, deduplicate: Fold = drop_copies
) -> DataFrame:
    return with_route(deduplicate(requests)).drop("url_path")


def _with_item_cost(routed_requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``item_type`` (from ``route_arg``) and its ``cost`` to purchase or visit requests."""
    keyed_requests = routed_requests.withColumns(
        {
            "category": get_item_category(col("event_type")),
            "item_name": col("route_arg"),
        }
    )
    return with_price(keyed_requests, prices).withColumnRenamed(
        "item_name", "item_type"
    )


def _fields(**columns: str) -> Column:
    """Build an array of ``(key, value)`` structs from the given columns, cast to strings."""
    values = {key: col(column).cast("string") for key, column in columns.items()}
    return array(
        *(
            struct(lit(key).alias("key"), value.alias("value"))
            for key, value in values.items()
        )
    )


def _extra_header_entries() -> Column:
    return col("extra_headers").cast("array<struct<key: string, value: string>>")


def _drop_null_entries(entries: Column) -> Column:
    return F.filter(
        entries, lambda entry: entry["key"].isNotNull() & entry["value"].isNotNull()
    )


def merge_purchase_fields(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per purchase and event field, with the final value and whether a header overwrote it."""
    purchases = _with_item_cost(
        _route_and_deduplicate(
            requests.filter(matches_route(col("url_path"), *ITEM_CATEGORIES))
        ),
        prices,
    )
    headers = concat(
        _fields(**HEADER_COLUMNS), coalesce(_extra_header_entries(), array())
    )
    fields = concat(
        _fields(event_type="event_type", type="item_type", cost="cost"),
        _drop_null_entries(headers),
    )
    exploded_fields = purchases.select("request_id", fields.alias("fields")).select(
        "request_id",
        col("fields.key").alias("names"),
        inline_outer(keep_last_per_key(col("fields"))),
    )
    return exploded_fields.select(
        "request_id",
        col("key").alias("field_name"),
        col("value").alias("field_value"),
        (size("names") - size(array_remove("names", col("key"))) > 1).alias(
            "overwritten"
        ),
    )


def _with_message(events: DataFrame) -> DataFrame:
    """Add ``message``: the event's fields and headers serialized as JSON. Headers take precedence on key collisions."""
    extra_headers = col("_further")

    def null_if_overwritten(key: str, value: Column) -> Column:
        return when(try_element_at(extra_headers, lit(key)).isNull(), value)

    def serialize_members(values: Column) -> Column:
        return btrim(to_json(values, {"ignoreNullFields": "true"}), lit("{}"))

    def serialize_number(key: str, required_col: str) -> Column:
        """Serialize a numeric field if ``required_col`` is not null. Unlike strings, null numbers are written."""
        member = concat(
            lit(f'"{key}":'), coalesce(col(key).cast("string"), lit("null"))
        )
        return when(col(required_col).isNotNull(), null_if_overwritten(key, member))

    string_columns = {
        "event_type": "event_type",
        "type": "item_type",
        "guild_name": "guild_name",
        **HEADER_COLUMNS,
    }
    string_fields = struct(
        *(
            null_if_overwritten(key, col(column)).alias(key)
            for key, column in string_columns.items()
        )
    )
    numeric_fields = [
        serialize_number("cost", "item_type"),
        *(
            serialize_number(count_col, "guild_name")
            for count_col in GUILD_COUNT_COLUMNS
        ),
    ]
    body = btrim(
        concat_ws(
            ",",
            serialize_members(string_fields),
            *numeric_fields,
            serialize_members(extra_headers),
        ),
        lit(","),
    )
    return (
        events.withColumn("_further", _drop_null_entries(_extra_header_entries()))
        .withColumn(
            "_further",
            when(
                size(extra_headers) > 0,
                map_from_entries(keep_last_per_key(extra_headers)),
            ),
        )
        .withColumn("message", concat(lit("{"), body, lit("}")))
        .drop("_further")
    )


def build_request_events(
    requests: DataFrame,
    prices: DataFrame,
    counters: DataFrame,
    order_cols: Sequence[str] = REPLAY_ORDER,
    deduplicate: Fold = drop_copies,
) -> DataFrame:
    """Build one event per routed request, with its ``host``, ``DERIVED_FIELDS`` and JSON ``message``.

    Guild requests are applied in ``order_cols`` order, starting from ``counters``. All other requests pass
    through ``deduplicate``, which therefore also determines their partitioning.
    """
    path = col("url_path")
    stateless_events = _with_item_cost(
        _route_and_deduplicate(
            requests.filter((path == "/") | matches_route(path, *ITEM_CATEGORIES)),
            deduplicate,
        ),
        prices,
    )
    guild_events = with_guild_and_total_counts(
        get_guild_requests(requests, *HEADER_COLUMNS.values(), "extra_headers"),
        counters,
        order_cols,
    )
    return _with_message(union_all([stateless_events, guild_events])).select(
        "request_id", "ts", "host", *DERIVED_FIELDS, "message"
    )


def get_unrouted_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that match no route and so produce no event."""
    return (
        with_route(requests)
        .filter(col("event_type").isNull())
        .select(*requests.columns)
        .distinct()
    )


def events_to_messages(
    events: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Convert events to ``LOG_SCHEMA``: the topic's message schema followed by the derived fields.

    The request ID is used as the offset, so a message's position is deterministic across runs. It also
    determines the partition, so a high-traffic host does not cause partition skew.
    """
    return events.select(
        col("request_id").alias("msg_offset"),
        pmod("request_id", lit(num_partitions)).cast("int").alias("msg_partition"),
        lit(TOPIC_NAME).alias("topic"),
        col("host").cast("binary").alias("msg_key"),
        col("message").cast("binary").alias("msg_value"),
        col("ts").alias("msg_timestamp"),
        lit(0).alias("timestamp_type"),
        *DERIVED_FIELDS,
    )


def events_from_log(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert log rows produced by :func:`events_to_messages` back to events."""
    request_cols = col("msg_offset").alias("request_id"), col("msg_timestamp").alias(
        "ts"
    )
    return messages.select(
        *request_cols,
        *DERIVED_FIELDS,
        col("msg_value").cast("string").alias("message"),
        *extra_cols,
    )

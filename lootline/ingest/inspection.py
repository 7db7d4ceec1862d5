"""Topic inspection: content profiling, routing counts and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    explode_outer,
    greatest,
    inline,
    json_object_keys,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from lootline.functions.clock import (
    MILLISECOND,
    SECOND,
    elapsed_micros,
    format_timestamp,
)
from lootline.functions.columns import evaluate_once
from lootline.functions.json_members import (
    integer_of,
    is_string,
    kind_of,
    parse_values,
    text_of,
    strip_marker,
)
from lootline.functions.json_text import extract_text_field
from lootline.ingest.events import (
    EVENT_TABLES,
    FIELDS,
    GUILDS,
    HEADER_FIELDS,
    PURCHASES,
    parse_valid_events,
    with_json_members,
    with_raw_event,
)
from lootline.operators.balance import ensure_parallelism
from lootline.operators.ordered import OrderedGroups
from lootline.operators.ranking import top_n
from lootline.sources.topic import POSITION_COLUMNS, Topic

# Candidate watermark delays, in seconds: none, 10 seconds, 1 and 10 minutes, 1 and 6 hours, 1 and 3 days.
WATERMARK_DELAYS = (0, 10, 60, 600, 3_600, 21_600, 86_400, 259_200)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return each message's partition and offset, with its timestamp and value formatted as in the landing tables."""
    return with_raw_event(messages).select(
        *POSITION_COLUMNS,
        format_timestamp("msg_timestamp").alias("event_time"),
        "raw_event",
    )


def peek(topic: Topic, per_partition: int = 20) -> DataFrame:
    """Return the first ``per_partition`` messages of each partition, decoded as text."""
    first_messages = top_n(
        topic.head(per_partition),
        per_partition,
        ["msg_offset"],
        within=["msg_partition"],
    )
    return (
        with_raw_event(first_messages)
        .select(*POSITION_COLUMNS, "msg_timestamp", "raw_event")
        .orderBy(*POSITION_COLUMNS)
    )


def route_counts(messages: DataFrame) -> DataFrame:
    """Count messages by event type and destination: a table, none (``unrouted``) or quarantine (``rejected``)."""
    tables = array_compact(
        array(*(when(table.takes(), table.name) for table in EVENT_TABLES))
    )
    fallback = when(col("event_type").isNull(), "rejected").otherwise("unrouted")
    destinations = when(size(tables) > 0, tables).otherwise(array(fallback))
    event_type = extract_text_field(col("raw_event"), "event_type").alias("event_type")
    counts = (
        with_raw_event(ensure_parallelism(messages, POSITION_COLUMNS))
        .groupBy(event_type)
        .agg(count("*").alias("num_messages"))
    )
    return counts.select(
        explode(destinations).alias("destination"), "event_type", "num_messages"
    )


def summarize_user_agents(messages: DataFrame) -> DataFrame:
    """Aggregate events, players, purchases and spending by user agent."""
    return (
        parse_valid_events(
            ensure_parallelism(messages, POSITION_COLUMNS),
            ["user_agent", "host", "cost"],
        )
        .groupBy("user_agent")
        .agg(
            count("*").alias("num_events"),
            count_distinct("host").alias("num_players"),
            count_if(PURCHASES.takes()).alias("num_purchases"),
            F.sum(when(PURCHASES.takes(), col("cost"))).alias("money_spent"),
        )
    )


def count_key_usage(events: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``key`` in ``members``, by ``event_type`` and value type (``kind``)."""
    return (
        events.select("event_type", "msg_timestamp", explode_outer("members"))
        .groupBy("event_type", "key", kind_of(col("value")).alias("kind"))
        .agg(count("*").alias("uses"), F.min("msg_timestamp").alias("first_seen"))
        .withColumn("key", strip_marker(col("key")))
    )


def infer_column_type(value_type: Column) -> Column:
    """Return an aggregate expression for the narrowest column type that covers all JSON value types in a group."""

    def all_types_in(*allowed_types: str) -> Column:
        return every(when(value_type != "null", value_type.isin(*allowed_types)))

    return (
        when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
        .otherwise("string")
    )


def infer_event_schema(messages: DataFrame) -> DataFrame:
    """Infer the fields of each event type, with their data type, occurrence and null counts, and first-seen time."""
    value_type, uses = col("kind"), col("uses")
    return (
        count_key_usage(
            with_json_members(messages).filter(col("event_type").isNotNull())
        )
        .groupBy("event_type", col("key").alias("field_name"))
        .agg(
            infer_column_type(value_type).alias("inferred_type"),
            F.sum(uses).alias("num_present"),
            F.sum(when(value_type == "null", uses).otherwise(0)).alias("num_null"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def find_schema_violations(messages: DataFrame) -> DataFrame:
    """Find each event's declared fields that are missing (``absent``) or have the wrong JSON type (``wrong_type``)."""
    expected = {
        **{column: lit(True) for column in HEADER_FIELDS},
        **{
            column: table.takes()
            for table in (PURCHASES, GUILDS)
            for column in table.own_fields
        },
    }

    def check_field(column: str) -> Column:
        """Return null if the field is valid or not expected, and otherwise whether its value is non-null."""
        key, declared_type = FIELDS[column]
        value = col("values")[key]
        matches_type = (
            is_string(value)
            if declared_type == "string"
            else integer_of(value).isNotNull()
        )
        return when(
            expected[column] & (value.isNull() | ~matches_type), value.isNotNull()
        ).alias(key)

    # Distinguishing a missing key from a JSON null requires a second parse, which few events need.
    is_absent = ~array_contains(json_object_keys("raw_event"), col("field_name"))
    violation = when(col("has_value"), "wrong_type").when(is_absent, "absent")
    return (
        with_raw_event(ensure_parallelism(messages, POSITION_COLUMNS))
        .withColumn(
            "values",
            evaluate_once(
                parse_values(col("raw_event"), [key for key, _ in FIELDS.values()])
            ),
        )
        .withColumn("event_type", evaluate_once(text_of(col("values.event_type"))))
        .filter(col("event_type").isNotNull())
        .unpivot(
            [*POSITION_COLUMNS, "raw_event"],
            list(map(check_field, expected)),
            "field_name",
            "has_value",
        )
        .filter(col("has_value").isNotNull())
        .select(
            *POSITION_COLUMNS, "field_name", evaluate_once(violation).alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def _with_lateness(messages: DataFrame) -> DataFrame:
    """Compute each message's ``offset_before`` and its ``lateness`` behind the partition's running max timestamp."""
    ordered = OrderedGroups.by(
        messages.select(*POSITION_COLUMNS, "msg_timestamp"),
        ["msg_partition"],
        ["msg_offset"],
    )
    running_max = ordered.earlier_max(
        newest=col("msg_timestamp"), offset_before=col("msg_offset")
    ).rows
    return running_max.withColumn(
        "lateness", greatest(elapsed_micros("msg_timestamp", "newest"), lit(0))
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute size, offset gaps and lateness per partition. A message is late if it follows a later timestamp."""
    offset = col("msg_offset")
    lateness = col("lateness")
    by_partition = _with_lateness(messages).groupBy("msg_partition")
    return by_partition.agg(
        count("*").alias("num_messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
        count_if(offset - col("offset_before") > 1).alias("num_gaps"),
        count_if(lateness > 0).alias("num_late"),
        call_function("div", F.max(lateness), lit(MILLISECOND)).alias("max_late_ms"),
    )


def compute_lateness_profile(
    messages: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Compute the number and share of messages a watermark could drop for each of ``delays``, in seconds."""

    def summarize_delay(delay: int) -> Column:
        num_late = count_if(col("lateness") > delay * SECOND)
        share = try_divide(num_late, count("*"))
        return struct(
            lit(delay).alias("delay_seconds"),
            num_late.alias("num_later"),
            share.alias("share_later"),
        )

    return (
        _with_lateness(messages)
        .agg(array(*map(summarize_delay, delays)).alias("delays"))
        .select(inline("delays"))
    )

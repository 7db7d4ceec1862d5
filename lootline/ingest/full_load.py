"""Full load of the topic into tables whose schemas are inferred from the events.

Each JSON key becomes a column. Declared fields keep their declared type, so a single ``"12"`` does not
widen ``cost`` to a string. Values that do not match their column's type go to the map ``other_fields``, so no
non-null value is lost.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from lootline.functions.clock import format_timestamp
from lootline.functions.json_members import (
    integer_of,
    marked_key,
    get_member,
    text_of,
    strip_marker,
)
from lootline.ingest.events import (
    FIELDS,
    GUILDS,
    PURCHASES,
    REJECTED_TABLE,
    STORED_NAMES,
    EventTable,
    from_stored_names,
    get_rejected_messages,
    with_json_members,
)
from lootline.ingest.inspection import infer_column_type, count_key_usage
from lootline.operators.lineage import new_checkpoint_path
from lootline.session import map_concurrently
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import POSITION_COLUMNS, Topic, get_latest_offsets
from lootline.storage import Storage

LOADED_TABLES = (PURCHASES, GUILDS)
PREVIEW_ROWS = 20
TIMESTAMP = "timestamp"
OTHER_FIELDS = "other_fields"


@dataclass(frozen=True)
class KeyColumn:
    """A mapping from a JSON key to a typed table column."""

    key: str
    name: str
    data_type: str

    def value(self) -> Column:
        """Extract the key's value from ``members`` as ``data_type``, or null if it cannot be cast."""
        value = get_member(col("members"), self.key)
        typed = (
            integer_of(value)
            if self.data_type == "bigint"
            else text_of(value).try_cast(self.data_type)
        )
        return typed.alias(self.name)


def infer_columns(events: DataFrame) -> dict[EventTable, list[KeyColumn]]:
    """Infer the columns of each of ``LOADED_TABLES``: declared fields, then other keys by descending frequency."""
    tables = array(*(when(table.takes(), table.name) for table in LOADED_TABLES))
    usage = (
        count_key_usage(events)
        .withColumn("table", explode(tables))
        .groupBy("table", "key")
    )
    key_stats = usage.agg(
        infer_column_type(col("kind")).alias("data_type"), F.sum("uses").alias("uses")
    ).collect()
    key_stats.sort(key=lambda row: (-row.uses, row.key))
    return {
        table: _assign_column_names(
            table,
            {row.key: row.data_type for row in key_stats if row.table == table.name},
        )
        for table in LOADED_TABLES
    }


def _assign_column_names(
    table: EventTable, types: Mapping[str, str]
) -> list[KeyColumn]:
    """Name each key's column, suffixing case-insensitive collisions: ``Type`` becomes ``Type_2`` if ``type`` exists."""
    declared = dict(map(FIELDS.get, table.fields))
    columns = [KeyColumn(key, key, data_type) for key, data_type in declared.items()]
    used_names = {
        TIMESTAMP,
        OTHER_FIELDS,
        "raw_event",
        *STORED_NAMES,
        *(column.name.lower() for column in columns),
    }
    for key in (key for key in types if key not in declared):
        base_name = re.sub(r"[^\w-]", "_", key, flags=re.ASCII) or "_"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        columns.append(KeyColumn(key, name, types[key]))
    return columns


def flatten(events: DataFrame, columns: list[KeyColumn]) -> DataFrame:
    """Flatten each event's ``members`` into ``columns``, preceded by ``timestamp`` and followed by ``other_fields``."""

    def has_column(key: Column, *data_types: str) -> Column:
        return key.isin(
            [
                marked_key(column.key)
                for column in columns
                if column.data_type in data_types
            ]
        )

    def is_unmapped(key: Column, value: Column) -> Column:
        return value.isNotNull() & (
            when(has_column(key, "string", "boolean"), False)
            .when(has_column(key, "bigint"), integer_of(value).isNull())
            .when(has_column(key, "double"), value.try_cast("double").isNull())
            .otherwise(True)
        )

    unmapped = map_entries(map_filter("members", is_unmapped))
    other_entries = transform(
        unmapped,
        lambda entry: struct(strip_marker(entry["key"]), text_of(entry["value"])),
    )
    return events.select(
        format_timestamp("msg_timestamp").alias(TIMESTAMP),
        *(column.value() for column in columns),
        map_from_entries(other_entries).alias(OTHER_FIELDS),
    )


def read_declared_fields(warehouse: Warehouse, table: EventTable) -> DataFrame:
    """Read a loaded table's declared fields and add ``num_fields``, the number of non-null fields in each event."""
    df = warehouse.table(table.name)
    non_null_flags = array(
        *(
            df[name].isNotNull()
            for name in df.columns
            if name not in (TIMESTAMP, OTHER_FIELDS)
        )
    )
    num_fields = size(array_remove(non_null_flags, False)) + size(OTHER_FIELDS)
    return from_stored_names(
        df.select(
            TIMESTAMP,
            *map(STORED_NAMES.get, table.fields),
            num_fields.alias("num_fields"),
        )
    )


def quarantine_messages(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the ``messages`` that are not valid events."""
    return warehouse.replace(REJECTED_TABLE, get_rejected_messages(messages))


def load_topic(topic: Topic, warehouse: Warehouse, preview: bool = True) -> None:
    """Overwrite ``purchases``, ``guilds`` and the quarantine table with the topic's current contents.

    A fixed offset range is read and parsed once, then staged as Parquet partitioned by destination. One pass over
    the staged data infers both schemas, and each table is then written from its own partitions.
    """
    spark = warehouse.spark
    end_offsets = get_latest_offsets(topic)
    is_rejected = col("event_type").isNull()
    tables = (when(table.takes(), table.name) for table in LOADED_TABLES)
    parsed = (
        with_json_members(topic.read(through=end_offsets))
        .withColumn("msg_value", when(is_rejected, col("msg_value")))
        .withColumn(
            "destinations", concat_ws("-", *tables, when(is_rejected, REJECTED_TABLE))
        )
        .filter(col("destinations") != "")
        .select(
            *POSITION_COLUMNS,
            "msg_timestamp",
            "msg_value",
            "event_type",
            "members",
            "destinations",
        )
    )
    staging_path = new_checkpoint_path(spark, "parsed_topic")
    try:
        parsed.write.parquet(staging_path, partitionBy="destinations")
        parsed = spark.read.schema(parsed.schema).parquet(staging_path)
        columns = infer_columns(parsed.filter(col("destinations") != REJECTED_TABLE))
        outputs = {
            REJECTED_TABLE: get_rejected_messages(
                parsed.filter(col("destinations") == REJECTED_TABLE)
            )
        }
        for table in LOADED_TABLES:
            outputs[table.name] = flatten(
                parsed.filter(col("destinations").contains(table.name)), columns[table]
            )
        map_concurrently(
            spark,
            lambda name: warehouse.replace(
                name, outputs[name], loaded_through=end_offsets
            ),
            outputs,
        )
    finally:
        Storage(spark).remove_folder(staging_path)
    if preview:
        for table in LOADED_TABLES:
            loaded = warehouse.table(table.name)
            loaded.printSchema()
            loaded.show(PREVIEW_ROWS)

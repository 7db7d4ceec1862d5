"""Readers for the event topic, on Kafka or archived as Parquet. Both return the columns of ``MESSAGE_SCHEMA``."""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, islice
from operator import or_
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, try_element_at

from lootline.operators.ranking import top_n
from lootline.sources.literals import create_literal_df
from lootline.sources.tables import FILES_PER_BATCH, SCHEMAS, stream_files, table_path
from lootline.storage import Storage

TOPIC_NAME = "events"
MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Maps each column of Spark's Kafka source to its name in MESSAGE_SCHEMA.
KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "topic": "topic",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}
_KAFKA_EARLIEST = -2
_MAX_PUSHDOWN_GROUPS = 16
_HEAD_GROWTH = 16

Offsets = Mapping[int, int]
"""One offset per topic partition."""


class Topic(Protocol):
    """A partitioned log of messages.

    An offset range runs from ``after`` (exclusive) to ``through`` (inclusive). Partitions missing from
    ``after`` are read from the earliest offset; partitions missing from ``through`` are skipped.
    """

    def read(
        self, after: Offsets | None = None, through: Offsets | None = None
    ) -> DataFrame:
        """Read the messages in an offset range, or all messages by default."""

    def stream(self, after: Offsets | None = None) -> DataFrame:
        """Stream existing and new messages past ``after``."""

    def head(self, count: int) -> DataFrame:
        """Read a small offset range that includes the first ``count`` messages of each partition."""

    def extent(self, after: Offsets | None = None) -> dict[int, tuple[int, int]]:
        """Return each partition's first and last offset past ``after``. Partitions with none may be omitted."""

    def count(self, after: Offsets | None = None) -> int:
        """Count the messages past ``after``."""

    def reached(self, files: Collection[str], end_offset: Mapping) -> Offsets:
        """Return the last offsets a stream consumed, given its processed ``files`` and its source's ``end_offset``."""


def get_latest_offsets(topic: Topic, after: Offsets | None = None) -> dict[int, int]:
    """Return the latest offset of each partition, without reading messages at or before ``after``."""
    return {
        **(after or {}),
        **{partition: last for partition, (_, last) in topic.extent(after).items()},
    }


def offsets_from_json(json_offsets: Mapping[str, int]) -> dict[int, int]:
    """Convert the string partition keys of JSON-decoded offsets back to integers."""
    return {int(partition): offset for partition, offset in json_offsets.items()}


def _group_partitions_by_offset(offsets: Offsets) -> list[list[int]]:
    """Split the partitions into a bounded number of groups with similar offsets."""
    partitions = sorted(offsets, key=offsets.get)
    group_size = math.ceil(len(partitions) / _MAX_PUSHDOWN_GROUPS)
    return [
        partitions[start : start + group_size]
        for start in range(0, len(partitions), group_size)
    ]


def _lookup_partition_offset(offsets: Offsets) -> Column:
    map_args = ", ".join(map(str, chain.from_iterable(offsets.items())))
    return try_element_at(expr(f"map({map_args})"), col("msg_partition"))


def _filter_offset_range(
    df: DataFrame, after: Offsets | None, through: Offsets | None
) -> DataFrame:
    """Filter to an exact offset range, adding coarse pushdown predicates so that Parquet can skip row groups."""
    partition = col("msg_partition")
    offset = col("msg_offset")
    if after:
        filters = (
            partition.isin(ids) & (offset > after[ids[0]])
            for ids in _group_partitions_by_offset(after)
        )
        df = df.filter(reduce(or_, filters, ~partition.isin(list(after))))
        df = df.filter(coalesce(offset > _lookup_partition_offset(after), lit(True)))
    if through:
        filters = (
            partition.isin(ids) & (offset <= through[ids[-1]])
            for ids in _group_partitions_by_offset(through)
        )
        df = df.filter(reduce(or_, filters)).filter(
            offset <= _lookup_partition_offset(through)
        )
    elif through is not None:
        df = df.filter(lit(False))
    return df


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by Parquet files at ``path``, including subdirectories if ``nested``. New files may arrive."""

    spark: SparkSession
    path: str
    files_per_batch: int = FILES_PER_BATCH
    nested: bool = False

    def read(
        self, after: Offsets | None = None, through: Offsets | None = None
    ) -> DataFrame:
        messages_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=self.nested
        )
        return _filter_offset_range(messages_df, after, through)

    def stream(self, after: Offsets | None = None) -> DataFrame:
        options = {"recursiveFileLookup": self.nested}
        messages_df = stream_files(
            self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch, **options
        )
        return _filter_offset_range(messages_df, after, None)

    def head(self, count: int) -> DataFrame:
        # Any N messages give an upper bound on a partition's first N offsets, so sampling each file's start is enough.
        offsets_df = self.read().select(*POSITION_COLUMNS)
        sample_df = offsets_df.mapInArrow(
            lambda batches: islice(batches, 1), offsets_df.schema
        )
        bounds_df = top_n(
            sample_df, count, ["msg_offset"], within=["msg_partition"]
        ).filter(col("place") == count)
        bounds = dict(bounds_df.select(*POSITION_COLUMNS).collect())
        return self.read(through=bounds).union(
            self.read().filter(~col("msg_partition").isin(list(bounds)))
        )

    def extent(self, after: Offsets | None = None) -> dict[int, tuple[int, int]]:
        ranges_df = (
            self.read(after)
            .groupBy("msg_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
        )
        return {
            partition: (first, last) for partition, first, last in ranges_df.collect()
        }

    def count(self, after: Offsets | None = None) -> int:
        return self.read(after).count()

    def reached(self, files: Collection[str], end_offset: Mapping) -> Offsets:
        # Expired files are safe to skip, because all earlier messages have expired too.
        existing_files = list(filter(Storage(self.spark).exists, map(unquote, files)))
        if not existing_files:
            return {}
        messages_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(*existing_files)
        return dict(messages_df.groupBy("msg_partition").max("msg_offset").collect())


def open_archived_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the ``topic_messages`` table in a data directory as a topic."""
    return FileTopic(spark, table_path(data_dir, "topic_messages"))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka brokers. Requires the ``spark-sql-kafka`` connector on the classpath.

    ``options`` are passed to the connector, for example ``minPartitions`` to split a hot partition,
    ``maxOffsetsPerTrigger`` to limit the batch size, or ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(
        self, after: Offsets | None = None, through: Offsets | None = None
    ) -> dict[str, str]:
        """Build connector options for an offset range. Kafka start offsets are inclusive and end offsets exclusive."""
        starts = {partition: offset + 1 for partition, offset in (after or {}).items()}
        if through is None:
            range_options = {
                "subscribe": self.name,
                "startingOffsets": self._json(starts) if starts else "earliest",
            }
        else:
            range_options = {
                "assign": self._json(list(through)),
                "startingOffsets": self._json(
                    {part: starts.get(part, _KAFKA_EARLIEST) for part in through}
                ),
                "endingOffsets": self._json(
                    {part: offset + 1 for part, offset in through.items()}
                ),
            }
        return {**self._connection, **range_options}

    def read(
        self, after: Offsets | None = None, through: Offsets | None = None
    ) -> DataFrame:
        if through == {}:
            return create_literal_df(self.spark, [], MESSAGE_SCHEMA)
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.source_options(after, through))
            .load()
        )

    def stream(self, after: Offsets | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(after))
            .load()
        )

    def head(self, count: int) -> DataFrame:
        # Offsets can have gaps, so start with a small range and expand it until it contains enough messages.
        ranges, span = self.extent(), count
        while True:
            span *= _HEAD_GROWTH
            messages_df = self.read(
                through={
                    part: min(first + span, last)
                    for part, (first, last) in ranges.items()
                }
            )
            counts = dict(messages_df.groupBy("msg_partition").count().collect())
            if all(
                counts.get(part, 0) >= count or first + span >= last
                for part, (first, last) in ranges.items()
            ):
                return messages_df

    def extent(self, after: Offsets | None = None) -> dict[int, tuple[int, int]]:
        ranges = self._retained().items()
        return {
            part: (max(first, (after or {}).get(part, -1) + 1), last)
            for part, (first, last) in ranges
        }

    def count(self, after: Offsets | None = None) -> int:
        return sum(
            max(last - first + 1, 0) for first, last in self.extent(after).values()
        )

    def reached(self, files: Collection[str], end_offset: Mapping) -> Offsets:
        return {
            partition: offset - 1
            for partition, offset in offsets_from_json(end_offset[self.name]).items()
        }

    def send(self, messages_df: DataFrame) -> None:
        """Produce messages to the topic with at-least-once delivery. Each is timestamped at send time."""
        records_df = to_kafka(messages_df, len(self._retained()))
        records_df.write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def _retained(self) -> dict[int, tuple[int, int]]:
        kafka = self.spark._jvm.org.apache.kafka
        config = self.spark._jvm.java.util.Properties()
        for option, value in self._connection.items():
            if option.startswith("kafka."):
                config.setProperty(option.removeprefix("kafka."), value)
        for prefix in ("key", "value"):
            config.setProperty(
                f"{prefix}.deserializer",
                "org.apache.kafka.common.serialization.ByteArrayDeserializer",
            )
        consumer = kafka.clients.consumer.KafkaConsumer(config)
        try:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                part.partition(): (start_offsets[part], end_offsets[part] - 1)
                for part in partitions
            }
        finally:
            consumer.close()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _json(self, partition_spec: object) -> str:
        return json.dumps({self.name: partition_spec})


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``MESSAGE_SCHEMA``."""
    return records_df.select(
        *(
            col(source_col).alias(target_col)
            for source_col, target_col in KAFKA_COLUMNS.items()
        )
    )


def to_kafka(messages_df: DataFrame, num_partitions: int) -> DataFrame:
    """Build Kafka sink records with explicit partitions, since partitioning by key would cause skew for busy hosts."""
    partition = pmod("msg_partition", lit(num_partitions)).alias("partition")
    return messages_df.select(
        col("msg_key").alias("key"), col("msg_value").alias("value"), partition
    )

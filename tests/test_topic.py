"""Tests for reading offset ranges from the topic."""

import json
import random

import pytest

from lootline.ingest.inspection import peek
from lootline.sources.literals import create_literal_df
from lootline.sources.topic import (
    MESSAGE_SCHEMA,
    KafkaTopic,
    from_kafka,
    get_latest_offsets,
    to_kafka,
)
from tests.building import timestamp_at, make_message
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize("num_partitions", [3, 50])
def test_reads_exact_offset_range_for_any_partition_count(feed, num_partitions):
    rng = random.Random(num_partitions)
    positions = [
        (partition, 10**10 + offset)
        for partition in range(num_partitions)
        for offset in range(0, 20, 2)
    ]
    feed.send(
        *(
            make_message(offset, None, partition=partition)
            for partition, offset in positions
        )
    )
    after = {
        partition: 10**10 + rng.randrange(10) for partition in range(1, num_partitions)
    }
    through = {
        partition: 10**10 + rng.randrange(5, 20)
        for partition in range(num_partitions - 1)
    }

    expected = [
        (part, offset)
        for part, offset in positions
        if after.get(part, 0) < offset <= through.get(part, 0)
    ]
    assert (
        collect_sorted_rows(
            feed.topic.read(after, through).select("msg_partition", "msg_offset")
        )
        == expected
    )
    assert feed.topic.count(after) == sum(
        offset > after.get(part, 0) for part, offset in positions
    )
    assert feed.topic.read(through={}).isEmpty()
    assert get_latest_offsets(feed.topic) == dict.fromkeys(
        range(num_partitions), 10**10 + 18
    )


def test_peek_handles_large_offset_gaps(feed):
    positions = [(0, 5), (0, 6), (0, 10**6), (0, 10**7), (1, 3)]
    feed.send(
        *(
            make_message(offset, b"hello", partition=partition)
            for partition, offset in positions
        )
    )
    assert collect_sorted_rows(
        peek(feed.topic, 3).select("msg_partition", "msg_offset")
    ) == [(0, 5), (0, 6), (0, 10**6), (1, 3)]


def test_head_returns_earliest_messages_per_partition_of_large_topic(feed):
    feed.send(
        *(make_message(offset, None) for offset in [*range(100, 60_000), 7]),
        make_message(9, None, partition=1),
    )
    assert collect_sorted_rows(
        feed.topic.head(2).select("msg_partition", "msg_offset")
    ) == [(0, 7), (0, 100), (0, 101), (1, 9)]


def test_hot_host_is_distributed_across_all_kafka_partitions(table_of):
    messages_df = table_of(
        "topic_messages",
        [make_message(0, b"{}", partition=partition) for partition in range(4)],
    )
    assert collect_sorted_rows(to_kafka(messages_df, 3).select("partition")) == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]


def test_kafka_lag_excludes_expired_offsets(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "_retained", lambda _: {0: (90, 149), 1: (30, 39)})
    topic = KafkaTopic(spark, "broker.example:9092")
    assert topic.count(topic.reached([], {"events": {"0": 100, "1": 5}})) == 60


def test_kafka_options_use_inclusive_start_and_exclusive_end_offsets(spark):
    topic = KafkaTopic(spark, "broker.example:9092", options={"minPartitions": "64"})
    base_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    assert topic.source_options() == {
        **base_options,
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    assert json.loads(topic.source_options(after={0: 4})["startingOffsets"]) == {
        "events": {"0": 5}
    }
    assert topic.read(through={}).isEmpty()

    bounded_options = topic.source_options(after={0: 4}, through={0: 9, 1: 2})
    assert [
        json.loads(bounded_options[option])["events"]
        for option in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        [0, 1],
        {"0": 5, "1": -2},
        {"0": 10, "1": 3},
    ]


def test_from_kafka_maps_records_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long"
    kafka_schema += ", timestamp timestamp, timestampType int"
    messages_df = from_kafka(
        create_literal_df(
            spark, [(None, b"{}", "events", 2, 7, timestamp_at(0), 0)], kafka_schema
        )
    )
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in messages_df.dtypes)
        == MESSAGE_SCHEMA
    )
    assert collect_sorted_rows(
        messages_df.select("msg_partition", "msg_offset", "msg_value")
    ) == [(2, 7, b"{}")]

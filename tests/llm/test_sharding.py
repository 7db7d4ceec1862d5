"""Tests that shards are contiguous, never split a group, and minimize the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from lootline.llm import queries, sharding
from lootline.llm.sharding import minimax_shards, shard_documents, write_shards
from lootline.sources.literals import create_literal_df
from tests.comparing import records, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, read_sample_rows


def brute_force_min_capacity(sizes, num_shards):
    """Return the minimum feasible shard capacity by recursively trying every split point."""

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, num_shards)


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are consecutive from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("groups", "hot_rows", "shards"), [(60, 0, 7), (40, 50, 6), (3, 0, 5), (9, 0, 1)]
)
def test_minimizes_max_shard_size(spark, monkeypatch, groups, hot_rows, shards):
    monkeypatch.setattr(sharding, "PAGE_BYTES", 400)
    rng = random.Random(groups)
    keys = [key for key in range(groups) for _ in range(rng.randint(1, 3))] + [
        groups // 2
    ] * hot_rows
    items = [(key, rng.randint(1, 90), number) for number, key in enumerate(keys)]
    items_df = create_literal_df(spark, items, "key int, size int, number int")
    rows = records(
        minimax_shards(items_df, shards, "key", "size", "number").orderBy(
            "shard", "slot"
        )
    )

    assert [(row["key"], row["number"]) for row in rows] == sorted(
        (key, number) for key, _, number in items
    )
    assert len({(row["key"], row["shard"]) for row in rows}) == groups
    shard_sizes = get_shard_sizes(rows)
    group_sizes = [
        sum(size for key, size, _ in items if key == group) for group in range(groups)
    ]
    assert (
        max(shard_sizes.values())
        == rows[0]["capacity"]
        == brute_force_min_capacity(group_sizes, shards)
    )
    assert sorted(shard_sizes) == list(range(min(groups, shards)))


def test_assigns_all_edge_case_documents_to_shards(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    sharded_df = shard_documents(make_documents(spark, rows), 3)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert Counter(
        collect_sorted_rows(sharded_df.select("doc_id", "size", "text_crc32"))
    ) == Counter(expected)
    assert sharded_df.select("text_sha256", "shard").distinct().count() == len(
        {content for _, content in contents}
    )
    assert len(get_shard_sizes(records(sharded_df))) == 3


def test_write_shards_preserves_rows_and_assignments(spark, tmp_path):
    docs_df = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    )
    write_shards(docs_df, 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assignment_cols = ["shard", "slot", "doc_id"]
    assert collect_sorted_rows(
        written_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df.select("doc_id", "text").fillna(""))
    assert collect_sorted_rows(
        written_df.select(*assignment_cols)
    ) == collect_sorted_rows(shard_documents(docs_df, 3).select(*assignment_cols))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert shard_documents(make_documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(make_documents(spark, []), 0)


def test_balanced_shards_query_on_sample_data(spark, sample_data):
    rows = records(queries.balanced_shards(spark, sample_data))
    doc_ids = [row["doc_id"] for row in read_sample_rows(sample_data, "documents")]
    assert sorted(row["doc_id"] for row in rows) == sorted(doc_ids)
    shard_sizes = get_shard_sizes(rows)
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.15 * min(shard_sizes.values())

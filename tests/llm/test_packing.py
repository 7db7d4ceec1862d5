"""Tests for the array routines against pure Python reference implementations."""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lootline.llm.arrays import sum_by_key
from lootline.llm.elias_fano import EliasFano, PackedIntegers
from lootline.llm.ngram_trie import (
    SPARSE_ID_OFFSET,
    Trie,
    encode_trie,
    mmap_arrays,
    find_nodes_by_level,
    save_arrays,
)
from lootline.llm.parcels import pack, iter_packed_blocks, pack_by_bucket, unpack
from lootline.llm.words import BY_SPACE, split_words
from tests.llm.corpus import spaced_words

no_deadline = settings(deadline=None, database=None)
LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)
WORD_IDS = (
    st.integers(0, 4)
    | st.integers(SPARSE_ID_OFFSET, SPARSE_ID_OFFSET + 2)
    | st.just(2 * SPARSE_ID_OFFSET - 1)
)
PATHS = st.lists(st.tuples(WORD_IDS, WORD_IDS, WORD_IDS), min_size=1)


def to_column_arrays(rows, num_columns):
    return list(np.array(rows, np.int64).reshape(-1, num_columns).T.copy())


@no_deadline
@given(st.lists(LONGS))
def test_pack_unpack_round_trip(values):
    columns = [
        np.array(values, np.int64),
        np.array(sorted(values), np.int64),
        np.zeros(len(values), np.int64),
    ]
    assert [column.tolist() for column in unpack(pack(*columns))] == [
        column.tolist() for column in columns
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 70_000), LONGS)))
def test_pack_by_bucket_assigns_rows_to_correct_buckets(rows):
    packed = pack_by_bucket(*to_column_arrays(rows, 2))
    bucket_blocks = zip(
        packed["bucket"].to_pylist(), iter_packed_blocks([packed]), strict=True
    )
    assert sorted(
        (bucket, value) for bucket, block in bucket_blocks for value in unpack(block)[0]
    ) == sorted(rows)


@no_deadline
@given(st.lists(st.tuples(LONGS, LONGS, WORD_IDS)))
def test_sum_by_key_aggregates_and_sorts(rows):
    aggregated = sum_by_key(to_column_arrays(rows, 3), [np.ones(len(rows), np.int64)])
    assert list(zip(*aggregated, strict=True)) == sorted(
        (*row, count) for row, count in Counter(rows).items()
    )


@no_deadline
@given(st.lists(st.text("aB é\n\x0b\x1c\x85 ")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["left out", *texts])[1:], BY_SPACE)
    assert words.lengths.tolist() == [len(spaced_words(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for text in texts for word in spaced_words(text)
    ]


@no_deadline
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    packed = PackedIntegers(PackedIntegers.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@no_deadline
@given(*[st.lists(st.integers(0, 2**61) | st.integers(0, 300), max_size=200)] * 2)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values, targets = sorted(values), values + extra_targets
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_exact_match = sequence.successors(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 1024 * 50_000, 50_000))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 12.1


@no_deadline
@given(PATHS, PATHS)
def test_trie_finds_longest_prefix_match(stored_paths, extra_paths):
    stored_paths, query_paths = sorted(set(stored_paths)), extra_paths + stored_paths
    levels = find_nodes_by_level(to_column_arrays(stored_paths, 3))
    values = [10 * node_starts + depth + 1 for depth, node_starts in enumerate(levels)]
    prefix_values = {
        stored_paths[n][: depth + 1]: 10 * n + depth + 1
        for depth, node_starts in enumerate(levels)
        for n in node_starts
    }
    trie = Trie(encode_trie(to_column_arrays(stored_paths, 3), values, values[0]))

    matches, counts = trie.longest_matches(to_column_arrays(query_paths, 3))
    assert matches.tolist() == [
        prefix_values.get(path)
        or prefix_values.get(path[:2])
        or prefix_values.get(path[:1], 0)
        for path in query_paths
    ]
    assert counts.tolist() == [prefix_values.get(path[:1], 0) for path in query_paths]


def test_saved_arrays_are_memory_mapped_without_copying(tmp_path):
    for _ in range(2):
        save_arrays(
            {"numbers": np.arange(5, dtype=np.uint64)},
            f"file:{tmp_path}/a folder/trie.arrow",
        )
    mapped = mmap_arrays(f"file:{tmp_path}/a folder/trie.arrow")["numbers"]
    assert mapped.tolist() == [0, 1, 2, 3, 4]
    assert not mapped.flags.owndata and not mapped.flags.writeable

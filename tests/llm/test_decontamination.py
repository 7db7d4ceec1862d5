"""Tests that positional index search matches a brute-force n-gram scan of every document."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lootline.llm import queries
from lootline.llm.decontamination import (
    compute_contamination,
    drop_contaminated,
    find_contaminated_passages,
)
from lootline.llm.postings import write_index
from lootline.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lowercase_ascii,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def extract_ngrams(text, ngram_size):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + ngram_size])
        for start in range(max(len(words) - ngram_size, 0) + 1)
    } - {()}


def make_benchmark(spark, items):
    return add_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def compute_expected_contamination(text, items, ngram_size, slop):
    """Return the word count, contaminated word count and matching benchmark item IDs."""
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, ngram in [
        (item_id, ngram)
        for item_id, item_text in items
        for ngram in extract_ngrams(item_text, ngram_size)
    ]:
        for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
            positions = iter(range(start, min(start + len(ngram) + slop, len(words))))
            matched_positions = [
                next((pos for pos in positions if words[pos] == word), None)
                for word in ngram
            ]
            if None not in matched_positions:
                hit_positions.update(range(start, matched_positions[-1] + 1))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_brute_force_scan(spark, tmp_path, slop):
    rng = random.Random(slop)

    def random_text(length):
        return "".join(
            rng.choice("aBéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (i * 5, random_text(length)) for i, length in enumerate([3, 4, 5, 6, 9, 0])
    ]
    items += [
        (7, None),
        (8, "ONE"),
        (None, random_text(4)),
        items[0],
        (9, "ends here starts there"),
    ]
    texts = [
        *(random_text(rng.randrange(60)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        *["starts there ends here"] * 9,
    ]
    index = write_index(
        make_documents(spark, texts), str(tmp_path / "index"), segment_bytes=500
    )
    passages_df = find_contaminated_passages(
        index, make_benchmark(spark, items), window=4, slop=slop, block_bytes=80
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items, 4, slop))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(compute_contamination(index, passages_df)) == expected
    assert 10 < sum(num_hits > 0 for _, _, num_hits, _ in expected) < 70


def test_drops_only_documents_with_full_ngram_match(spark):
    item_words = generate_text("item", 30).split(" ")
    partial_match = " ".join(item_words[3:12])
    full_match = " ".join(item_words[3:13]).title()
    rows = [
        (1, partial_match),
        (1, partial_match),
        (2, f"{generate_text(2, 50_000)} {full_match}"),
        (None, full_match),
        (None, "clean"),
        (3, None),
    ]
    clean_df = drop_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == make_documents(spark, []).columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == [
        (None, "clean"),
        (1, partial_match),
        (1, partial_match),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "word")]), (["word"], []), ([None], [(1, "word")])]
)
def test_empty_inputs_drop_nothing(spark, texts, items):
    assert drop_contaminated(
        make_documents(spark, texts), make_benchmark(spark, items)
    ).count() == len(texts)


def test_benchmark_overlap_matches_reference_on_sample_data(spark, sample_data):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in read_sample_rows(sample_data, "benchmark"):
        for ngram in extract_ngrams(item["text"], 10):
            item_ids_by_ngram[ngram].add(str(item["item_id"]))
    for doc in read_sample_rows(sample_data, "documents"):
        words = tokenize_words(doc["text"])
        hit_positions = set()
        matched_ids = set()
        for start in range(len(words)):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + 10])):
                hit_positions.update(range(start, start + 10))
                matched_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_rows(queries.benchmark_overlap(spark, sample_data)) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)

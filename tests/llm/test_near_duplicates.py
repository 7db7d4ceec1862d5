"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lootline.llm import queries
from lootline.llm.corpus import deduplicate_texts_by_id
from lootline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from lootline.llm.tfidf import MAX_HOT_SHINGLES, shingle_vectors
from lootline.llm.weighted_minhash import WeightedSampler
from tests.comparing import records, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    read_sample_rows,
    spaced_words,
)


def compute_tfidf_vectors(texts):
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in map(spaced_words, texts)
    ]
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    smoothed_num_docs = 1 + len(texts)
    idf = {
        shingle: 1 + math.log(smoothed_num_docs / (1 + count), smoothed_num_docs)
        for shingle, count in doc_freqs.items()
    }
    return [
        Counter({shingle: count * idf[shingle] for shingle, count in counts.items()})
        for counts in shingle_counts
    ]


def compute_expected_clusters(texts):
    """Label each text with the lowest ID in its connected component, comparing all pairs that share a shingle."""
    vectors, inverted_index, cluster_ids = (
        compute_tfidf_vectors(texts),
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_id, vector in enumerate(vectors):
        for shingle in vector:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        overlap = sum(
            min(vectors[left][key], vectors[right][key])
            for key in vectors[left].keys() & vectors[right].keys()
        )
        if overlap >= 0.8 * (vectors[left].total() + vectors[right].total() - overlap):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize("spread", [0.1, 1.0, 3.0])
def test_signature_match_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(4_000)
    features = rng.integers(-(2**62), 2**62, 600)
    weights = rng.lognormal(0, 1, 600)
    perturbed = weights * rng.lognormal(0, spread, 600)
    match_rate = np.mean(
        sampler.signature(features, weights)
        == sampler.signature(features[::-1], perturbed[::-1])
    )
    assert match_rate == pytest.approx(
        np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum(),
        abs=0.03,
    )


@pytest.mark.parametrize("most_hot", [0, MAX_HOT_SHINGLES])
def test_tfidf_weights_are_exact_with_shingle_in_every_document(
    spark, monkeypatch, most_hot
):
    monkeypatch.setattr("lootline.llm.tfidf.MAX_HOT_SHINGLES", most_hot)
    texts = [
        f"{generate_text(seed % 40, 6)} {generate_text(-seed, 3)} the same five last words"
        for seed in range(1, 120)
    ]
    actual = records(
        shingle_vectors(
            deduplicate_texts_by_id(make_documents(spark, texts)), 5, 0
        ).orderBy("doc_id")
    )
    expected_totals = [vector.total() for vector in compute_tfidf_vectors(texts)]
    assert [row["shared"] + row["private"] for row in actual] == pytest.approx(
        expected_totals
    )


@pytest.mark.parametrize("tile_weight", [4_000, 500_000])
def test_clusters_match_brute_force(spark, monkeypatch, tile_weight):
    monkeypatch.setattr("lootline.llm.near_duplicates._TILE_WEIGHT", tile_weight)
    hot_text = generate_text("hot", 200)
    edit_chain = [generate_text("chain", 150)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], step, 2))
    texts = [
        *(replace_words(hot_text, seed, seed % 6) for seed in range(100, 160)),
        *(
            replace_words(generate_text(seed // 4, 120), seed, seed % 4)
            for seed in range(200, 240)
        ),
        *edit_chain[::-1],
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], 1, 50),
        "one TWO",
        "la la la la la " * 20,
        "la la la la la " * 22,
        "la la la la la " * 60,
    ]
    expected = compute_expected_clusters(texts)
    assert (
        collect_sorted_rows(near_duplicates(make_documents(spark, texts))) == expected
    )
    assert {cluster_id for _, cluster_id, _ in expected[100:113]} == {100}


def test_finds_edges_between_non_leader_documents(spark, monkeypatch):
    monkeypatch.setattr("lootline.llm.near_duplicates._TILE_WEIGHT", 30_000)
    texts = [
        replace_words(generate_text("lost original", 130), seed, 2 + seed % 2)
        for seed in range(250)
    ]
    assert collect_sorted_rows(
        near_duplicates(make_documents(spark, texts))
    ) == compute_expected_clusters(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    docs_df = make_documents(
        spark,
        [(4, text), (4, text), (None, replace_words(text, 1, 1)), (None, other_text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, other_text),
        (4, text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).count() == 0


def test_near_copies_query_on_sample_data(spark, sample_data):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(sample_data, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_rows(
        queries.near_copies(spark, sample_data)
    ) == compute_expected_clusters(texts)

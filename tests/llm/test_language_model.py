"""Tests that the sharded, quantised language model matches an in-memory reference with the same smoothing."""

import math
import random
import zlib
from collections import Counter

import pytest

from lootline.llm import queries
from lootline.llm.language_model import (
    QUANTIZATION_STEP,
    LanguageModel,
    bigram_prior,
    trigram_prior,
)
from tests.comparing import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents,
    read_sample_rows,
    spaced_words,
)

END_TOKEN = ""


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *spaced_words(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(2)
        )
        self.tokens = len(trigrams)
        self.vocabulary = {word for *_, word in trigrams}

    def unigram(self, word):
        return (self.counts[word,] + 1) / (self.tokens + len(self.vocabulary) + 1)

    def probability(self, first, second, word):
        bigram_alpha = bigram_prior(self.contexts[second,])
        trigram_alpha = trigram_prior(self.contexts[second,])
        bigram_prob = (
            self.counts[second, word] + bigram_alpha * self.unigram(word)
        ) / (
            self.contexts[second,] + bigram_alpha
        )
        return (self.counts[first, second, word] + trigram_alpha * bigram_prob) / (
            self.contexts[first, second] + trigram_alpha
        )

    def check(self, row, text):
        trigrams = extract_trigrams(text)
        assert row["n_tokens"] == len(trigrams)
        assert row["n_known"] == sum(word in self.vocabulary for *_, word in trigrams)
        expected_base_score = sum(
            math.log10(self.unigram(word)) for *_, word in trigrams
        )
        assert row["base_score"] == pytest.approx(expected_base_score, rel=1e-9)
        expected_score = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams
        )
        assert row["score"] == pytest.approx(
            expected_score, abs=len(trigrams) * QUANTIZATION_STEP / 2
        )


def generate_zipf_texts(seed, num_texts):
    rng = random.Random(seed)
    weights = [rank**-1.5 for rank in range(1, len(WORDS) + 1)]
    return [
        " ".join(rng.choices(WORDS, weights, k=rng.randrange(12)))
        for _ in range(num_texts)
    ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(generate_zipf_texts(1, 200))
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, WORDS[0]),
        (WORDS[0], WORDS[1]),
        ("unknown", WORDS[0]),
        (WORDS[0], "unknown"),
    ]:
        assert sum(
            model.probability(*context, word) for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_for_any_common_word_limit(spark, tmp_path):
    train_texts = [*generate_zipf_texts(1, 400), *EDGE_CASE_TEXTS[::2]]
    eval_texts = [*train_texts[:50], *generate_zipf_texts(2, 200), *EDGE_CASE_TEXTS]
    reference = ReferenceModel(train_texts)
    results = []
    for max_common_words in (0, 8, 10_000):
        LanguageModel.train(
            make_documents(spark, train_texts),
            str(tmp_path / f"model {max_common_words}"),
            max_common_words,
        )
        model = LanguageModel(spark, str(tmp_path / f"model {max_common_words}"))
        results.append(
            records(model.score(make_documents(spark, eval_texts)).orderBy("doc_id"))
        )
    assert results[0] == results[1] == results[2]
    for row, text in zip(results[0], eval_texts, strict=True):
        reference.check(row, text)


def test_deduplicates_rows_and_replaces_null_id_with_surrogate(spark, tmp_path):
    docs_df = make_documents(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
    first, second = records(
        LanguageModel.train(docs_df, str(tmp_path / "model"))
        .score(docs_df)
        .orderBy("doc_id")
    )
    assert first["doc_id"] == 1 and second["doc_id"] >= 2**62
    ReferenceModel(["a b", "a c"]).check(first, "a b")
    ReferenceModel(["a b", "a c"]).check(second, "a c")


def test_handles_empty_corpus(spark, tmp_path):
    model = LanguageModel.train(make_documents(spark, []), str(tmp_path / "model"))
    assert model.score(make_documents(spark, [])).count() == 0
    assert model.score(make_documents(spark, ["two words"])).first() == (
        0,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_scores_beat_unigram_baseline_on_held_out_texts(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_data, "documents")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    reference = ReferenceModel(train_texts.values())
    rows = records(queries.language_model_scores(spark, sample_data))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] not in train_texts,
            reference.tokens,
        )
        reference.check(row, texts[row["doc_id"]])
    unseen_rows = [
        row for row in rows if texts[row["doc_id"]] not in train_texts.values()
    ]
    assert sum(row["score"] > row["base_score"] for row in unseen_rows) > 0.8 * len(
        unseen_rows
    )

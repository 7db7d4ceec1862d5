"""Tests that the toxicity classifier learns words and phrases, scores full texts, and tunes thresholds on labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, crc32, desc, lit, when

from lootline.llm import queries
from lootline.llm.corpus import read_corpus
from lootline.llm.text_cnn import TextCNN
from lootline.llm.toxicity import (
    drop_toxic,
    apply_thresholds,
    score_toxicity,
    train_classifier,
)
from lootline.sources.literals import create_literal_df
from tests.comparing import records, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    write_corpus,
)

# Made-up insults.
INSULTS = ["grobnik", "grobnikker", "snarvel"]


def generate_labeled_texts(count):
    """Return texts and their labels, with an insult in every fourth text."""
    labels = [int(n % 4 == 0) for n in range(count)]
    return [
        f"{generate_text(n, 20)} {INSULTS[n % 3] * label} {generate_text(-n, 9)}"
        for n, label in enumerate(labels)
    ], labels


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = TextCNN(np.arange(1, 4, dtype=np.uint64))
    labels = np.array([0, 1, 1])
    param_names = ["filters", "filter_biases", "output", "output_bias"]
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(np.float64))
    windows = rng.normal(size=(3, *model.filters.shape))

    def compute_loss():
        scores = model._forward(windows)[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    inputs = [*(getattr(model, name) for name in param_names), windows]
    for weights, gradient in zip(inputs, model.gradients(windows, labels), strict=True):
        perturbation = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_wider_filters_learn_word_order():
    texts = [
        f"{generate_text(n // 2, 3)} {'you fool' if n % 2 else 'fool you'} {generate_text(-(n // 2), 3)}"
        for n in range(900)
    ]
    labels = np.arange(900) % 2
    model = TextCNN.fit(pa.array(texts[:800]), labels[:800], epochs=15)
    assert np.mean((model.predict(pa.array(texts[800:])) > 0.5) == labels[800:]) > 0.95


def test_handles_edge_cases_and_drops_only_toxic_rows(spark):
    texts, labels = generate_labeled_texts(200)
    labels_df = make_labels(spark, [*enumerate(labels), (0, 0), (1, None), (None, 1)])
    classifier = train_classifier(make_documents(spark, texts), labels_df)

    clean_rows = [*enumerate(EDGE_CASE_TEXTS, 1_000), (1_003, "one"), (None, "fine")]
    toxic_rows = [
        (2_000, f"{EDGE_CASE_TEXTS[-1]} SNARVEL!"),
        (2_001, "such grobniks"),
        (None, "snarvel"),
    ]
    docs_df = make_documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs_df, classifier, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == collect_sorted_rows(make_documents(spark, clean_rows).select("doc_id", "text"))


def test_classifier_trained_on_empty_data_flags_nothing(spark):
    classifier = train_classifier(make_documents(spark, []), make_labels(spark, []))
    assert score_toxicity(make_documents(spark, []), classifier).count() == 0
    assert (
        0
        < score_toxicity(make_documents(spark, ["snarvel"]), classifier).first().score
        < 0.1
    )


def test_tunes_threshold_per_language_from_labels(spark):
    cases = [
        ("low", 0.11, 0.32, 10),
        ("high", 0.81, 0.99, 10),
        (None, 0.01, 0.52, 10),
        ("rare", 0.01, 0.32, 9),
    ]
    rows = [
        (lang, (clean_score, toxic_score)[label], label)
        for lang, clean_score, toxic_score, count in cases
        for label in (0, 1) * count
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = create_literal_df(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    rejected_counts_df = (
        apply_thresholds(scored_df.drop("toxic"), scored_df)
        .groupBy("lang", "threshold")
        .agg(count_if("rejected"))
    )
    assert collect_sorted_rows(rejected_counts_df) == [
        (None, 0.5, 10),
        ("high", 0.85, 10),
        ("low", 0.3, 10),
        ("rare", 0.7, 0),
    ]


def test_scores_are_independent_of_held_out_labels_and_language(
    spark, sample_data, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    modified_data = write_corpus(
        tmp_path,
        documents=read_corpus(spark, sample_data)
        .withColumn("lang", lit("xx"))
        .orderBy(desc("doc_id")),
        labels=read_corpus(spark, sample_data, "labels").withColumn(
            "toxic", flipped_label
        ),
    )
    before_df, after_df = (
        queries.toxic_documents(spark, data).select("doc_id", "score")
        for data in (sample_data, modified_data)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_held_out_precision_and_recall(spark, large_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_data, "labels")
    }
    rows = records(queries.toxic_documents(spark, large_data))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    eval_pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = eval_pairs.count((1, 1))
    assert true_positives / (true_positives + eval_pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + eval_pairs.count((0, 1))) > 0.8

"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from lootline.llm.corpus import document_id, texts, sanitize_text, exclude_documents
from lootline.llm.execution import (
    Batches,
    map_batches,
    release_memory,
    materialize,
    rebatch_by_text_size,
)
from lootline.llm.text_cnn import TextCNN
from lootline.operators.balance import detect_hot_groups, ensure_parallelism
from lootline.operators.joins import salted_lookup_join

DEFAULT_THRESHOLD = 0.7
# Per-label limits on the training sample: the number of distinct texts and their total size in bytes.
SAMPLE_TEXTS = 4_000
SAMPLE_BYTES = 10 << 20
# A language needs at least this many examples of each label to get its own threshold.
MIN_CALIBRATION_ROWS = 10

_THRESHOLD_STEPS = 20
_BYTES_PER_BATCH = 4 << 20


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``toxic`` value per labelled ``doc_id``, resolving conflicting labels to 1."""
    non_null_labels = labels.filter(col("toxic").isNotNull()).select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    )
    return non_null_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCNN:
    """Train the classifier on a sample of full texts from ``docs``, using the ``toxic`` column of ``labels``.

    Texts are deduplicated and sampled in hash order, so the sample is independent of storage order. Null labels
    and null ids are ignored, as is any text whose size is at least a quarter of ``sample_bytes``.
    """
    hashed_texts = texts(docs).withColumn("draw", xxhash64("text"))
    labelled = hashed_texts.select(
        "doc_id", "draw", octet_length("text").alias("bytes")
    ).join(_resolve_labels(labels), "doc_id")
    deduplicated = labelled.groupBy("draw", "bytes").agg(F.max("toxic").alias("toxic"))
    candidates = materialize(deduplicated, "labelled_texts").filter(
        col("bytes") < sample_bytes / 4
    )

    label_samples = []
    for label in (0, 1):
        label_sample = (
            candidates.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(sample_texts)
            .toArrow()
        )
        label_samples.append(
            label_sample.filter(
                np.cumsum(label_sample["bytes"].to_numpy()) <= sample_bytes
            )
        )
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(
            pa.concat_tables(label_samples), candidates.schema
        )
    )
    sample = (
        hashed_texts.join(sample_keys, "draw")
        .select("draw", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    classifier = TextCNN.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    )
    release_memory()
    return classifier


def score_toxicity(docs: DataFrame, classifier: TextCNN) -> DataFrame:
    """Return each row's :func:`document_id` as ``doc_id``, its ``lang``, and a toxicity ``score`` from 0 to 1.

    The score depends only on the text, with null treated as empty. The result is materialized because it is reused.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BYTES_PER_BATCH):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model_broadcast.value.predict(batch["text"]))
            )

    rows = docs.select(
        document_id().alias("doc_id"),
        col("lang").cast("string"),
        sanitize_text().alias("text"),
    )
    scores = materialize(
        map_batches(
            ensure_parallelism(rows, ["doc_id"]),
            score_batches,
            "doc_id long, lang string, score double",
        ),
        "toxicity",
    )
    model_broadcast.unpersist()
    return scores


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """For each ``lang`` with enough labels, find the ``threshold`` that misclassifies the fewest labelled rows.

    Thresholds are searched in steps of 0.05, and ties go to the one nearest the default. Null counts as a language.
    """
    step = col("step")
    toxic = col("toxic")
    row_count = col("count")
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("reached")
    histogram = (
        scores.join(_resolve_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "toxic")
        .count()
    )
    grid = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    metrics = grid.groupBy("lang", (step / _THRESHOLD_STEPS).alias("threshold")).agg(
        F.sum(row_count * F.abs((col("reached") >= step).cast("int") - toxic)).alias(
            "errors"
        ),
        least(F.sum(row_count * toxic), F.sum(row_count * (1 - toxic))).alias(
            "scarcer"
        ),
    )
    sort_key = struct(
        "errors", F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_threshold = min_by("threshold", sort_key).alias("threshold")
    return (
        metrics.filter(col("scarcer") >= min_rows).groupBy("lang").agg(best_threshold)
    )


def apply_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each language's ``threshold``, or the default, and flag scores at or above it as ``rejected``."""
    thresholds = materialize(calibrate_thresholds(scores, labels), "thresholds")
    return (
        salted_lookup_join(
            scores, thresholds, ["lang"], detect_hot_groups(scores, ["lang"])
        )
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def drop_toxic(docs: DataFrame, classifier: TextCNN, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is rejected by :func:`apply_thresholds`, preserving all columns."""
    return exclude_documents(
        docs,
        apply_thresholds(score_toxicity(docs, classifier), labels).filter("rejected"),
    )

"""Corpus preprocessing: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Filter stages return the retained rows unchanged, with all their columns.
Null and empty texts are treated as identical and non-toxic, so one is retained and encoded as an empty sequence.
Duplicate rows are kept once. Among duplicate documents, the lowest ``doc_id`` is kept. Empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lootline.llm.corpus import read_corpus
from lootline.llm.decontamination import drop_contaminated
from lootline.llm.encoding import encode
from lootline.llm.exact_duplicates import drop_exact_duplicates
from lootline.llm.execution import materialize
from lootline.llm.near_duplicates import drop_near_duplicates
from lootline.llm.toxicity import drop_toxic, train_classifier
from lootline.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = read_corpus(spark, sf_dir, "labels")
    return drop_toxic(
        docs, train_classifier(read_corpus(spark, sf_dir), labels), labels
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the folder's documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a corpus."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Tests that each corpus pipeline stage drops exactly the documents it targets."""

import pytest

import corpus_pipeline
from lootline.llm import corpus
from lootline.llm.corpus import read_corpus, exclude_documents
from lootline.llm.encoding import decode
from lootline.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    write_corpus,
)

BENCHMARK_TEXT = generate_text("item", 25)


def write_test_corpus(spark, data_dir, rows, labels):
    return write_corpus(
        data_dir,
        documents=make_documents(spark, rows),
        labels=create_literal_df(spark, labels, "doc_id long, toxic int"),
        benchmark=create_literal_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    )


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    clean_rows = [
        *((n, generate_text(n, 120)) for n in range(60)),
        (70, None),
        (71, EDGE_CASE_TEXTS[-1]),
        (None, generate_text("no id", 50)),
    ]
    # "Snarvel" is a made-up insult.
    dropped_by_stage = {
        "toxicity": [
            (n, f"{generate_text(n, 60)} snarvel {generate_text(-n, 60)}")
            for n in range(100, 120)
        ],
        "exact_dedup": [
            (200, generate_text(1, 120).replace(" ", "\n")),
            (201, ""),
            clean_rows[2],
        ],
        "near_dedup": [
            (300, replace_words(generate_text(3, 120), 1, 1)),
            (301, replace_words(EDGE_CASE_TEXTS[-1], 2, 30)),
            (302, " "),
        ],
        "decontamination": [(400, f"{generate_text(400, 80)} {BENCHMARK_TEXT}")],
    }
    remaining_rows = [
        *clean_rows,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    data_dir = write_test_corpus(
        spark,
        tmp_path,
        remaining_rows,
        [(n, int(n >= 100)) for n in [*range(50), *range(100, 115)]],
    )

    docs_df = read_corpus(spark, data_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert collect_sorted_rows(docs_df) == collect_sorted_rows(
            make_documents(spark, remaining_rows)
        ), name
    assert collect_sorted_rows(
        decode(corpus_pipeline.run(spark, data_dir))
    ) == collect_sorted_rows(docs_df.select("doc_id", "text").fillna(""))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_test_corpus(spark, tmp_path, [], [])).count()
        == 0
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_excluded_ids_are_broadcast_only_within_limit(
    spark, setting, monkeypatch, limit
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_df = exclude_documents(
        make_documents(spark, ["a", "b", "c"]), spark.range(2).toDF("doc_id")
    )
    assert collect_sorted_rows(filtered_df.select("text")) == [("c",)]
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(limit)

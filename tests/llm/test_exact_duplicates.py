"""Tests that exact deduplication is equivalent to grouping by whitespace-normalised text."""

import hashlib
import re

import duckdb
import pytest

from lootline.llm import queries
from lootline.llm.exact_duplicates import (
    chunk_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

LONG_TEXT = generate_text(1, 3_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a b",
    "a\tb",
    "a \r\n b",
    " a b",
    "A b",
    "a b",
    LONG_TEXT,
    LONG_TEXT.replace(" ", "\n"),
    LONG_TEXT + "!",
]


def normalise_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_by_text_despite_hash_collisions(spark, hash_bits):
    texts = [normalise_whitespace(text) for text in TEXTS + ["the hot text"] * 30]
    expected = [
        (
            doc_id,
            texts.index(text),
            texts.count(text),
            texts.index(text) == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(
                make_documents(spark, TEXTS + ["the hot text"] * 30), hash_bits
            )
        )
        == expected
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [LONG_TEXT, f"A new start. {LONG_TEXT}", *EDGE_CASE_TEXTS]
    chunks = [
        row.chunks
        for row in chunk_documents(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == [
        normalise_whitespace(text) for text in texts
    ]
    assert len(chunks[0]) > 10 and len(set(chunks[0]) - set(chunks[1])) <= 1


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(
        spark,
        [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "a"), (7, "c")],
    )
    assert collect_sorted_rows(find_exact_duplicates(docs_df).drop("text_sha256")) == [
        (None, None, 2, True),
        (None, None, 2, True),
        (None, 5, 4, False),
        (5, 5, 4, True),
        (5, 5, 4, True),
        (7, 5, 4, False),
        (7, 7, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "b"),
        (5, "a"),
        (7, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_exact_copies_matches_reference_sql_without_python_udfs(spark, sample_data):
    result_df = queries.exact_copies(spark, sample_data)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'"
        )
        assert_results_equal(
            result_df, connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
        )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )

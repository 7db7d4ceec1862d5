"""Helpers for building small test corpora. All words, texts and pages are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lootline.sources.literals import create_literal_df

_SYLLABLES = "ka lo mi ne su ra té bü on ix".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in _SYLLABLES
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address bucket bytes chunks class_id count draw group hash host id ids kept leader page payload row salt score"
    " shard size slot spans text_sha256 threshold toxic unwanted"
).split()


def generate_text(seed, num_words):
    """Generate a random text of ``num_words`` words, split into sentences."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORDS) + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def lowercase_ascii(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two\n",
    "É é 日本語 😀\x00",
    "x" * 70_000,
    generate_text("long", 40_000),
]


def add_conflicting_columns(df):
    """Add columns whose names collide with internal column names or require quoting."""
    return df.select(
        "*", *(lit("other").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def make_documents(spark, rows):
    """Build a multi-partition documents DataFrame with conflicting columns from texts or (id, text) pairs."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs_df = create_literal_df(spark, pairs, "doc_id long, text string").repartition(3)
    null_column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    return add_conflicting_columns(
        docs_df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in null_column_types.items()}
        )
    )


def make_pages(spark, rows):
    """Build a pages DataFrame from (id, URL, HTML) tuples."""
    return add_conflicting_columns(
        create_literal_df(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def read_sample_rows(data_dir, table_name):
    """Read a sample data table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_corpus(data_dir, **tables):
    """Write DataFrames or Arrow tables as Parquet files under ``data_dir`` and return its path."""
    for name, table in tables.items():
        pq.write_table(
            table if isinstance(table, pa.Table) else table.toArrow(),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)

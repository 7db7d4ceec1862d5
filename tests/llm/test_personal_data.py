"""Tests for PII detection with patterns, the semi-Markov CRF, and both. All addresses and numbers are synthetic."""

import hashlib
import itertools
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootline.llm import queries
from lootline.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    predict_spans,
    train_tagger,
)
from lootline.llm.pii_examples import generate_training_lines
from lootline.llm.pii_patterns import KINDS, find_pattern_spans
from lootline.llm.semi_crf import Candidates, SemiCRF
from tests.comparing import records, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, make_documents, read_sample_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@_. -+(é😀٣", "b.c", "1.", "255", "256", "0000", "4111 1111 ", "1111"]


def find_expected_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            invalid_by_kind = {
                "ip": kind == "ip" and max(map(int, match[0].split("."))) > 255,
                "card": not 12 <= len(digits) <= 19 or luhn_sum % 10,
                "phone": not 9 <= len(digits) <= 15,
            }
            if not invalid_by_kind.get(kind):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    return fit_tagger(list(generate_training_lines([*WORDS, "a", "de"], 6_000)))


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert find_pattern_spans(text) == find_expected_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SemiCRF(2)
    spans = [
        (start, length)
        for start in range(5)
        for length in (1, 2, 3)
        if start + length <= 5
    ]
    spans = [span for span in spans if rng.random() < 0.7]
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    model.weights[: len(spans)], model.transitions = rng.normal(
        size=(len(spans), 2)
    ), rng.normal(size=(2, 2))

    labelings = []
    marginals = np.zeros((len(spans), 2))
    transition_counts = np.zeros((2, 2))
    for kinds in itertools.product((None, 0, 1), repeat=len(spans)):
        segments = [
            (n, kind, spans[n][0], sum(spans[n]))
            for n, kind in enumerate(kinds)
            if kind is not None
        ]
        if all(left[3] <= right[2] for left, right in itertools.pairwise(segments)):
            transitions = [
                (left[1], right[1])
                for left, right in itertools.pairwise(segments)
                if left[3] == right[2]
            ]
            score = sum(
                float(model.weights[segment[:2]]) for segment in segments
            ) + sum(model.transitions[t] for t in transitions)
            labelings.append((math.exp(score), [segment[1:] for segment in segments]))
            for matrix, indices in [
                (marginals, [segment[:2] for segment in segments]),
                (transition_counts, transitions),
            ]:
                for index in indices:
                    matrix[index] += math.exp(score)

    normalizer = sum(weight for weight, _ in labelings)
    probabilities, counts = model.expectations(np.zeros(len(spans), int), candidates)
    assert probabilities == pytest.approx(
        marginals / normalizer
    ) and counts == pytest.approx(transition_counts / normalizer)
    assert model.best_segments([candidates]) == max(labelings)[1]


def test_held_out_span_precision_and_recall(tagger):
    lines = list(
        generate_training_lines(
            "these words were never part of training".split(), 1_000, seed=2
        )
    )
    predictions = predict_spans(tagger, [line for line, _ in lines])
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, (_, expected) in zip(predictions, lines, strict=True)
    )
    assert true_positives > 0.98 * sum(
        map(len, predictions)
    ) and true_positives > 0.98 * sum(len(expected) for _, expected in lines)


def test_model_detects_pii_missed_by_patterns(spark, tagger):
    cases = {
        "😀 write to ann.lee@mail.example.": "😀 write to [EMAIL].",
        "or ann [at] mail [dot] example today": "or [EMAIL] today",
        "call (212) 555-0147, please": "call [PHONE], please",
        "from 2001:db8::7 or 192.0.2.1": "from [IP] or [IP]",
        "paid 4111111111111112 4111111111111111 twice": "paid 4111111111111112 [CARD] twice",
        "see +1 (212) 555-0147 192.0.2.133 too": "see [PHONE] [IP] too",
    }
    clean_text = "Version 2.0 of 2024-03-15 10:30:00 cost 1,299.00 (1999-2004),"
    clean_text += " see 300.1.2.3 and page 17 of 4111111111111112."
    masked_df = find_personal_data(
        make_documents(spark, [*cases, clean_text]), tagger, mask=True
    )
    assert [
        text for _, text in collect_sorted_rows(masked_df.select("doc_id", "text"))
    ] == [*cases.values(), clean_text]


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{EDGE_CASE_TEXTS[-1]} a@b.example"
    pathological_texts = ["1" * 9_000 + ".1.1.1", "7, " * 30_000, "@" * 9_000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *pathological_texts]),
        (None, long_text),
        (50, "a@b.example"),
        (50, "a@b.example"),
    ]
    result_df = find_personal_data(make_documents(spark, rows), tagger).cache()
    assert result_df.count() == len(rows)
    expected = [
        (None, "email", len(long_text) - 11, len(long_text), True),
        *[(50, "email", 0, 11, True)] * 2,
    ]
    assert (
        collect_sorted_rows(result_df.selectExpr("doc_id", "inline(spans)")) == expected
    )
    result_df.unpersist()


def test_empty_input_returns_no_rows(spark):
    assert (
        find_personal_data(
            make_documents(spark, []), train_tagger(make_documents(spark, []), lines=50)
        ).count()
        == 0
    )


def test_personal_data_spans_query_on_sample_data(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_data, "documents")
    }
    rows = records(queries.personal_data_spans(spark, sample_data))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    num_docs_with_extra_spans = 0
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_expected_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert set(spans) <= set(row["spans"].split(","))
        num_docs_with_extra_spans += row["spans"] != ",".join(spans)
    assert num_docs_with_extra_spans <= 2

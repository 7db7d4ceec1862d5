"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A semi-Markov CRF detects what they miss: national phone numbers,
obfuscated and non-ASCII addresses, IPv6, and identifiers that run into an adjacent number.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, regexp_extract_all, xxhash64

from lootline.llm.arrays import find_run_starts
from lootline.llm.corpus import texts
from lootline.llm.execution import Batches, map_batches, rebatch_by_text_size
from lootline.llm.pii_examples import generate_training_lines
from lootline.llm.pii_patterns import KINDS, Span, in_text_order, find_pattern_spans
from lootline.llm.pii_segments import ANCHOR_PATTERN, Tokens
from lootline.llm.semi_crf import Candidates, Example, SemiCRF
from lootline.operators.balance import ensure_parallelism

TRAINING_LINES = 6_000
# Limits for sampling filler words for the training lines: number of corpus texts, and words per text.
SAMPLE_TEXTS = 200
SAMPLE_WORDS = 50

_BYTES_PER_BATCH = 2 << 20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_FINDINGS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


def fit_tagger(lines: Sequence[tuple[str, Sequence[Span]]]) -> SemiCRF:
    """Fit the tagger on short annotated lines. Spans that are not candidate segments are ignored."""
    tagger = SemiCRF(len(KINDS))
    tokens = Tokens(line for line, _ in lines)
    candidate_batches = list(tokens.candidates())
    if not candidate_batches:
        return tagger
    candidates = Candidates(*map(np.concatenate, zip(*candidate_batches, strict=True)))
    labels_by_span = {
        (line_index, *span[1:]): KINDS.index(span.kind)
        for line_index, (_, spans) in enumerate(lines)
        for span in spans
    }
    line_indices = tokens.texts[candidates.starts]
    last_tokens = candidates.starts + candidates.lengths - 1
    span_keys = zip(
        line_indices.tolist(),
        tokens.starts[candidates.starts].tolist(),
        tokens.ends[last_tokens].tolist(),
        strict=True,
    )
    labels = np.array([labels_by_span.get(key, -1) for key in span_keys])

    order = np.argsort(line_indices, kind="stable")
    examples = []
    for row_indices in np.split(order, find_run_starts(line_indices[order]))[1:]:
        starts, lengths, features = (column[row_indices] for column in candidates)
        examples.append(
            Example(
                Candidates(starts - starts.min(), lengths, features),
                labels[row_indices],
            )
        )
    tagger.fit(examples)
    return tagger


def train_tagger(
    docs: DataFrame, lines: int = TRAINING_LINES, sample_texts: int = SAMPLE_TEXTS
) -> SemiCRF:
    """Train the tagger on synthetic identifiers inserted among words sampled from ``docs``. No labels are needed."""
    sample = texts(docs).select("text").orderBy(xxhash64("text")).limit(sample_texts)
    words = sample.select(
        explode(
            F.slice(regexp_extract_all("text", lit(r"\p{L}{1,20}"), 0), 1, SAMPLE_WORDS)
        )
    )
    return fit_tagger(
        list(
            generate_training_lines(
                sorted(words.toArrow().column(0).to_pylist()), lines
            )
        )
    )


def predict_spans(tagger: SemiCRF, input_texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans of the highest-scoring labelling of each text."""
    tokens = Tokens(input_texts)
    spans: list[list[Span]] = [[] for _ in input_texts]
    for label, start, end in tagger.best_segments(tokens.candidates()):
        spans[tokens.texts[start]].append(
            Span(KINDS[label], int(tokens.starts[start]), int(tokens.ends[end - 1]))
        )
    return spans


def _merge_spans(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    by_pattern = {
        span: False for span in tagged if not covered[span.start : span.end].all()
    }
    by_pattern |= dict.fromkeys(pattern_spans, True)
    return [(*span, by_pattern[span]) for span in sorted(by_pattern, key=in_text_order)]


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame, tagger: SemiCRF, mask: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order. All pattern matches are kept, and
    model spans are added unless the matches fully cover them. If ``mask`` is set, the result also includes ``text``,
    with each group of overlapping spans replaced by a placeholder for its first kind, such as ``[EMAIL]``. Rows are
    processed independently: null or empty texts have no spans, and null ids and duplicate rows are preserved.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_pii(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BYTES_PER_BATCH):
            # Skip texts without an anchor, since neither the patterns nor the model can match them.
            candidate_texts = pc.if_else(
                pc.match_substring_regex(batch["text"], ANCHOR_PATTERN),
                batch["text"],
                "",
            ).to_pylist()
            spans = list(
                map(
                    _merge_spans,
                    candidate_texts,
                    predict_spans(broadcast_tagger.value, candidate_texts),
                )
            )
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
            if mask:
                columns["text"] = pa.array(
                    map(_mask_spans, batch["text"].to_pylist(), spans), pa.string()
                )
            yield pa.record_batch(columns)

    return map_batches(
        ensure_parallelism(texts(docs), ["doc_id"]),
        detect_pii,
        f"{_FINDINGS_SCHEMA}, text string" if mask else _FINDINGS_SCHEMA,
    )

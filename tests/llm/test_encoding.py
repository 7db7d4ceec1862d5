"""Tests that streaming Viterbi encoding matches SentencePiece's token IDs and decodes back to the input text."""

import os
import random
from array import array
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lootline.llm import queries
from lootline.llm.encoding import DEFAULT_MODEL, decode, encode
from lootline.llm.viterbi import PieceModel, ViterbiStream
from lootline.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = st.sampled_from(
    [
        "a",
        "aa",
        " ",
        " " * 17,
        "\n",
        "the",
        "ing",
        "é",
        "=",
        "--",
        "日本",
        "😀",
        "12",
        "<s>",
    ]
)
TEXTS = st.lists(FRAGMENTS, max_size=80).map("".join) | st.text().filter(
    lambda text: "▁" not in text
)


@pytest.fixture(scope="module")
def serialised():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(
    scope="module",
    params=["bpe", "unigram", "bpe, normalising", "unigram, normalising, no bytes"],
)
def both(request, serialised):
    """Provide a PieceModel and its SentencePiece reference. Unigram variants reuse the pieces with random scores."""
    model = ModelProto.FromString(serialised)
    rng = random.Random(1)
    if "normalising" in request.param:
        rules = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            rules.normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = True
    if "no bytes" in request.param:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3 : 3 + 256]
    if "unigram" in request.param:
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            # Multiples of 1/16 keep SentencePiece's score sums exact in single precision.
            piece.score = -rng.randrange(16, 256) / 16
    return PieceModel(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_sentencepiece(both, text):
    assert array("i", both[0].encode(text)).tolist() == both[1].encode(text)


def test_stream_emits_tokens_incrementally_with_bounded_buffer(both):
    (model, processor), text = both, generate_text(1, 5_000).replace(" ", "").replace(
        ".", ""
    )
    stream = ViterbiStream(model)
    ids = []
    max_pending = 0
    for start in range(0, len(text) + 1, 7):
        ids += stream.feed(f" {text}"[start : start + 7])
        max_pending = max(max_pending, stream.pending)
    assert ids + stream.finish() == processor.encode(text)
    assert max_pending <= 3 * model.longest


def test_flags_texts_changed_by_lossy_model(spark, serialised, tmp_path):
    model = ModelProto.FromString(serialised)
    path = tmp_path / "lossy.model"
    model.normalizer_spec.remove_extra_whitespaces = True
    path.write_bytes(model.SerializeToString())
    encoded_df = encode(make_documents(spark, ["a b", " a  b ", "  ", None]), str(path))
    assert collect_sorted_rows(encoded_df.select("doc_id", "lossless")) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    assert collect_sorted_rows(decode(encoded_df, str(path))) == [
        (0, "a b"),
        (1, "a b"),
        (2, ""),
        (3, ""),
    ]


def test_rejects_unsupported_models(serialised):
    user_symbol_model = ModelProto.FromString(serialised)
    suffix_model = ModelProto.FromString(serialised)
    user_symbol_model.pieces.add(
        piece="<sep>", type=ModelProto.SentencePiece.USER_DEFINED
    )
    suffix_model.trainer_spec.treat_whitespace_as_suffix = True
    for model in (user_symbol_model, suffix_model):
        with pytest.raises(ValueError, match="the model must"):
            PieceModel(model.SerializeToString())


def test_edge_case_documents_round_trip(spark):
    docs_df = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "  a▁b ")]
    )
    encoded_df = encode(docs_df).cache()
    assert collect_sorted_rows(decode(encoded_df)) == collect_sorted_rows(
        docs_df.select("doc_id", "text").fillna("")
    )
    assert encoded_df.filter("NOT lossless OR n_tokens <> size(ids)").isEmpty()
    assert collect_sorted_rows(encoded_df.filter("n_tokens = 0").select("doc_id")) == [
        (0,),
        (1,),
    ]
    encoded_df.unpersist()


def test_decode_handles_nulls_control_tokens_and_invalid_bytes(spark, serialised):
    processor = SentencePieceProcessor(model_proto=serialised)
    ids_with_bos_eos = [
        processor.bos_id(),
        *processor.encode("a b"),
        None,
        processor.eos_id(),
    ]
    rows = [(1, None), (2, ids_with_bos_eos), (3, [processor.piece_to_id("<0xFF>")])]
    assert collect_sorted_rows(
        decode(create_literal_df(spark, rows, "doc_id long, ids array<int>"))
    ) == [(1, ""), (2, "a b"), (3, "�")]


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(make_documents(spark, []))).count() == 0


def test_piece_ids_match_sentencepiece_on_sample_data(spark, sample_data, serialised):
    processor = SentencePieceProcessor(model_proto=serialised)
    expected = [
        (row["doc_id"], processor.encode(row["text"]), True)
        for row in read_sample_rows(sample_data, "documents")
    ]
    assert collect_sorted_rows(
        queries.piece_ids(spark, sample_data).drop("n_tokens")
    ) == sorted(expected)

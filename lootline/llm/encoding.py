"""Encode documents to SentencePiece token ids and decode them, row by row and without a shuffle."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col

from lootline.llm.arrays import lengths_to_offsets
from lootline.llm.corpus import texts
from lootline.llm.execution import (
    Batches,
    get_worker_cached,
    map_batches,
    slice_by_size,
    rebatch_by_text_size,
)
from lootline.llm.viterbi import PieceModel
from lootline.operators.balance import ensure_parallelism

DEFAULT_MODEL = "piece_bpe_32k.model"

_BYTES_PER_BATCH = 1 << 20


class _Codec:
    """SentencePiece codec for Arrow arrays. Repeated words are cached, so reusing an instance is faster."""

    def __init__(self, model_bytes: bytes):
        self._model = PieceModel(model_bytes)
        self._surfaces = pa.array(self._model.surfaces, pa.binary())

    def encode(self, strings: pa.Array) -> pa.ListArray:
        encoded = [self._model.encode(text) for text in strings.to_pylist()]
        offsets = lengths_to_offsets(
            np.array([len(ids) // 4 for ids in encoded])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        pieces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(ids.flatten())
        )
        prefix = self._model.prefix.encode()
        return pa.array(
            [
                text.removeprefix(prefix)
                for text in pc.binary_join(pieces, b"").to_pylist()
            ],
            pa.binary(),
        )


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return spark.sparkContext.broadcast(Path(model_path).read_bytes())


def encode(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding the ids reproduces the text. Null or empty text yields no ids, and no BOS or EOS
    token is added. Rows are processed independently, so duplicates and null ``doc_id`` values are preserved. The
    model file is read on the driver and defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """
    model = _broadcast_model(docs_df.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Batches:
        codec = get_worker_cached(_Codec, model.value)
        for batch in rebatch_by_text_size(batches, _BYTES_PER_BATCH):
            ids = codec.encode(batch["text"])
            lossless = pc.equal(codec.decode(ids), batch["text"].cast(pa.binary()))
            lengths = pc.list_value_length(ids).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": lengths,
                    "lossless": lossless,
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    return map_batches(
        ensure_parallelism(texts(docs_df), ["doc_id"]), encode_batches, schema
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null arrays, null ids and control ids produce no text, and invalid UTF-8 bytes become replacement characters.
    An out-of-vocabulary id raises an error.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Batches:
        codec = get_worker_cached(_Codec, model.value)
        for batch in batches:
            for rows in slice_by_size(
                pc.list_value_length(batch["ids"]).to_numpy() + 1, _BYTES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": codec.decode(batch["ids"][rows]),
                    }
                )

    ids = coalesce(array_compact(col("ids").cast("array<int>")), array())
    decoded_df = map_batches(
        encoded_df.select(col("doc_id").cast("long"), ids.alias("ids")),
        decode_batches,
        "doc_id long, text binary",
    )
    return texts(decoded_df)

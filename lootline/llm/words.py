"""Tokenize batches of text without allocating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lootline.llm.arrays import lengths_to_offsets

# NumPy also uses the system allocator, so it can reuse the memory freed during tokenization.
_POOL = pa.system_memory_pool()


def _build_translation_table(separator: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps bytes matching ``separator`` to a space."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


BY_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
BY_PUNCTUATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """Dictionary-encoded words: flattened ``codes`` into a ``vocabulary``, with each text's word count in ``lengths``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split non-null texts into lowercase words using ``BY_SPACE`` or ``BY_PUNCTUATION``."""
    # After trimming, only an empty text can produce an empty token.
    texts = pc.ascii_trim_whitespace(
        _folded(texts.cast(pa.large_string()), translation_table), memory_pool=_POOL
    )
    has_words = pc.binary_length(texts).to_numpy() > 0
    texts = pc.filter(texts, has_words, memory_pool=_POOL)
    word_lists = pc.ascii_split_whitespace(texts, memory_pool=_POOL)
    lengths = np.zeros(len(has_words), np.int64)
    lengths[has_words] = pc.list_value_length(word_lists).to_numpy()
    encoded = pc.dictionary_encode(word_lists.flatten(), memory_pool=_POOL)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def _folded(
    texts: pa.LargeStringArray, translation_table: bytes
) -> pa.LargeStringArray:
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    translated = (
        content[offsets[0] : offsets[-1]].to_pybytes().translate(translation_table)
        if content
        else b""
    )
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(translated)
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pad_sequences(
    values: np.ndarray, lengths: np.ndarray, padding: np.ndarray | int, fill_value: int
) -> np.ndarray:
    """Insert ``padding`` copies of ``fill_value`` after each sequence in the flattened ``values``."""
    return np.insert(
        values, np.repeat(lengths_to_offsets(lengths)[1:], padding), fill_value
    )

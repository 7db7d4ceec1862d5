"""Generate candidate PII segments and extract their segment-level features.

A candidate has at most ``MAX_TOKENS`` tokens and ``MAX_CHARACTERS`` characters, stays within one line, and contains
an anchor (a digit or an at sign). Only the text around anchors therefore needs to be tokenised.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from lootline.llm.arrays import hash_to_bucket, hash_rows
from lootline.llm.pii_patterns import is_octet, luhn_sum
from lootline.llm.semi_crf import NUM_FEATURE_BUCKETS, Candidates

MAX_TOKENS = 16
MAX_CHARACTERS = 80
ANCHOR_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]"

_ANCHOR_RE = re.compile(ANCHOR_PATTERN)
_TOKEN_RE = re.compile(r"(\s*+)([^\W_]+|(?i:[\[(](?:at|dot)[\])])|\S)|\s+")
_CONTEXT_CHARACTERS = MAX_CHARACTERS + 40
_CONTEXT_TOKENS = 2
_STARTS_PER_BATCH = 1 << 13
_TOUCHING, _SPACE, _LINE_BREAK = range(3)

# Spelled-out symbols used in obfuscated email addresses.
_OBFUSCATED_SYMBOLS = {"[at]": "@", "(at)": "@", "[dot]": ".", "(dot)": "."}


class _TokenFeatures(NamedTuple):
    word: int
    shape: int
    outline: int
    digits: int
    letters: int
    luhn: int
    shifted_luhn: int
    large: bool
    anchor: bool
    opens: bool
    closes: bool


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    word = _OBFUSCATED_SYMBOLS.get(token.lower(), token.lower())
    digits = word if word.isascii() and word.isdigit() else ""
    if digits:
        shape, coarse_shape = f"number {len(word)}", "number"
    elif word.isalnum():
        shape, coarse_shape = (
            "hex" if re.fullmatch("[0-9a-f]{1,4}", word) else "word"
        ), "word"
    else:
        shape = coarse_shape = word
    return _TokenFeatures(
        *(
            zlib.crc32(feature.encode())
            for feature in (digits[:1] or word, shape, coarse_shape)
        ),
        digits=len(digits),
        letters=coarse_shape == "word",
        luhn=luhn_sum(digits),
        shifted_luhn=luhn_sum(digits, doubling_last=True),
        large=not is_octet(digits) or shape == "word",
        anchor=bool(_ANCHOR_RE.search(word)),
        opens=word.isalnum() or word in "+(",
        closes=word.isalnum(),
    )


def find_context_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint ``(start, end)`` windows covering all candidates in ``text`` and their context."""
    start = end = 0
    for anchor in _ANCHOR_RE.finditer(text):
        if anchor.start() - _CONTEXT_CHARACTERS > end:
            if end:
                yield start, end
            start = anchor.start() - _CONTEXT_CHARACTERS
        end = anchor.end() + _CONTEXT_CHARACTERS
    if end:
        yield start, min(end, len(text))


class Tokens:
    """Tokens from the context windows of multiple texts, flattened into one sequence with padding between windows."""

    def __init__(self, texts: Iterable[str]):
        table = np.fromiter(
            self._rows(texts), np.dtype((np.uint32, 4 + len(_TokenFeatures._fields)))
        )
        self.texts, self.starts, self.ends, self._gaps, *feature_columns = table.T
        self._token = _TokenFeatures(*feature_columns)

    @staticmethod
    def _rows(texts: Iterable[str]) -> Iterator[tuple]:
        padding = [
            (0, 0, 0, _LINE_BREAK, *_extract_token_features("\n"))
        ] * _CONTEXT_TOKENS
        yield from padding
        for text_index, text in enumerate(texts):
            for start, end in find_context_windows(text):
                for token in _TOKEN_RE.finditer(text, start, end):
                    if token[2]:
                        gap = (
                            _LINE_BREAK
                            if "\n" in token[1] or token.start() == start
                            else bool(token[1])
                        )
                        yield text_index, *token.span(2), gap, *_extract_token_features(
                            token[2][: MAX_CHARACTERS + 1]
                        )
                yield from padding

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidate segments in batches of bounded size."""
        start_indices = np.flatnonzero(self._token.opens)
        for offset in range(0, len(start_indices), _STARTS_PER_BATCH):
            yield Candidates(
                *map(
                    np.concatenate,
                    zip(
                        *self._grown(start_indices[offset : offset + _STARTS_PER_BATCH])
                    ),
                )
            )

    def _grown(self, first: np.ndarray) -> Iterator[Candidates]:
        """Extend segments one token at a time, updating running aggregates and yielding candidates of each length."""
        token = self._token
        aggregates = np.zeros((9, len(first)), np.uint64)
        for length in range(1, MAX_TOKENS + 1):
            last = first + length - 1
            gap = self._gaps[last] * (length > 1)
            is_valid = (gap != _LINE_BREAK) & (
                self.ends[last] - self.starts[first] <= MAX_CHARACTERS
            )
            first = first[is_valid]
            last = last[is_valid]
            gap = gap[is_valid]
            aggregates = aggregates[:, is_valid]
            (
                shape,
                coarse_shape,
                punctuation,
                num_digits,
                num_words,
                num_spaces,
                luhn,
                has_non_octet,
                has_anchor,
            ) = aggregates
            shape[:] = hash_rows(shape, gap + token.shape[last])
            coarse_shape[:] = hash_rows(coarse_shape, gap + token.outline[last])
            punctuation[:] = hash_rows(
                punctuation, gap + token.outline[last] * (1 - token.closes[last])
            )
            num_digits += token.digits[last]
            num_words += token.letters[last]
            num_spaces += gap
            has_non_octet |= token.large[last]
            has_anchor |= token.anchor[last]
            # The low 32 bits hold the current Luhn sum; the high 32 bits hold the sum if one more digit follows.
            luhn[:] = np.where(token.digits[last] % 2, luhn << 32 | luhn >> 32, luhn)
            luhn += token.luhn[last] | token.shifted_luhn[last].astype(np.uint64) << 32

            candidate_indices = np.flatnonzero(has_anchor & token.closes[last])
            features = self._features(
                first[candidate_indices],
                last[candidate_indices],
                *aggregates[:-1, candidate_indices],
            )
            yield Candidates(
                first[candidate_indices],
                np.full(len(candidate_indices), length),
                features,
            )

    def _features(
        self, first: np.ndarray, last: np.ndarray, *aggregates: np.ndarray
    ) -> np.ndarray:
        (
            shape,
            coarse_shape,
            punctuation,
            num_digits,
            num_words,
            num_spaces,
            luhn,
            has_non_octet,
        ) = aggregates
        token = self._token
        numeric_length = np.where(num_words > 0, 0, np.minimum(num_digits, 21))
        is_luhn_valid = ((luhn & 0xFFFFFFFF) % 10 == 0) & (numeric_length >= 12)
        templates = [
            [np.zeros_like(first)],
            [shape],
            [coarse_shape],
            [punctuation],
            [punctuation, has_non_octet],
            [shape, is_luhn_valid],
            [numeric_length, is_luhn_valid],
            [numeric_length, token.word[first] * (numeric_length > 0), first == last],
            [np.minimum(num_words, 3), np.minimum(num_spaces, 5)],
            [self._edge(first, -1), num_words > 0],
            [self._edge(last, 1), num_words > 0],
            [token.word[first - 2 + token.closes[first - 1]], numeric_length // 4],
        ]
        feature_buckets = [
            hash_to_bucket(
                hash_rows(np.full(1, template_id), *parts), NUM_FEATURE_BUCKETS
            )
            for template_id, parts in enumerate(templates)
        ]
        return np.column_stack(feature_buckets).astype(np.int32)

    def _edge(self, indices: np.ndarray, step: int) -> np.ndarray:
        """Hash the coarse shapes of up to two tokens that adjoin a segment boundary without whitespace."""
        first_adjacent = self._gaps[indices + max(step, 0)] == _TOUCHING
        second_adjacent = first_adjacent & (
            self._gaps[indices + step + max(step, 0)] == _TOUCHING
        )
        return hash_rows(
            self._token.outline[indices + step] * first_adjacent,
            self._token.closes[indices + 2 * step] * second_adjacent,
        )

"""Tokenise text with a SentencePiece model using streaming Viterbi search.

In a unigram model, a piece's score is its log probability. A BPE model has merge priorities instead, but a sequence
of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text (Berglund
and van der Merwe, NCMA 2023). A BPE piece therefore scores 0 after a compatible piece and minus infinity after any
other, so the only path with a finite score is the model's own encoding.
"""

import math
import re
import string
from array import array
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

_PIECE = ModelProto.SentencePiece
_SPACE_MARK = "▁"
# Start-of-text sentinel. During search, an out-of-vocabulary character's id is the complement of its code point.
_START = ~0x110000
_PAIR_BASE = 1 << 24
_MAX_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48


class _BoundedCache(dict):
    """A memoisation cache. When full it evicts the newest half, since frequent keys tend to appear first."""

    def __init__(
        self, function: Callable, should_cache: Callable[[Hashable], bool] = bool
    ):
        self._function = function
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_SIZE:
            for _ in range(_MAX_CACHE_SIZE // 2):
                self.popitem()
        if self._worth_keeping(key):
            self[key] = value
        return value


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenisation regex. No piece crosses a match boundary, so matches can be encoded independently."""
    bigrams = {pair for piece in pieces for pair in pairwise(piece.lstrip(" "))}
    if any(" " in pair for pair in bigrams):
        return re.compile(r"(?s).+")
    symbols = set(string.punctuation + string.digits + "\t\r\n")
    while (
        adjacent_chars := {
            character
            for pair in bigrams
            if not symbols.isdisjoint(pair)
            for character in pair
        }
        - symbols
    ):
        symbols |= adjacent_chars
    char_class = re.escape("".join(sorted(symbols)))
    return re.compile(f" *+[^ {char_class}]++| *+[{char_class}]++| +")


class PieceModel:
    """A BPE or unigram SentencePiece model. It is lossless if it has byte fallback and does not normalise text.

    Token ids match the SentencePiece library, with one exception: a lossless model encodes U+2581 as bytes so that
    every text round-trips, whereas the library would turn it into a space. Without byte fallback, consecutive
    unknown characters collapse into one unknown id.
    """

    def __init__(self, serialised: bytes):
        model = ModelProto.FromString(serialised)
        normalizer_spec = model.normalizer_spec
        trainer_spec = model.trainer_spec
        piece_types = [piece.type for piece in model.pieces]
        if (
            trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or _PIECE.USER_DEFINED in piece_types
        ):
            raise ValueError(
                "the model must be a BPE or unigram model without user-defined symbols"
            )
        if trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must put spaces ahead of words, not after them")
        is_lossless = trainer_spec.byte_fallback and not (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normalise = (
            None
            if is_lossless
            else SentencePieceProcessor(model_proto=serialised).normalize
        )
        self._unknown_id = (
            None if trainer_spec.byte_fallback else piece_types.index(_PIECE.UNKNOWN)
        )
        self._texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self._merges = trainer_spec.model_type == TrainerSpec.BPE
        self.prefix = " " if normalizer_spec.add_dummy_prefix else ""
        self.surfaces: list[bytes] = []
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        for piece_id, (piece, text) in enumerate(
            zip(model.pieces, self._texts, strict=True)
        ):
            if piece.type == _PIECE.NORMAL:
                self._ids[text], self._scores[text] = piece_id, piece.score
                self.surfaces.append(text.encode())
            elif piece.type == _PIECE.BYTE:
                self.surfaces.append(bytes.fromhex(piece.piece[3:5]))
                self._byte_ids[self.surfaces[-1][0]] = piece_id
            else:
                self.surfaces.append(
                    trainer_spec.unk_surface.encode()
                    if piece.type == _PIECE.UNKNOWN
                    else b""
                )

        self.longest = max(map(len, self._ids))
        self._unknown_score = min(self._scores.values()) - 10
        self._beginnings = {
            text[:length] for text in self._ids for length in range(len(text))
        }
        self._word = _word_pattern(self._ids)

        self.steps = _BoundedCache(self._step)
        self.gains = _BoundedCache(self._gain)
        self._encoded = _BoundedCache(
            self._encode_word, lambda word: len(word) <= _MAX_CACHED_WORD_LENGTH
        )

    def _step(self, window: str) -> tuple[str, tuple[tuple[int, int, int], ...]]:
        """Return the longest suffix of ``window`` that is a proper prefix of a piece, and all pieces matching a suffix.

        Each match is (id, negative offset to its start, base key). Base key plus previous id is the key in ``gains``.
        """
        suffixes = [window[start:] for start in range(len(window) + 1)]
        back_offsets = {
            self._ids.get(suffix, ~ord(suffix[0])): -len(suffix)
            for suffix in suffixes
            if suffix in self._ids or len(suffix) == 1
        }
        matches = tuple(
            (piece_id, back_offset, piece_id * _PAIR_BASE - _START)
            for piece_id, back_offset in back_offsets.items()
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            matches,
        )

    def _text(self, piece_id: int) -> str:
        return (
            self._texts[piece_id]
            if piece_id >= 0
            else "" if piece_id == _START else chr(~piece_id)
        )

    def _gain(self, pair_key: int) -> float:
        """Return the score of a piece given the previous piece."""
        prev_piece = self._text(pair_key % _PAIR_BASE + _START)
        piece = self._text(pair_key // _PAIR_BASE)
        if not self._merges:
            return self._scores.get(piece, self._unknown_score)
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best = priorities.index(max(priorities))
            if priorities[best] == -math.inf:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return 0.0 if parts[-1] == piece else -math.inf

    def spelt(self, piece_id: int) -> list[int]:
        """Return the byte ids of an out-of-vocabulary character, or the unknown id if byte fallback is disabled."""
        if self._unknown_id is not None:
            return [self._unknown_id]
        return [self._byte_ids[byte] for byte in self._text(piece_id).encode()]

    def _encode_word(self, word: str) -> bytes:
        stream = ViterbiStream(self)
        return array("i", stream.feed(word) + stream.finish()).tobytes()

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as token ids, packed as 32-bit integers. An empty text produces no ids."""
        text = (
            self._normalise(text).replace(_SPACE_MARK, " ")
            if self._normalise
            else text and self.prefix + text
        )
        encoded = b"".join(map(self._encoded.__getitem__, self._word.findall(text)))
        if self._unknown_id is None:
            return encoded
        ids = np.frombuffer(encoded, np.int32)
        return ids[
            (ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)
        ].tobytes()


class ViterbiStream:
    """An incremental encoder that emits token ids once further input can no longer change them.

    Only a trailing window shorter than the longest piece can still be extended. Once the best paths to all its
    boundaries converge at one earlier boundary, everything before that is committed and dropped from the buffer.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._window = ""
        # Best path to each boundary since the last commit, as (score, last piece id, offset to the previous boundary).
        self._paths = [(0.0, _START, 0)]
        self._next_commit = 2 * model.longest

    @property
    def pending(self) -> int:
        """The number of uncommitted characters."""
        return len(self._paths) - 1

    def feed(self, text: str) -> list[int]:
        """Consume a chunk of text and return the newly committed token ids."""
        committed, stride = [], self._model.longest
        for start in range(0, len(text), stride):
            self._extend(text[start : start + stride])
            if len(self._paths) > self._next_commit:
                committed += self._commit(self._convergence())
                self._next_commit = 2 * max(stride, self.pending)
        return committed

    def finish(self) -> list[int]:
        """Flush the stream at the end of a text and return the remaining token ids."""
        ids = self._commit(self.pending)
        self._window, self._paths = "", [(0.0, _START, 0)]
        return ids

    def _extend(self, text: str) -> None:
        steps = self._model.steps
        gains = self._model.gains
        paths = self._paths
        window = self._window
        neg_inf = -math.inf
        for character in text:
            window, matches = steps[window + character]
            best_score = neg_inf
            for piece_id, back_offset, base_key in matches:
                score, prev_id, _ = paths[back_offset]
                score += gains[base_key + prev_id]
                if score > best_score:
                    best_score = score
                    best_path = (score, piece_id, back_offset)
                    if not score:
                        break
            paths.append(best_path)
        self._window = window

    def _convergence(self) -> int:
        """Return the last boundary shared by the best paths to all boundaries in the window."""
        frontier = set(range(self.pending - len(self._window), self.pending + 1))
        while len(frontier) > 1:
            frontier.remove(latest := max(frontier))
            frontier.add(latest + self._paths[latest][2])
        return frontier.pop()

    def _commit(self, boundary: int) -> list[int]:
        ids, paths, pos = [], self._paths, boundary
        while pos:
            _, piece_id, back_offset = paths[pos]
            if piece_id >= 0:
                ids.append(piece_id)
            else:
                ids.extend(reversed(self._model.spelt(piece_id)))
            pos += back_offset
        del paths[:boundary]
        return ids[::-1]

"""Compressed integer sequences that support vectorized lookups without decompression.

Each sequence is encoded as a single array of 64-bit words, so it can be memory-mapped.
"""

import numpy as np

from lootline.llm.arrays import lengths_to_offsets, find_run_starts

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup tables giving the positions of each byte value's set bits, in ascending order.
_BYTE_BITS_TABLE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE_TABLE = np.argsort(1 - _BYTE_BITS_TABLE, axis=1, kind="stable").ravel()


class PackedIntegers:
    """Bit-packed integers, stored as offsets from their minimum at the smallest width that fits."""

    def __init__(self, encoded: np.ndarray):
        self._least, self._width = encoded[:2].view(np.int64).tolist()
        self._words = encoded[2:]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        values = (values - min_value).astype(np.uint64)
        width = int(values.max(initial=0)).bit_length()
        bit_offsets = np.arange(len(values)) * width
        word_indices = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        run_starts = find_run_starts(word_indices)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        words[word_indices[run_starts]] = np.bitwise_or.reduceat(
            values << shift, run_starts
        )
        words[word_indices[run_starts] + 1] |= np.bitwise_or.reduceat(
            values >> 1 >> (63 - shift), run_starts
        )
        return np.concatenate([np.array([min_value, width]).view(np.uint64), words])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_indices = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = self._words.take(word_indices) >> shift | self._words[1:].take(
            word_indices
        ) << 1 << (63 - shift)
        return (bits & np.uint64((1 << self._width) - 1)).view(np.int64) + self._least


class _SelectIndex:
    """Select index that locates the n-th one or n-th zero in a bit vector (Vigna, WEA 2008)."""

    def __init__(self, words: np.ndarray, zeros: bool):
        self._words = words
        self._flip = ~np.uint64(0) if zeros else np.uint64(0)
        self._before = lengths_to_offsets(np.bitwise_count(words ^ self._flip))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        bits = self._words.take(word_indices) ^ self._flip
        rank_in_word = (ranks - self._before.take(word_indices)).view(np.uint64)
        prefix_counts = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shift = (
            np.bitwise_count(
                ((rank_in_word * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts)
                & _BYTE_MSB_MASK
            )
            << 3
        )
        table_indices = (bits >> shift & 0xFF) << 3 | rank_in_word - (
            prefix_counts << 8 >> shift & 0xFF
        )
        return (
            (word_indices << 6)
            + shift
            + _SELECT_IN_BYTE_TABLE.take(table_indices.view(np.int64))
        )


class EliasFano:
    """Elias-Fano encoding of n ascending integers below u, using about 2 + log2(u / n) bits each.

    Low bits are bit-packed. High bits are unary-coded: a zero starts the bucket for each possible high part,
    followed by a one for every value in that bucket.
    """

    def __init__(self, encoded: np.ndarray):
        self._low_width, self._last, num_high_words = encoded[:3].tolist()
        high_words = encoded[3 : 3 + num_high_words]
        self._ones = _SelectIndex(high_words, zeros=False)
        self._zeros = _SelectIndex(high_words, zeros=True)
        self._lows = PackedIntegers(encoded[3 + num_high_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(len(values), 1)).bit_length() - 1)
        bits = np.zeros(
            -(-((max_value >> low_width) + len(values) + 3) // 64) * 64, bool
        )
        bits[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        high_words = np.packbits(bits, bitorder="little").view(np.uint64)
        header = np.array([low_width, max_value, len(high_words)], np.uint64)
        return np.concatenate(
            [header, high_words, PackedIntegers.encode(values & ((1 << low_width) - 1))]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones(indices) - indices - 1) << self._low_width | self._lows[
            indices
        ]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        targets = np.minimum(targets, self._last + 1)
        high = targets >> self._low_width
        low = targets & ((1 << self._low_width) - 1)
        begin = self._zeros(high) - high
        end = self._zeros(high + 1) - high - 1
        # Binary search the bucket of values that share the target's high bits.
        active = np.flatnonzero(begin < end)
        first, size, target_low = (
            begin.take(active),
            (end - begin).take(active),
            low.take(active),
        )
        while len(active):
            half = size >> 1
            first += (self._lows[first + half] < target_low) * (size - half)
            begin[active], remaining = first, np.flatnonzero(size > 1)
            active, first, size, target_low = (
                array.take(remaining) for array in (active, first, half, target_low)
            )
        return begin, (begin < end) & (self._lows[begin] == low)

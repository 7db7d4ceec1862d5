"""NumPy helpers for hashing, run detection and ragged ranges."""

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each row of the given integer columns."""
    state = np.uint64(len(columns))
    for column in columns:
        state = state + column.astype(np.uint64)
        state ^= state >> np.uint64(30)
        state *= _MIX_1
        state ^= state >> np.uint64(27)
        state *= _MIX_2
    return state ^ (state >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_buckets`` equal-width buckets."""
    return (
        ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(num_buckets))
        >> np.uint64(32)
    ).view(np.int64)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_key(keys: list[np.ndarray], values: list[np.ndarray]) -> list[np.ndarray]:
    """Group by ``keys`` and sum ``values``. Return the key columns followed by the sums, sorted by key."""
    order = argsort_rows(*keys)
    keys = [key.take(order) for key in keys]
    starts = find_run_starts(*keys)
    return [key.take(starts) for key in keys] + [
        np.add.reduceat(value.take(order), starts) for value in values
    ]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of 64-bit columns. Packing ranks into one key is faster than ``np.lexsort``."""
    key, key_bits = columns[0], 64
    for column in map(_compress_sort_key, columns[1:]):
        column_bits = int(column.max(initial=0)).bit_length()
        if key_bits + column_bits > 63:
            key = _compress_sort_key(key)
            key_bits = int(key.max(initial=0)).bit_length()
        key = key << column_bits | column
        key_bits = key_bits + column_bits
    return np.argsort(key)


def _compress_sort_key(column: np.ndarray) -> np.ndarray:
    """Map a column to order-preserving integers of at most 31 bits. Assumes fewer than 2^30 values."""
    if column.min(initial=0) < 0:
        return np.unique(column, return_inverse=True)[1]
    large_indices = np.flatnonzero(column >= 1 << 30)
    compressed = column.astype(np.int64)
    compressed[large_indices] = 0
    compressed[large_indices] = (
        np.unique(column[large_indices], return_inverse=True)[1]
        + compressed.max(initial=0)
        + 1
    )
    return compressed


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)

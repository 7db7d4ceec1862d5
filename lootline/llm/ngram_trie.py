"""A memory-mapped n-gram trie with levels encoded as Elias-Fano sequences (Pibiri and Venturini, SIGIR 2017).

Each level stores its nodes grouped by parent. ``pointers`` holds the start offset of each parent's children.
``words`` holds each child's word id plus a base, the last entry before its sibling group, which makes the level one
monotonically increasing sequence. A child can then be found by a successor search relative to its context's base.
"""

import mmap
import posixpath
import uuid
from collections.abc import Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from lootline.llm.arrays import lengths_to_offsets, find_run_starts
from lootline.llm.elias_fano import EliasFano, PackedIntegers

# Word ids at or above this offset are sparse (e.g. hashes). Each trie remaps the ones it contains to dense local ids.
SPARSE_ID_OFFSET = 1 << 61


def find_nodes_by_level(paths: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return, for each level, the index of the first path through each node. The paths must be sorted."""
    return [find_run_starts(*paths[: depth + 1]) for depth in range(len(paths))]


def encode_trie(
    paths: Sequence[np.ndarray], values: Sequence[np.ndarray], counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode sorted, distinct paths as trie arrays, along with each level's ``values`` and the root ``counts``."""
    nodes = find_nodes_by_level(paths)
    word_ids = np.concatenate(
        [path[starts] for path, starts in zip(paths, nodes, strict=True)]
    )
    is_sparse = word_ids >= SPARSE_ID_OFFSET
    num_dense_ids = word_ids[~is_sparse].max(initial=-1) + 1
    sparse_ids, sparse_ranks = np.unique(word_ids[is_sparse], return_inverse=True)
    word_ids[is_sparse] = num_dense_ids + sparse_ranks
    arrays = {
        "shape": np.array([len(paths), num_dense_ids], np.uint64),
        "sparse": EliasFano.encode(sparse_ids - SPARSE_ID_OFFSET),
        "counts": EliasFano.encode(lengths_to_offsets(counts)),
    }
    parent_starts = np.zeros(1, np.int64)
    for depth, starts in enumerate(nodes):
        level_ids = word_ids[: len(starts)] + 1
        word_ids = word_ids[len(starts) :]
        pointers = np.append(np.searchsorted(starts, parent_starts), len(starts))
        bases = lengths_to_offsets(level_ids[pointers[1:-1] - 1])
        arrays[f"pointers{depth}"] = EliasFano.encode(pointers)
        arrays[f"words{depth}"] = EliasFano.encode(
            np.append(0, level_ids + np.repeat(bases, np.diff(pointers)))
        )
        arrays[f"values{depth}"] = PackedIntegers.encode(values[depth])
        parent_starts = starts
    return arrays


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def save_arrays(arrays: dict[str, np.ndarray], uri: str) -> None:
    """Write arrays to an Arrow file atomically, so that a task can safely run more than once."""
    filesystem, path = _resolve(uri)
    filesystem.create_dir(posixpath.dirname(path))
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Memory-map the arrays in a file. Remote files are first read into an anonymous mapping."""
    filesystem, path = _resolve(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        buffer = pa.memory_map(path).read_buffer()
    else:
        with filesystem.open_input_file(path) as stream:
            buffer = pa.py_buffer(mmap.mmap(-1, stream.size()))
            stream.readinto(buffer)
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


class Trie:
    """Searches the arrays from :func:`encode_trie` in place. Lookups are fastest when queries are sorted."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        depth, self._dense_ids = arrays["shape"].tolist()
        self._sparse = EliasFano(arrays["sparse"])
        self._counts = EliasFano(arrays["counts"])
        self._pointers = [
            EliasFano(arrays[f"pointers{level}"]) for level in range(depth)
        ]
        self._words = [EliasFano(arrays[f"words{level}"]) for level in range(depth)]
        self._values = [
            PackedIntegers(arrays[f"values{level}"]) for level in range(depth)
        ]

    def _local_ids(self, word_ids: np.ndarray) -> np.ndarray:
        local_ids = np.where(word_ids < self._dense_ids, word_ids, -1)
        sparse_rows = np.flatnonzero(word_ids >= SPARSE_ID_OFFSET)
        sparse_ranks, found = self._sparse.successors(
            word_ids[sparse_rows] - SPARSE_ID_OFFSET
        )
        local_ids[sparse_rows[found]] = self._dense_ids + sparse_ranks[found]
        return local_ids

    def _children(
        self, level: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the child index for each parent and word, or -1 if there is no such child."""
        local_ids = self._local_ids(word_ids)
        run_starts = find_run_starts(parents)
        run_lengths = np.diff(run_starts, append=len(parents))
        begin = self._pointers[level][parents[run_starts]]
        end = self._pointers[level][parents[run_starts] + 1]
        indices, is_match = self._words[level].successors(
            np.repeat(self._words[level][begin], run_lengths) + local_ids + 1
        )
        return np.where(
            is_match & (local_ids >= 0) & (indices <= np.repeat(end, run_lengths)),
            indices - 1,
            -1,
        )

    def longest_matches(
        self, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's deepest matching node value and its root count. Both are 0 if no root matches."""
        values, counts = np.zeros((2, len(paths[0])), np.int64)
        rows = np.arange(len(values))
        nodes = np.zeros(len(values), np.int64)
        for level, path in enumerate(paths):
            run_starts = find_run_starts(nodes, path[rows])
            run_lengths = np.diff(run_starts, append=len(rows))
            children = self._children(level, nodes[run_starts], path[rows[run_starts]])
            found = children >= 0
            rows = rows[np.repeat(found, run_lengths)]
            children = children[found]
            run_lengths = run_lengths[found]
            nodes, values[rows] = np.repeat(children, run_lengths), np.repeat(
                self._values[level][children], run_lengths
            )
            if level == 0:
                counts[rows] = np.repeat(
                    self._counts[children + 1] - self._counts[children], run_lengths
                )
        return values, counts

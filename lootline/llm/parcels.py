"""Shuffle billions of small integer tuples as compressed columnar blocks.

One Spark row per word would take several times the size of the corpus. Instead, each task packs all its tuples for
a bucket into one binary block, stored in the ``parcel`` column. A tuple's bucket depends only on the tuple, so
bucket contents are deterministic regardless of input batching or task retries.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from lootline.llm.arrays import find_run_starts, sum_by_key
from lootline.operators.balance import shuffle_partitions

PACKED_BLOCK_SCHEMA = "bucket int, parcel binary"

_HEADER = struct.Struct("<QB")
_AS_STEPS, _PATCHED, _WIDTH = 0x80, 0x40, 0x0F
_WIDE_VALUE_THRESHOLD = (1 << 24) - 1
_TUPLES_PER_MERGE = 1 << 20


def block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text whose tuples a task buffers: a quarter of ``spark.sql.files.maxPartitionBytes``."""
    return max(
        1, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() // 4
    )


def bucket_count(df: DataFrame, text_bytes: int) -> int:
    """Return the number of buckets needed for the tuples from ``text_bytes`` of text."""
    return max(shuffle_partitions(df), -(-text_bytes // block_bytes(df.sparkSession)))


def repartition_by_bucket(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition packed blocks into one partition per bucket."""
    return blocks.repartitionById(num_buckets, "bucket")


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns one byte plane at a time.

    Non-decreasing columns are delta-encoded. Wide outliers in otherwise narrow columns are stored as separate patches.
    """
    return _pack(zstandard.ZstdCompressor(level=1), columns)


def _pack(compressor: zstandard.ZstdCompressor, columns: Iterable[np.ndarray]) -> bytes:
    encodings, planes, num_rows = [], [], 0
    for column in columns:
        column, num_rows, encoding = np.array(column, np.int64), len(column), 0
        if (column[1:] >= column[:-1]).all():
            column[1:], encoding = column[1:] - column[:-1], _AS_STEPS
        (patch_indices,) = (column.view(np.uint64) >= _WIDE_VALUE_THRESHOLD).nonzero()
        patches = []
        if 0 < len(patch_indices) <= num_rows // 2:
            patches = [column[patch_indices].view(np.uint8)]
            encoding = encoding | _PATCHED
            column += 1
            column[patch_indices] = 0
        byte_width = (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        encodings.append(encoding | byte_width)
        planes += [
            (column >> 8 * byte).astype(np.uint8) for byte in range(byte_width)
        ] + patches
    stream = compressor.compressobj(size=sum(map(len, planes)))
    compressed_planes = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [
            _HEADER.pack(num_rows, len(encodings)),
            bytes(encodings),
            *compressed_planes,
            stream.flush(),
        ]
    )


def unpack(block: bytes) -> list[np.ndarray]:
    """Decode a block produced by :func:`pack` into signed 64-bit integer columns."""
    num_rows, num_columns = _HEADER.unpack_from(block)
    planes = np.frombuffer(
        zstandard.decompress(block[_HEADER.size + num_columns :]), np.uint8
    )
    columns = []
    for encoding in block[_HEADER.size : _HEADER.size + num_columns]:
        column = np.zeros(num_rows, np.int64)
        for byte in range(encoding & _WIDTH):
            column.view(np.uint8)[byte::8], planes = (
                planes[:num_rows],
                planes[num_rows:],
            )
        if encoding & _PATCHED:
            column -= 1
            (patch_indices,) = (column < 0).nonzero()
            column[patch_indices], planes = (
                planes[: 8 * len(patch_indices)].view(np.int64),
                planes[8 * len(patch_indices) :],
            )
        columns.append(column.cumsum() if encoding & _AS_STEPS else column)
    return columns


def pack_by_bucket(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Group the rows of ``columns`` by ``bucket_ids`` and pack each group into one block."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, *columns = (column.take(order) for column in (bucket_ids, *columns))
    starts = find_run_starts(bucket_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    runs = pairwise([*starts.tolist(), len(order)])
    blocks = [
        _pack(compressor, (column[start:end] for column in columns))
        for start, end in runs
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def iter_packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Iterate over the packed blocks in ``batches``."""
    return (block.as_py() for batch in batches for block in batch["parcel"])


def unpack_in_chunks(
    blocks: Iterable[bytes], rows_per_chunk: float = float("inf")
) -> Iterator[list[np.ndarray]]:
    """Unpack blocks and yield their columns in chunks of about ``rows_per_chunk`` rows (one chunk by default)."""
    buffer, buffered_rows = [], 0
    for block in blocks:
        buffer.append(unpack(block))
        buffered_rows += len(buffer[-1][0])
        if buffered_rows >= rows_per_chunk:
            yield _concat_columns(buffer)
            buffered_rows = 0
    if buffered_rows:
        yield _concat_columns(buffer)


def _concat_columns(buffer: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate corresponding columns, then clear ``buffer`` to release its memory."""
    columns = [np.concatenate(parts) for parts in zip(*buffer, strict=True)]
    buffer.clear()
    return columns


def summed(blocks: Iterable[bytes], keys: int) -> list[np.ndarray]:
    """Group by the first ``keys`` columns and sum the rest. Memory use scales with the number of distinct keys."""
    totals: list[np.ndarray] = []
    for columns in unpack_in_chunks(blocks, _TUPLES_PER_MERGE):
        columns = _concat_columns([totals, columns]) if totals else columns
        totals = sum_by_key(columns[:keys], columns[keys:])
    return totals

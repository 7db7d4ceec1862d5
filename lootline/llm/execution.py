"""Run NumPy code over text batches on executors and materialize intermediate results in shared storage."""

import gc
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, wraps
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

import lootline
from lootline.operators.lineage import materialise

Batches = Iterator[pa.RecordBatch]
Made = TypeVar("Made")

_LOW_RESOURCE_CONF = {
    # Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
# Objects that a worker reuses across tasks, keyed by the id of its current step.
_worker_cache: dict[str, dict] = {}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce the disk and memory usage of writes."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, now, into a table under ``spark.checkpoint.dir``, and free the shuffles that it took."""
    with frugally(df.sparkSession):
        return materialise(df, label)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per SparkContext, so it need not be installed there.

    As with ``--py-files``, Spark keeps the archive for the application's lifetime and serves it to each new executor.
    """
    package_dir = Path(lootline.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "sources",
        f"lootline_{uuid.uuid4().hex[:12]}.zip",
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library and apply ``mapInArrow``. Workers are reused, so memory is released after each task."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        wraps(function)(partial(_run_task, function, uuid.uuid4().hex)), schema
    )


def _run_task(
    function: Callable[[Batches], Batches], step: str, batches: Batches
) -> Batches:
    if step not in _worker_cache:
        had_cached_values = any(_worker_cache.values())
        _worker_cache.clear()
        _worker_cache[step] = {}
        if had_cached_values:
            gc.collect()
    yield from function(batches)
    release_memory()


def get_worker_cached(factory: Callable[[Hashable], Made], argument: Hashable) -> Made:
    """Return ``factory(argument)``, cached per worker across the tasks of the current :func:`map_batches` call."""
    (cache,) = _worker_cache.values()
    if (factory, argument) not in cache:
        cache[factory, argument] = factory(argument)
    return cache[factory, argument]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is less than ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, target_bytes
        ):
            yield batch[rows]

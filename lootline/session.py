"""Helpers for building a Spark session and running independent jobs concurrently in it."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, TIMESTAMP_MICROS has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming aggregation state grows with the number of players, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams checkpoint intermediate results in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Expire cached metadata, or a session that queries a table by name would never see rows streamed in later.
    "spark.sql.metadataCacheTTLSeconds": "10",
    # Recording the call site of every expression would add significant overhead to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "lootline", hive: bool = False) -> SparkSession:
    """Get or create a session with ``SETTINGS``. If ``hive`` is set, use the cluster's Hive metastore."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently over a small number of items, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs using :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)

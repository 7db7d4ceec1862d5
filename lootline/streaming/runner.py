"""Helpers for starting checkpointed streaming queries and waiting for them."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lootline.sinks.database import COMPRESSION, TableVersion
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import stream_files

Trigger = Mapping[str, object]
EVERY_TEN_SECONDS: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def _create_stream_writer(
    df: DataFrame, warehouse: Warehouse, job_name: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the warehouse under ``job_name``."""
    return (
        df.writeStream.queryName(f"{warehouse.database.name}.{job_name}")
        .option("checkpointLocation", warehouse.progress_folder(job_name))
        .trigger(**trigger)
    )


def append_files(
    df: DataFrame, warehouse: Warehouse, table: TableVersion, trigger: Trigger
) -> StreamingQuery:
    """Start a stream that appends exactly once to a table version. The checkpoint is specific to that version."""
    writer = _create_stream_writer(
        df, warehouse, table.folder.removeprefix(f"{warehouse.root}/"), trigger
    )
    return writer.start(
        table.folder,
        "parquet",
        partitionBy=list(table.partition_by) or None,
        compression=COMPRESSION,
    )


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    job_name: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch and its ID to ``batch_handler``, which must be idempotent."""
    return (
        _create_stream_writer(df, warehouse, job_name, trigger)
        .outputMode(mode)
        .foreachBatch(batch_handler)
        .start()
    )


def create_seed_stream(
    df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Return a stream whose first batch is ``df``, for seeding another stream's state.

    The rows are stored in ``table_name`` on first use.
    """
    if warehouse.current(table_name) is None:
        warehouse.replace(table_name, df)
    seed_table = warehouse.require(table_name)
    return stream_files(
        warehouse.spark, seed_table.folder, seed_table.schema, files_per_batch=None
    )


def drain(queries: Iterable[StreamingQuery]) -> None:
    """Block until the running queries have processed all currently available data."""
    for query in queries:
        # The first call may return after a source poll that started before the latest data arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop any of the queries that are still active."""
    for query in queries:
        query.stop()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        stop_all(queries)

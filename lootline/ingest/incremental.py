"""Scheduled incremental batch loads that append the messages received since the previous run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from lootline.functions.clock import utc_date
from lootline.ingest.events import (
    EVENT_TABLES,
    REJECTED_TABLE,
    by_destination,
    parse_messages,
    get_rejected_messages,
    build_table_rows,
)
from lootline.operators.balance import ensure_parallelism
from lootline.operators.lineage import checkpoint_eagerly
from lootline.session import map_concurrently
from lootline.sinks.idempotent import DATE
from lootline.sinks.run_log import RunCheckpointLog
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import POSITION_COLUMNS, Offsets, Topic, get_latest_offsets

JOB_NAME = "incremental_load"


class LoadValidationError(ValueError):
    """Raised when a strict load finds an invalid message. ``gate`` holds the per-partition validation report."""

    def __init__(self, partition: int, offset: int, report: DataFrame):
        super().__init__(
            f"the message at partition {partition}, offset {offset} is not an event; nothing was loaded"
        )
        self.gate = report


def validate_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's invalid message count and the offset at which a strict load would fail."""
    bad_offset = when(col("event_type").isNull(), col("msg_offset"))
    partition_stats = checkpoint_eagerly(
        parse_messages(ensure_parallelism(messages, POSITION_COLUMNS))
        .groupBy("msg_partition")
        .agg(
            count("*").alias("num_messages"),
            count(bad_offset).alias("num_bad"),
            F.min(bad_offset).alias("first_bad_offset"),
        )
    )
    is_before_first_bad = coalesce(
        col("msg_offset") < col("first_bad_offset"), lit(True)
    )
    all_valid = partition_stats.agg(F.sum("num_bad") == 0).scalar()
    # This second pass reads only partitions and offsets. Broadcast the stats, which are one row per topic partition.
    return checkpoint_eagerly(
        messages.select(*POSITION_COLUMNS)
        .join(broadcast(partition_stats), "msg_partition")
        .groupBy(*partition_stats.columns)
        .agg(count_if(is_before_first_bad).alias("clean_before"))
        .withColumn("may_load", all_valid)
    )


def load_new_messages(
    topic: Topic, warehouse: Warehouse, through: Offsets | None = None
) -> int | None:
    """Append messages after the saved offsets, up to ``through`` or the latest offsets, to the landing tables.

    Rows are partitioned by ``event_date`` and include their topic partition, offset and ``run_number``. The offset
    range is logged before any write and marked as finished after all writes succeed. An interrupted run is
    therefore retried with the same range, and appends only the missing rows.

    Returns the run number, or None if there are no new messages.
    """
    log = RunCheckpointLog(warehouse, JOB_NAME)
    run = log.begin(
        get_latest_offsets(topic, log.saved_offsets()) if through is None else through
    )
    if run is None:
        return None
    metadata_columns = [
        lit(run.number).alias("run_number"),
        utc_date("msg_timestamp").alias(DATE),
    ]

    def append(name: str, df: DataFrame) -> None:
        warehouse.ensure(name, df.schema, [DATE])
        if run.is_retry:
            existing = (
                warehouse.table(name)
                .filter(col("run_number") == run.number)
                .select(*POSITION_COLUMNS)
            )
            df = df.join(existing, list(POSITION_COLUMNS), "left_anti")
        warehouse.append(name, df.hint("rebalance", DATE))

    with by_destination(topic.read(run.after, run.through)) as routed:
        outputs = {
            table.name: build_table_rows(
                routed[table.name], table, [*POSITION_COLUMNS, *metadata_columns]
            )
            for table in EVENT_TABLES
        }
        outputs[REJECTED_TABLE] = get_rejected_messages(
            routed[REJECTED_TABLE], metadata_columns
        )
        map_concurrently(
            warehouse.spark, lambda name: append(name, outputs[name]), outputs
        )
    log.finish(run)
    return run.number


def load_strictly(topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Load the new messages only if all are valid events, and return the validation report.

    Raises :class:`LoadValidationError` otherwise, before any table or checkpoint is modified.
    """
    saved_offsets = RunCheckpointLog(warehouse, JOB_NAME).saved_offsets()
    end_offsets = get_latest_offsets(topic, saved_offsets)
    report = validate_partitions(topic.read(saved_offsets, end_offsets))
    first_failure = report.filter(col("num_bad") > 0).orderBy("msg_partition").first()
    if first_failure is not None:
        raise LoadValidationError(
            first_failure.msg_partition, first_failure.first_bad_offset, report
        )
    load_new_messages(topic, warehouse, end_offsets)
    return report


def catch_up(topic: Topic, warehouse: Warehouse, runs: int) -> None:
    """Load a backlog in ``runs`` batches that split each partition's offsets evenly, checkpointing after each."""
    offset_ranges = topic.extent()
    for run in range(1, runs + 1):
        end_offsets = {
            partition: first + (run * (last - first + 1) - 1) // runs
            for partition, (first, last) in offset_ranges.items()
        }
        load_new_messages(topic, warehouse, end_offsets)

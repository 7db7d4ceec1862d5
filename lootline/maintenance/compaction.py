"""Compact an event table into a few large files per day."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    octet_length,
    pmod,
    xxhash64,
)

from lootline.functions.clock import parse_timestamp, utc_date
from lootline.ingest.events import STORED_NAMES, to_stored_names
from lootline.maintenance.files import list_data_files
from lootline.operators.joins import lookup_join
from lootline.sinks.idempotent import DATE
from lootline.sinks.warehouse import Warehouse
from lootline.sources.literals import create_literal_df

TARGET_FILE_BYTES = 256 << 20

_EVENT_TIME_COLUMN = STORED_NAMES["event_time"]


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so prefix each value with a null flag.
    return xxhash64(
        *(part for name in columns for part in (isnull(f"`{name}`"), col(f"`{name}`")))
    )


def daily_fingerprints(df: DataFrame) -> dict[date | None, tuple[int, int]]:
    """Return an order-independent checksum for each day: the row count and the sum of the row hashes."""
    hashes = _row_hash(sorted(df.columns)).cast("decimal(38,0)")
    daily_totals = df.groupBy(DATE).agg(count("*"), F.sum(hashes)).collect()
    return {day: (num_rows, int(hash_sum)) for day, num_rows, hash_sum in daily_totals}


def _repartition_by_output_file(
    df: DataFrame, files_by_day: dict[date | None, int]
) -> DataFrame:
    """Spread each day's rows over one partition per output file, using ``_lot`` as the salt."""
    plan, total_files = [], 0
    for day, num_files in files_by_day.items():
        plan.append((day, total_files, num_files))
        total_files += num_files
    # Small enough to broadcast: one row per calendar day.
    plan_df = broadcast(
        create_literal_df(df.sparkSession, plan, f"{DATE} date, _first int, _files int")
    )
    partition_id = (col("_first") + pmod("_lot", "_files")).cast("int")
    return (
        lookup_join(df, plan_df, [DATE])
        .repartitionById(max(total_files, 1), partition_id)
        .drop("_lot", "_first", "_files")
    )


def compact_table(
    warehouse: Warehouse,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    into: str | None = None,
) -> DataFrame:
    """Compact a catalog table into time-sorted files of about ``target_bytes``, partitioned by ``event_date``.

    The catalog is updated only after the new rows are verified to match the old ones, and the old files are left
    in place. Stop all writers to the table first. A streaming query is bound to its sink's directory, so a
    streaming sink can only be compacted ``into`` a table with a different name.
    """
    if into is None:
        warehouse.require_unstreamed(name)
    table = warehouse.table(name)
    # Salt by source file and row index, so that duplicate rows are spread out and cannot cause an oversized file.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index").alias("_lot")
    salted = to_stored_names(table.select("*", salt)).withColumn(
        DATE, utc_date(parse_timestamp(_EVENT_TIME_COLUMN))
    )

    source_fingerprints = daily_fingerprints(salted.drop("_lot"))
    (avg_row_bytes,) = (
        list_data_files(table).agg(F.sum("num_bytes") / F.sum("num_rows")).first()
    )
    files_by_day = {
        day: math.ceil(num_rows * avg_row_bytes / target_bytes)
        for day, (num_rows, _) in source_fingerprints.items()
    }
    repartitioned = _repartition_by_output_file(
        salted, files_by_day
    ).sortWithinPartitions(DATE, _EVENT_TIME_COLUMN)
    staged = warehouse.stage(into or name, repartitioned, [DATE])

    if (
        daily_fingerprints(
            warehouse.spark.read.schema(staged.schema).parquet(staged.folder)
        )
        != source_fingerprints
    ):
        raise RuntimeError(
            f"the rewrite in {staged.folder} differs from {name}, which is left as it was"
        )
    warehouse.publish(staged)
    return warehouse.table(staged.name)


def daily_layout(table: DataFrame) -> DataFrame:
    """Return the row count, raw event bytes and file count for each ``event_date`` of a compacted table."""
    return table.groupBy(DATE).agg(
        count("*").alias("num_rows"),
        F.sum(octet_length("raw_event")).alias("raw_bytes"),
        count_distinct("_metadata.file_path").alias("num_files"),
    )

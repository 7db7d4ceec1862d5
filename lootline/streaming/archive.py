"""Maintain a compacted archive of a streaming landing table.

Writing every ten seconds produces thousands of small files a day, with no date partitioning. A second stream,
run periodically, reads only the files committed since its last run and appends them as a few large files per
date. The landing stream can keep running meanwhile, and an interrupted run does not create duplicates.
"""

from pyspark.sql import DataFrame

from lootline.functions.clock import parse_timestamp, utc_date
from lootline.ingest.events import STORED_NAMES
from lootline.sinks.idempotent import DATE
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import stream_files
from lootline.streaming.runner import AVAILABLE_NOW, append_files, finish


def archive_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Incrementally update ``<name>_archive`` from the landing table ``name`` and return the archive.

    File sizes are controlled by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. The archive is rebuilt when
    the landing table is reset.
    """
    source_version = warehouse.require(name)
    archive_name = f"{name}_archive"
    source_df = stream_files(
        warehouse.spark,
        source_version.folder,
        source_version.schema,
        files_per_batch=None,
    )
    dated_df = source_df.withColumn(
        DATE, utc_date(parse_timestamp(STORED_NAMES["event_time"]))
    )
    archive_version = warehouse.current(archive_name)
    if (
        archive_version is None
        or archive_version.notes.get("source") != source_version.folder
    ):
        archive_version = warehouse.create(
            archive_name, dated_df.schema, [DATE], source=source_version.folder
        )
    finish(
        append_files(
            dated_df.hint("rebalance", DATE), warehouse, archive_version, AVAILABLE_NOW
        )
    )
    return warehouse.table(archive_name)

"""Inspect a table's data files: file counts, small files and uncommitted files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lootline.operators.stacking import union_with_label
from lootline.sinks.warehouse import SMALL_FILE_BYTES, Warehouse
from lootline.sources.literals import create_literal_df

FILE_LISTING = "file_listing"


def list_data_files(table: DataFrame) -> DataFrame:
    """Return the path, size and row count of each non-empty data file in a table. Only footers are read."""
    file_columns = [
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_size").alias("num_bytes"),
    ]
    return table.groupBy(*file_columns).agg(count("*").alias("num_rows"))


def build_file_inventory(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write a listing of all the tables' data files and return per-table totals."""
    files = union_with_label(
        {name: list_data_files(table) for name, table in tables.items()}, "table_name"
    )
    listing = warehouse.replace(FILE_LISTING, files)
    totals = listing.groupBy("table_name").agg(
        F.sum("num_rows").alias("num_rows"),
        count("*").alias("num_files"),
        F.sum("num_bytes").alias("total_bytes"),
        count_if(col("num_bytes") < SMALL_FILE_BYTES).alias("num_small_files"),
    )
    table_names = create_literal_df(
        warehouse.spark, [[name] for name in tables], "table_name string"
    )
    return table_names.join(totals, "table_name", "left").fillna(0)


def find_uncommitted_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find Parquet files in a streaming sink's directory that are missing from its commit log.

    Failed tasks and interrupted batches leave these files behind. Spark skips them, but an engine that lists the
    directory reads their ``extra_rows`` (0 for a truncated file). An in-flight batch also has uncommitted
    files, so check ``modified_at`` while the stream is running. No files are deleted.
    """
    # Spark follows the commit log when given the directory, but lists all files when given a glob.
    all_files_glob = f"{table_dir}/*"
    file_reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
    path = col("_metadata.file_path").alias("path")
    all_files = file_reader.load(all_files_glob).select(
        path,
        col("length").alias("num_bytes"),
        col("modificationTime").alias("modified_at"),
    )
    uncommitted = all_files.join(
        file_reader.load(table_dir).select(path), "path", "left_anti"
    )
    row_reader = spark.read.schema("raw_event string").options(
        pathGlobFilter="*.parquet", ignoreCorruptFiles="true"
    )
    row_counts = list_data_files(row_reader.parquet(all_files_glob)).select(
        "path", col("num_rows").alias("extra_rows")
    )
    return uncommitted.join(row_counts, "path", "left").fillna(0, ["extra_rows"])


def audit_streamed_tables(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Run :func:`find_uncommitted_files` on each of the given streaming sink tables."""
    table_dirs = {name: warehouse.require(name).folder for name in names}
    return union_with_label(
        {
            name: find_uncommitted_files(warehouse.spark, table_dir)
            for name, table_dir in table_dirs.items()
        },
        "table_name",
    )

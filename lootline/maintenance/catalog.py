"""Register landed tables in the catalog, describe them and evolve their schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from lootline.functions.json_text import extract_text_field
from lootline.ingest.events import (
    EVENT_TABLES,
    STORED_NAMES,
    EventTable,
    to_stored_names,
)
from lootline.operators.stacking import union_with_label
from lootline.sinks.warehouse import Warehouse
from lootline.sources.tables import read_table, table_path


def landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three landed tables in ``data_dir``, keyed by catalog name."""
    return {
        table.name: read_table(spark, data_dir, f"landed_{table.name}")
        for table in EVENT_TABLES
    }


def create_temp_views(spark: SparkSession, data_dir: str) -> None:
    """Create temp views over the landed tables in ``data_dir``, using the landing job's table and column names."""
    for name, df in landed_tables(spark, data_dir).items():
        to_stored_names(df).createOrReplaceTempView(name)


def register_landed_tables(
    warehouse: Warehouse,
    data_dir: str,
    tables: Sequence[EventTable] = EVENT_TABLES,
    prefix: str = "",
) -> None:
    """Register landed tables in ``data_dir`` as external tables, without moving or modifying them."""
    for table in tables:
        source = f"landed_{table.name}"
        schema = read_table(warehouse.spark, data_dir, source).schema
        warehouse.adopt(prefix + table.name, table_path(data_dir, source), schema)


def expose_landed_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Register the landed tables in ``data_dir`` with the landing job's column names, such as ``User-Agent``.

    Parquet columns are resolved by name, so the external table is ``landed_<name>`` and ``<name>`` is a view
    that renames its columns. No data is copied.
    """
    register_landed_tables(warehouse, data_dir, prefix="landed_")
    for name, df in landed_tables(warehouse.spark, data_dir).items():
        columns = ", ".join(
            f"{column} AS `{STORED_NAMES.get(column, column)}`" for column in df.columns
        )
        warehouse.define_view(name, f"SELECT {columns} FROM {{landed_{name}}}")


def describe_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a table's columns as reported by the catalog, each with its non-null count."""
    table = warehouse.table(name)
    column_stats = (
        struct(
            lit(ordinal).alias("ordinal"),
            lit(column.lower()).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(table[f"`{column}`"]).alias("num_filled"),
        )
        for ordinal, (column, data_type) in enumerate(table.dtypes, start=1)
    )
    return table.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def describe_event_tables(warehouse: Warehouse) -> DataFrame:
    """Run :func:`describe_table` on each event table in the catalog."""
    catalog_tables = warehouse.database.list_tables()
    names = [table.name for table in EVENT_TABLES if table.name in catalog_tables]
    return union_with_label(
        {name: describe_table(warehouse, name) for name in names}, "table_name"
    )


def with_header(df: DataFrame, header: str) -> DataFrame:
    """Add a column named ``header``, extracted from the matching key in ``raw_event``."""
    return df.withColumn(header, extract_text_field(col("raw_event"), header))


def add_header_column(
    warehouse: Warehouse, name: str, header: str, into: str | None = None
) -> DataFrame:
    """Add and backfill a header column in a catalog table. This is a no-op if the column already exists.

    If the table is a streaming sink, the result must be written ``into`` a table with a different name.
    """
    table = warehouse.table(name)
    if header in table.columns:
        return table
    if header.lower() in map(str.lower, table.columns):
        raise ValueError(
            f"{name} already has a column that differs from {header!r} only in case"
        )
    if into is None:
        warehouse.require_unstreamed(name)
    return warehouse.replace(
        into or name, with_header(table, header), warehouse.require(name).partition_by
    )

"""Manage external Parquet tables and views in a Spark catalog database. Data files are never modified."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

COMPRESSION = "snappy"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A version of a table, stored in its own directory.

    ``notes`` holds lightweight metadata, such as offsets, committed together with the data. ``inherited`` maps
    partition values to directories for partitions unchanged since the previous version, ``follows``.
    """

    name: str
    folder: str
    schema: StructType
    partition_by: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    inherited: Mapping[str, str] = field(default_factory=dict)
    follows: str | None = None


class Database:
    """The catalog database ``name``, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_literal(location)}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.name}`.`{name}`"

    def holds(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self._spark.catalog.tableExists(self.qualified(name))

    def list_tables(self) -> list[str]:
        """Return the sorted names of all non-temporary tables and views."""
        rows = self._spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def register(self, version: TableVersion) -> None:
        """Register an external table at the version's directory, replacing any existing one."""
        table = self.qualified(version.name)
        if not self._external_table(version.name):
            self._create(version)
            return
        # Build the new table under a staging name so readers never see it without its partitions.
        staging = replace(version, name=f"{version.name}__draft")
        if self._external_table(staging.name):
            self._spark.sql(f"DROP TABLE {self.qualified(staging.name)}")
        self._create(staging)
        self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._spark.sql(f"ALTER TABLE {self.qualified(staging.name)} RENAME TO {table}")

    def switch_to(
        self, version: TableVersion, partition_paths: Mapping[str, str]
    ) -> None:
        """Point a table at ``version``, using the partition locations in ``partition_paths``.

        If the schema is unchanged or only appends columns, the table stays available throughout, and readers see
        either the old or the new version of each partition.
        """
        table = self.qualified(version.name)
        metadata = self._external_table(version.name)
        same_partitioning = metadata and metadata.get("partition_columns", []) == list(
            version.partition_by
        )
        if metadata.get("location") == version.folder:
            self._recover_partitions(version)
        elif (
            same_partitioning
            and (
                added_columns := _get_added_columns(
                    self._spark.table(table).schema, version
                )
            )
            is not None
        ):
            if added_columns:
                self._spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({added_columns.toNullable().toDDL()})"
                )
            if version.partition_by:
                self._move_partitions(
                    version,
                    partition_paths,
                    only_own=metadata["location"] == version.follows,
                )
            self._spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_literal(version.folder)}"
            )
        else:
            self.register(version)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _create(self, version: TableVersion) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(version.partition_by)})"
            if version.partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {self.qualified(version.name)} ({version.schema.toNullable().toDDL()})"
            f" USING parquet OPTIONS (compression '{COMPRESSION}') {partition_clause}"
            f" LOCATION {_quote_literal(version.folder)}"
        )
        self._recover_partitions(version)

    def _move_partitions(
        self, version: TableVersion, partition_paths: Mapping[str, str], only_own: bool
    ) -> None:
        table = self.qualified(version.name)
        existing_values = {
            row[0].partition("=")[2]
            for row in self._spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        self._add_partitions(
            version,
            {
                value: path
                for value, path in partition_paths.items()
                if value not in existing_values
            },
        )
        for value in existing_values.difference(version.inherited if only_own else ()):
            spec = _partition_spec(version, value)
            clause = (
                f"{spec} SET LOCATION {_quote_literal(partition_paths[value])}"
                if value in partition_paths
                else f"DROP {spec}"
            )
            self._spark.sql(f"ALTER TABLE {table} {clause}")

    def _add_partitions(
        self, version: TableVersion, partition_paths: Mapping[str, str]
    ) -> None:
        if clauses := [
            f"{_partition_spec(version, value)} LOCATION {_quote_literal(path)}"
            for value, path in partition_paths.items()
        ]:
            self._spark.sql(
                f"ALTER TABLE {self.qualified(version.name)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _recover_partitions(self, version: TableVersion) -> None:
        # A streaming sink table's partitions are tracked in its commit log, not in the catalog.
        if version.partition_by and "partition_columns" in self._external_table(
            version.name
        ):
            self._add_partitions(version, version.inherited)
            self._spark.catalog.recoverPartitions(self.qualified(version.name))

    def _external_table(self, name: str) -> dict[str, Any]:
        """Return a table's catalog metadata, or an empty dict if it does not exist.

        Raises ``ValueError`` if the table is not external, since dropping it would delete its data.
        """
        if not self.holds(name):
            return {}
        (row,) = self._spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).collect()
        metadata = json.loads(row[0])
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.qualified(name)} is not an external table; use a different database"
            )
        return metadata | {"location": metadata["location"].replace(":///", ":/", 1)}


def _get_added_columns(
    old_schema: StructType, version: TableVersion
) -> StructType | None:
    """Return the columns that ``version`` appends to ``old_schema``, or None if any existing column changed."""
    schemas = old_schema, version.schema
    old_fields, new_fields = (
        sorted(schema, key=lambda column: column.name not in version.partition_by)
        for schema in schemas
    )
    is_compatible = (
        StructType(new_fields[: len(old_fields)]).simpleString()
        == StructType(old_fields).simpleString()
    )
    return StructType(new_fields[len(old_fields) :]) if is_compatible else None


def _partition_spec(version: TableVersion, value: str) -> str:
    (column,) = version.partition_by
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else _quote_literal(value)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

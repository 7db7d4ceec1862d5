"""External Snappy Parquet tables under one root directory, registered in the Spark catalog.

A table is never overwritten in place. Replacing it writes a new directory, ``<root>/<table>/v<number>``,
commits it by writing ``_table.json``, and then points the catalog at it. Readers therefore see either the old
version or the new one, and a job that fails midway leaves the table unchanged. That file also stores the schema,
so a session without a persistent catalog can re-register the table. Each table has a single writer.
A table may be partitioned by one column, in which case a new version only needs the partitions that changed.
"""

import json
import random
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lootline.operators.lineage import new_checkpoint_path
from lootline.sinks.database import COMPRESSION, Database, TableVersion
from lootline.storage import Storage, DiskUsage

RETAINED_VERSIONS = 10
SMALL_FILE_BYTES = 1 << 20
SPARE_FILES = 200
_TABLE_DEFINITION_FILE = "_table.json"
_VIEW_DEFINITION_FILE = "_view.sql"
_COMMIT_LOG = "_spark_metadata"


class Warehouse:
    """The tables of one catalog database, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.spark = spark
        self._storage = Storage(spark)
        self.root = self._storage.qualified(root)
        self.database = Database(spark, database, self.root)
        self._replaced_here: dict[str, list[TableVersion]] = defaultdict(list)
        self._shown: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty warehouse with its own database in the shared checkpoint directory."""
        root = new_checkpoint_path(spark, label)
        return cls(spark, root, database=root.rpartition("/")[2])

    def progress_folder(self, job_name: str) -> str:
        """Return the directory where a job checkpoints its progress."""
        return f"{self.root}/_progress/{job_name}"

    def current(self, name: str) -> TableVersion | None:
        """Return the table's latest published version, or None if there is none."""
        for version_number in reversed(self._version_numbers(name)):
            version_dir = self._folder(name, version_number)
            if self._storage.is_file(f"{version_dir}/{_TABLE_DEFINITION_FILE}"):
                definition = json.loads(
                    self._storage.read_text(f"{version_dir}/{_TABLE_DEFINITION_FILE}")
                )
                path = definition.pop("location", version_dir)
                schema = StructType.fromJson(definition.pop("schema"))
                return TableVersion(name, path, schema, **definition)
        return None

    def require(self, name: str) -> TableVersion:
        """Return the table's latest published version, or raise ``LookupError`` if there is none."""
        version = self.current(name)
        if version is None:
            raise LookupError(f"there is no table {name!r} under {self.root}")
        return version

    def table(self, name: str) -> DataFrame:
        """Refresh a table or view and read it through the catalog."""
        self._refresh(name)
        return self.spark.table(self.database.qualified(name))

    def is_empty(self, name: str) -> bool:
        """Return whether the table's current version has no data files or inherited partitions."""
        version = self.require(name)
        return not version.inherited and not self._storage.holds_data(version.folder)

    def parts(self, version: TableVersion) -> dict[str, str]:
        """Map each partition value, as a string, to its directory. An unpartitioned table has the single key ``""``."""
        if not version.partition_by:
            return {"": version.folder}
        subdirs = (
            child for child in self._storage.children(version.folder) if "=" in child
        )
        return {
            child.partition("=")[2]: f"{version.folder}/{child}" for child in subdirs
        } | dict(version.inherited)

    def usage(self, version: TableVersion) -> dict[str, DiskUsage]:
        """Return the disk usage of each partition in :meth:`parts`."""
        return {
            partition: self._storage.usage(path)
            for partition, path in self.parts(version).items()
        }

    def require_unstreamed(self, name: str) -> None:
        """Raise if the table is written by a streaming file sink, which cannot switch to a new version directory."""
        version = self.current(name)
        if version and self._storage.exists(f"{version.folder}/{_COMMIT_LOG}"):
            raise ValueError(
                f"a stream lands in {name}; write the result into a table of another name"
            )

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> TableVersion:
        """Publish a new, empty version of a table."""
        version = TableVersion(
            name, self._next_folder(name), schema, partition_by, notes
        )
        self.publish(version)
        return version

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register Parquet files outside the root as a table, without copying them.

        A table that has since been rewritten under the root is left unchanged.
        """
        external = TableVersion(name, self._storage.qualified(location), schema)
        version = self.current(name)
        if version is None or not (
            version.folder == external.folder or self._lies_under_root(version)
        ):
            self._save_definition(
                external, self._next_folder(name), location=external.folder
            )
        self.register(name)

    def stage(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> TableVersion:
        """Write a new version that readers do not see until it is published."""
        version_dir = self._next_folder(name)
        rows.write.parquet(
            version_dir, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
        return TableVersion(name, version_dir, rows.schema, partition_by, notes)

    def publish(self, version: TableVersion) -> None:
        """Make a staged version the current one."""
        self._save_definition(version, version.folder)
        self._show(version)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the table."""
        return self.commit(self.stage(name, rows, partition_by, **notes))

    def commit(
        self, version: TableVersion, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Publish a staged version, replacing all partitions or only those in ``parts``, and return the table.

        A job that replaces a table repeatedly deletes the version directories it created once its retained
        versions no longer reference them. Versions from other runs are never deleted.
        """
        if parts is not None and (previous := self.current(version.name)):
            inherited = {
                partition: path
                for partition, path in self.parts(previous).items()
                if partition not in parts
            }
            version = replace(version, inherited=inherited, follows=previous.folder)
        self.publish(version)
        history = self._replaced_here[version.name]
        history.append(version)
        in_use = {
            path.rpartition("/")[0]
            for v in history[-RETAINED_VERSIONS:]
            for path in v.inherited.values()
        }
        for expired in history[:-RETAINED_VERSIONS]:
            if expired.folder not in in_use:
                self._storage.remove_folder(expired.folder)
                history.remove(expired)
        return self.table(version.name)

    def ensure(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table for appends, creating an empty one if it does not exist."""
        version = self.current(name)
        if version is None:
            self.create(name, schema, partition_by)
        elif version.schema.names == schema.names and self._lies_under_root(version):
            self._show(version)
        else:
            raise self._clash(name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to a registered table, matching columns by name."""
        # A micro-batch has its own session, which may have cached a stale table location.
        session = rows.sparkSession
        table = self.database.qualified(name)
        session.catalog.refreshTable(table)
        columns = ", ".join(f"`{column}`" for column in session.table(table).columns)
        # Use a random attempt ID: Hadoop commits all task output under an ID, including output left by a killed job.
        attempt_option = f"'mapreduce.job.application.attempt.id' = '{random.SystemRandom().randrange(1, 2**31)}'"
        session.sql(
            f"INSERT INTO {table} WITH ({attempt_option}) SELECT {columns} FROM {{rows}}",
            rows=rows,
        )

    def define_view(self, name: str, query: str) -> None:
        """Register a view. ``query`` references this warehouse's tables in braces: ``SELECT * FROM {guilds}``."""
        existing_query = self._view_text(name)
        if existing_query is None and self.current(name) is None:
            self._storage.create_text(
                f"{self.root}/{name}/{_VIEW_DEFINITION_FILE}", query
            )
        elif existing_query != query:
            raise self._clash(name)
        self.register(name)

    def register(self, name: str) -> None:
        """Drop a table or view from the catalog and re-register it, leaving its files intact."""
        if query := self._view_text(name):
            sources = {
                source: self.database.qualified(source)
                for source in _view_sources(query)
            }
            for source in sources:
                self._refresh(source)
            self.database.create_view(name, query.format(**sources))
        else:
            self.database.register(self.require(name))

    def open_all(self) -> None:
        """Register or refresh every table and view under the root."""
        for name in self._storage.children(self.root):
            if self._view_text(name) or self.current(name):
                self._refresh(name)

    def _refresh(self, name: str) -> None:
        query = self._view_text(name)
        if query is None:
            self._show(self.require(name))
            self.spark.catalog.refreshTable(self.database.qualified(name))
        elif self.database.holds(name):
            for source in _view_sources(query):
                self._refresh(source)
        else:
            self.register(name)

    def _show(self, version: TableVersion) -> None:
        """Point the catalog at ``version``. Its entry may be missing or stale in a new session or after a crash."""
        if self._shown.get(version.name) != version.folder or not self.database.holds(
            version.name
        ):
            self.database.switch_to(version, self.parts(version))
            self._shown[version.name] = version.folder

    def _clash(self, name: str) -> ValueError:
        return ValueError(
            f"{name} under {self.root} belongs to another job; use a different warehouse"
        )

    def _save_definition(
        self, version: TableVersion, version_dir: str, **extra_fields: str
    ) -> None:
        definition = {
            field: getattr(version, field)
            for field in ("partition_by", "notes", "inherited", "follows")
        }
        definition["schema"] = version.schema.jsonValue()
        self._storage.create_text(
            f"{version_dir}/{_TABLE_DEFINITION_FILE}",
            json.dumps(definition | extra_fields),
        )

    def _lies_under_root(self, version: TableVersion) -> bool:
        return version.folder.startswith(f"{self.root}/{version.name}/")

    def _view_text(self, name: str) -> str | None:
        path = f"{self.root}/{name}/{_VIEW_DEFINITION_FILE}"
        return self._storage.read_text(path) if self._storage.is_file(path) else None

    def _version_numbers(self, name: str) -> list[int]:
        children = self._storage.children(f"{self.root}/{name}")
        return sorted(
            int(child[1:]) for child in children if re.fullmatch(r"v\d+", child)
        )

    def _folder(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/v{version_number:06d}"

    def _next_folder(self, name: str) -> str:
        if self._view_text(name):
            raise self._clash(name)
        return self._folder(name, max(self._version_numbers(name), default=0) + 1)


def is_fragmented(usage: DiskUsage) -> bool:
    """Return whether a directory has enough files, relative to its size, to be worth compacting."""
    return (
        usage.num_files
        > SPARE_FILES + usage.num_folders + usage.num_bytes // SMALL_FILE_BYTES
    )


def _view_sources(query: str) -> list[str]:
    return re.findall(r"\{(\w+)}", query)

"""Streaming ingestion of the topic into ``sword_purchases``, ``purchases`` and ``guilds``; the rest is quarantined.

Each table has its own stream, commit log and checkpoint, so it receives every event exactly once
across restarts. The streams are stateless and require no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, input_file_name, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lootline.ingest.events import (
    EVENT_TABLES,
    REJECTED_TABLE,
    by_destination,
    get_rejected_messages,
    build_table_rows,
)
from lootline.session import map_concurrently
from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import (
    POSITION_COLUMNS,
    Offsets,
    Topic,
    get_latest_offsets,
    offsets_from_json,
)
from lootline.streaming.runner import (
    EVERY_TEN_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    append_files,
    finish,
    stop_all,
)

StartingOffsets = Literal["latest", "earliest"]
QueryCallback = Callable[[Mapping[str, StreamingQuery]], object]

DESTINATIONS = (*(table.name for table in EVENT_TABLES), REJECTED_TABLE)
WATCH_SECONDS = 60

# Names of the observed metrics for each batch's input and output.
READ_METRICS = "read"
LANDED_METRICS = "landed"


@dataclass(frozen=True)
class LandingPipeline:
    """Ingests one topic into one warehouse.

    ``starting`` applies only when the tables are first created; afterwards the streams resume from their checkpoints.
    ``keep_position`` adds each message's partition and offset to its rows, and ``tags`` adds constant columns.
    """

    topic: Topic
    warehouse: Warehouse
    starting: StartingOffsets = "latest"
    keep_position: bool = False
    tags: Mapping[str, object] = field(default_factory=dict)
    suffix: str = ""

    def rows(self, messages: DataFrame, destination: str) -> DataFrame:
        """Transform batch or streaming ``messages`` into rows for one of the ``DESTINATIONS``."""
        tag_columns = [lit(value).alias(name) for name, value in self.tags.items()]
        if destination == REJECTED_TABLE:
            return get_rejected_messages(messages, tag_columns)
        table = next(table for table in EVENT_TABLES if table.name == destination)
        return build_table_rows(
            messages,
            table,
            [*(POSITION_COLUMNS if self.keep_position else ()), *tag_columns],
        )

    def handover(self, destination: str) -> Offsets:
        """Return the last offset per partition that a table's stream skipped when it first started."""
        return offsets_from_json(
            self.warehouse.require(destination + self.suffix).notes["handover"]
        )

    def prepare(self, reset: bool = False) -> None:
        """Drop and re-register existing tables, keeping their files, and create any missing tables.

        With ``reset``, every table gets a new directory and therefore a new checkpoint; the old ones are not deleted.
        """
        if self.starting not in get_args(StartingOffsets):
            raise ValueError(
                f"starting must be one of {get_args(StartingOffsets)}, not {self.starting!r}"
            )
        messages = self.topic.stream()
        tables_to_create = {}
        for destination in DESTINATIONS:
            name = destination + self.suffix
            schema = self.rows(messages, destination).schema
            version = None if reset else self.warehouse.current(name)
            if version is None:
                tables_to_create[name] = schema
            elif "handover" in version.notes and version.schema.names == schema.names:
                self.warehouse.register(name)
            else:
                raise ValueError(
                    f"{name} was not landed by a stream with these columns; reset the landing"
                )
        handover_offsets = (
            get_latest_offsets(self.topic)
            if tables_to_create and self.starting == "latest"
            else {}
        )
        for name, schema in tables_to_create.items():
            self.warehouse.create(name, schema, handover=handover_offsets)

    def start(self, trigger: Trigger = EVERY_TEN_SECONDS) -> dict[str, StreamingQuery]:
        """Prepare the tables and start one stream for each."""
        self.prepare()
        queries = {}
        try:
            for destination in DESTINATIONS:
                queries[destination] = self._start_stream(destination, trigger)
        except BaseException:
            stop_all(queries.values())
            raise
        return queries

    def print_schemas(self) -> None:
        """Print the schemas of the three event tables."""
        for table in EVENT_TABLES:
            print(table.name)
            self.rows(self.topic.stream(), table.name).printSchema()

    def run(
        self,
        trigger: Trigger = EVERY_TEN_SECONDS,
        watch: QueryCallback | None = None,
        beside: Mapping[str, StreamingQuery] | None = None,
    ) -> None:
        """Ingest until any query in the session terminates, then stop this pipeline's queries and raise if one failed.

        ``watch`` is called with the queries every ``WATCH_SECONDS``, and once more after they stop. Already
        running queries passed in ``beside`` are monitored and stopped along with the pipeline's own.
        """
        query_manager = self.warehouse.spark.streams
        query_manager.resetTerminated()
        queries = {**(beside or {}), **self.start(trigger)}
        try:
            while all(
                query.isActive for query in queries.values()
            ) and not query_manager.awaitAnyTermination(WATCH_SECONDS):
                if watch:
                    watch(queries)
        finally:
            stop_all(queries.values())
            if watch:
                watch(queries)
        finish(*queries.values())

    def catch_up(self) -> None:
        """Ingest all currently available messages, then stop."""
        finish(*self.start(AVAILABLE_NOW).values())

    def _start_stream(self, destination: str, trigger: Trigger) -> StreamingQuery:
        messages = self.topic.stream(self.handover(destination)).withColumn(
            "file", input_file_name()
        )
        messages = messages.observe(
            READ_METRICS,
            count("*").alias("messages"),
            F.max(unix_micros("msg_timestamp")).alias("newest"),
            collect_set("file").alias("files"),
        )
        output_df = self.rows(messages, destination).observe(
            LANDED_METRICS, count("*").alias("rows")
        )
        return append_files(
            output_df,
            self.warehouse,
            self.warehouse.require(destination + self.suffix),
            trigger,
        )


def live_landing(
    topic: Topic, warehouse: Warehouse, starting: StartingOffsets = "latest"
) -> LandingPipeline:
    """Create a pipeline that writes to ``<table>_stream``; :func:`backfill` can later load the messages it skipped."""
    return LandingPipeline(
        topic,
        warehouse,
        starting,
        keep_position=True,
        tags={"loaded_by": "stream"},
        suffix="_stream",
    )


def backfill(pipeline: LandingPipeline) -> None:
    """Load the messages that a prepared :func:`live_landing` skipped, and union them with the streamed rows.

    Each union is exposed as a view under the table's base name. The backlog is written to separate tables
    because a stream's commit log would hide files that a batch job wrote to its directory. It ends exactly at the
    recorded handover offsets, so there are no overlaps or gaps. A loaded backlog is not read again, as the topic
    may no longer retain those messages.
    """
    warehouse = pipeline.warehouse
    batch_pipeline = replace(pipeline, tags={**pipeline.tags, "loaded_by": "batch"})
    stream_dirs = {
        name: warehouse.require(name + pipeline.suffix).folder for name in DESTINATIONS
    }

    # Tables created together have the same handover offsets and share a single read of the backlog.
    pending_by_offsets = defaultdict(list)
    for name, stream_dir in stream_dirs.items():
        backlog_version = warehouse.current(f"{name}_backlog")
        if (
            backlog_version is None
            or backlog_version.notes.get("completes") != stream_dir
        ):
            pending_by_offsets[frozenset(pipeline.handover(name).items())].append(name)

    def load_backlog(backlog: Mapping[str, DataFrame], name: str) -> None:
        warehouse.replace(
            f"{name}_backlog",
            batch_pipeline.rows(backlog[name], name),
            completes=stream_dirs[name],
        )

    for handover_offsets, names in pending_by_offsets.items():
        with by_destination(
            pipeline.topic.read(through=dict(handover_offsets))
        ) as backlog:
            map_concurrently(warehouse.spark, partial(load_backlog, backlog), names)
    for name in DESTINATIONS:
        warehouse.define_view(
            name,
            f"TABLE {{{name}_backlog}} UNION ALL TABLE {{{name}{pipeline.suffix}}}",
        )

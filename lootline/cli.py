"""Run Lootline's jobs from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from lootline.analytics.report import publish_leaderboards, publish_player_report
from lootline.chain import StreamingPipeline
from lootline.game.message_log import publish_requests
from lootline.ingest.full_load import load_topic
from lootline.ingest.incremental import load_new_messages, load_strictly
from lootline.ingest.inspection import peek
from lootline.maintenance.catalog import add_header_column, create_temp_views
from lootline.maintenance.compaction import compact_table
from lootline.maintenance.files import (
    audit_streamed_tables,
    list_data_files,
    build_file_inventory,
)
from lootline.plans.index import get_named_queries, writes_tables
from lootline.session import build_session
from lootline.sinks.warehouse import Warehouse
from lootline.sources.literals import create_literal_df
from lootline.sources.tables import read_tables
from lootline.sources.topic import (
    TOPIC_NAME,
    FileTopic,
    KafkaTopic,
    Topic,
    open_archived_topic,
)
from lootline.streaming.archive import archive_table
from lootline.streaming.jobs import LIVE_JOBS, PUBLISHED_EVENTS, TOPIC
from lootline.streaming.landing import LandingPipeline, backfill, live_landing
from lootline.streaming.monitor import LagMonitor, get_latest_batches
from lootline.streaming.publishing import open_live_topic, publish_live
from lootline.streaming.runner import (
    EVERY_TEN_SECONDS,
    AVAILABLE_NOW,
    Trigger,
    finish,
    for_each_batch,
)

ROWS_PER_PAGE = 1_000


def _show(df: DataFrame) -> None:
    """Print all rows in pages, holding at most one partition on the driver."""
    columns = [f"column_{i}" for i in range(len(df.columns))]
    string_df = df.toDF(*columns).select(
        *(make_valid_utf8(col(name).cast("string")) for name in columns)
    )
    row_iter = string_df.toLocalIterator()
    schema = ", ".join(f"{name} string" for name in columns)
    page = list(islice(row_iter, ROWS_PER_PAGE))
    while True:
        create_literal_df(df.sparkSession, page, schema).toDF(*df.columns).show(
            ROWS_PER_PAGE, truncate=False
        )
        if not (page := list(islice(row_iter, ROWS_PER_PAGE))):
            return


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else EVERY_TEN_SECONDS


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _resolve_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic,
            dict(option.split("=", 1) for option in args.kafka_option),
        )
    if args.topic_files:
        return FileTopic(spark, args.topic_files)
    if getattr(args, "data", None):
        return open_archived_topic(spark, args.data)
    raise SystemExit("name the topic with --kafka or --topic-files")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the request log as a message log, in event-time order (batch) or arrival order (live)."""
    warehouse = _warehouse(spark, args)
    if args.live:
        finish(
            publish_live(
                *PUBLISHED_EVENTS.inputs(spark, args.data),
                warehouse,
                _get_trigger(args),
            )
        )
    else:
        publish_requests(
            *read_tables(
                spark, args.data, "api_requests", "item_prices", "starter_guilds"
            ),
            warehouse,
        )


def _forward(spark: SparkSession, args: Namespace) -> None:
    """Forward messages from the live topic to Kafka."""
    if not args.kafka:
        raise SystemExit("forward needs --kafka")
    warehouse = _warehouse(spark, args)
    kafka_topic = _resolve_topic(spark, args)
    messages = open_live_topic(warehouse).stream()
    finish(
        for_each_batch(
            messages,
            lambda batch_df, _: kafka_topic.send(batch_df),
            warehouse,
            "to_kafka",
            _get_trigger(args),
        )
    )


def _cmd_flow(spark: SparkSession, args: Namespace) -> None:
    """Publish incoming requests and land their events until any stream terminates."""
    pipeline = StreamingPipeline(
        *PUBLISHED_EVENTS.inputs(spark, args.data), _warehouse(spark, args)
    )
    (pipeline.catch_up if args.once else pipeline.run)()


def _cmd_peek(spark: SparkSession, args: Namespace) -> None:
    """Show the first messages of each partition."""
    _show(peek(_resolve_topic(spark, args)))


def _cmd_land(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the three event tables until any stream terminates."""
    pipeline = (live_landing if args.backfill else LandingPipeline)(
        _resolve_topic(spark, args), _warehouse(spark, args), args.starting
    )
    pipeline.prepare(reset=args.reset)
    pipeline.print_schemas()
    if args.backfill:
        backfill(pipeline)
    if args.once:
        pipeline.catch_up()
    elif args.monitor is not None:
        monitor = LagMonitor(pipeline, tolerated_lag=args.monitor)
        pipeline.run(
            watch=lambda queries: get_latest_batches(monitor.report(queries)).show(
                truncate=False
            )
        )
    else:
        pipeline.run()


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite purchases and guilds with a full load of the topic, inferring their schemas."""
    load_topic(_resolve_topic(spark, args), _warehouse(spark, args))


def _cmd_load_new(spark: SparkSession, args: Namespace) -> None:
    """Append the messages that are new since the last run."""
    (load_strictly if args.strict else load_new_messages)(
        _resolve_topic(spark, args), _warehouse(spark, args)
    )


def _cmd_live(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs."""
    job = LIVE_JOBS[args.job]
    if not args.data and (job.static or job.streamed != TOPIC):
        raise SystemExit(f"{args.job} needs --data")
    if job.streamed == TOPIC:
        inputs = [
            _resolve_topic(spark, args).stream(),
            *read_tables(spark, args.data, *job.static),
        ]
    else:
        inputs = job.inputs(spark, args.data)
    finish(job.start(*inputs, _warehouse(spark, args), _get_trigger(args)))


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Write the player report and the leaderboards from the warehouse's tables."""
    warehouse = _warehouse(spark, args)
    publish_player_report(warehouse)
    _show(publish_leaderboards(warehouse).orderBy("board", "place"))


def _cmd_files(spark: SparkSession, args: Namespace) -> None:
    """Count each table's files, or list the uncommitted files left by streaming writes."""
    warehouse = _warehouse(spark, args)
    if args.uncommitted:
        report_df = audit_streamed_tables(warehouse, args.tables)
    else:
        report_df = build_file_inventory(
            {name: warehouse.table(name) for name in args.tables}, warehouse
        )
    _show(report_df)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a few large files per day."""
    compacted_df = compact_table(_warehouse(spark, args), args.table, into=args.into)
    _show(list_data_files(compacted_df).orderBy("path"))


def _cmd_archive(spark: SparkSession, args: Namespace) -> None:
    """Append the rows landed since the last run to each table's compacted archive."""
    for name in args.tables:
        archive_table(_warehouse(spark, args), name)


def _cmd_widen(spark: SparkSession, args: Namespace) -> None:
    """Add a header column to a table, backfilled from the raw event text."""
    add_header_column(
        _warehouse(spark, args), args.table, args.header, args.into
    ).printSchema()


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on a warehouse's tables, or on the landed tables in a data directory."""
    if args.warehouse:
        _warehouse(spark, args).open_all()
        spark.catalog.setCurrentDatabase(args.database)
    if args.data:
        create_temp_views(spark, args.data)
    _write_or_show(spark.sql(args.statement), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory. With a warehouse, save its output tables, or its result under the query name."""
    query = get_named_queries()[args.name]
    if not args.warehouse:
        result_df = query(spark, args.data)
    elif writes_tables(query):
        result_df = query(spark, args.data, _warehouse(spark, args))
    else:
        result_df = _warehouse(spark, args).replace(args.name, query(spark, args.data))
    _write_or_show(result_df, args)


def _build_data_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--data", required=required, help="folder of input tables")
    return parser


def _build_warehouse_parser(required: bool) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=required, help="root folder of the written tables"
    )
    parser.add_argument(
        "--database", default="default", help="catalog database of the written tables"
    )
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    data = _build_data_parser(required=True)
    optional_data = _build_data_parser(required=False)
    warehouse = _build_warehouse_parser(required=True)
    optional_warehouse = _build_warehouse_parser(required=False)
    topic, streaming, rewrite, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    topic.add_argument("--topic-files", help="folder of archived messages")
    topic.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    topic.add_argument("--topic", default=TOPIC_NAME, help="name of the Kafka topic")
    topic.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
    )
    streaming.add_argument("--once", action="store_true", help="stop when caught up")
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing it",
    )
    rewrite.add_argument("table")
    rewrite.add_argument(
        "--into",
        metavar="TABLE",
        help="write another table and leave this one as it is",
    )

    parser = ArgumentParser(prog="lootline", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="catalogue tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    publish = add_command("publish", _publish, data, warehouse, streaming)
    publish.add_argument(
        "--live", action="store_true", help="keep publishing requests as they arrive"
    )
    add_command("forward", _forward, topic, warehouse, streaming)
    add_command("flow", _cmd_flow, data, warehouse, streaming)
    add_command("peek", _cmd_peek, topic)
    land = add_command("land", _cmd_land, topic, warehouse, streaming)
    land.add_argument("--starting", choices=["latest", "earliest"], default="latest")
    land.add_argument(
        "--reset",
        action="store_true",
        help="start over with fresh folders and fresh progress",
    )
    land.add_argument(
        "--backfill", action="store_true", help="load the skipped backlog in batch"
    )
    land.add_argument(
        "--monitor",
        type=int,
        metavar="MESSAGES",
        help="show the lag, and flag more than this",
    )
    add_command("load", _cmd_load, topic, warehouse)
    load_new = add_command("load-new", _cmd_load_new, topic, warehouse)
    load_new.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if any message is not an event",
    )
    add_command(
        "live", _cmd_live, optional_data, topic, warehouse, streaming
    ).add_argument("job", choices=LIVE_JOBS)
    add_command("report", _cmd_report, warehouse)
    files = add_command("files", _cmd_files, warehouse)
    files.add_argument("tables", nargs="+")
    files.add_argument(
        "--uncommitted",
        action="store_true",
        help="list the files that no stream committed",
    )
    add_command("compact", _cmd_compact, warehouse, rewrite)
    add_command("archive", _cmd_archive, warehouse).add_argument("tables", nargs="+")
    add_command("widen", _cmd_widen, warehouse, rewrite).add_argument("header")
    add_command(
        "sql", _cmd_sql, optional_data, optional_warehouse, output
    ).add_argument("statement")
    query_subparsers = add_command("query", _cmd_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in get_named_queries().items():
        query_subparsers.add_parser(
            name,
            parents=[data, optional_warehouse, output],
            help=query.__doc__,
            description=query.__doc__,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(hive=args.hive), args)

"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lootline.storage import Storage

FILES_PER_BATCH = 1_000

# By default Spark ignores files more than a week older than the newest one, which could skip restored files.
_UNLIMITED_FILE_AGE = "365000d"

_LANDED_BASE_SCHEMA = "raw_event string, event_time string, accept string, host string, user_agent string, event_type string"

SCHEMAS = {
    "topic_messages": (
        "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary,"
        " msg_timestamp timestamp, timestamp_type int"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, url_path string, host string, user_agent string, accept string,"
        " extra_headers array<struct<header_name: string, header_value: string>>"
    ),
    "landed_purchases": f"{_LANDED_BASE_SCHEMA}, item_type string, cost bigint",
    "landed_sword_purchases": f"{_LANDED_BASE_SCHEMA}, item_type string, cost bigint",
    "landed_guilds": f"{_LANDED_BASE_SCHEMA}, guild_member_cnt bigint, guild_name string, tot_guild_member_cnt bigint",
    "item_prices": "item_name string, category string, cost bigint",
    "starter_guilds": "guild_name string",
    "player_reviews": "review_id bigint, host string, reviewed_at timestamp, is_scripted boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
    **options: object,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``, regardless of age.

    ``files_per_batch`` limits the number of files per micro-batch; None means no limit.
    """
    if Storage(spark).is_file(path):
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **options)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return stream_files(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )

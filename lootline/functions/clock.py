"""Date and time expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    rlike,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss[.fraction]``, trimming the fraction's trailing zeros. Results sort chronologically."""
    return _to_utc_ntz(timestamp).cast("string")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string produced by :func:`format_timestamp`, returning null for invalid input."""
    return when(
        rlike(text, lit(_TIMESTAMP_PATTERN)),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def bucket_start_micros(timestamp: Column | str, width_micros: int) -> Column:
    """Return the start of the fixed-width bucket containing a timestamp, in epoch microseconds."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(width_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_micros(bucket_start_micros(timestamp, HOUR))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)

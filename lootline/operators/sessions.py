"""Gap-based sessionisation that avoids sorting a player's individual events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lootline.functions.clock import MINUTE, bucket_start_micros, elapsed_micros

SESSION_GAP = 30 * MINUTE


def merge_sessions(
    intervals: DataFrame, key: str, agg_exprs: Sequence[Column], gap: int = SESSION_GAP
) -> DataFrame:
    """Merge each key's intervals (``session_start``, ``session_end``) that are less than ``gap`` apart.

    An interval is a single event or an existing session. Each of ``agg_exprs`` must be aliased to the column
    it aggregates and give the same result when applied in stages, as sum, min and max do.

    Intervals that start in the same ``gap``-long bucket always belong to one session, so they are pre-aggregated
    on the map side. The window then sees one row per key and bucket, even for a hot key.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *agg_exprs,
    ]
    buckets = intervals.groupBy(
        key, bucket_start_micros("session_start", gap).alias("bucket")
    ).agg(*session_aggs)

    window = Window.partitionBy(key).orderBy("bucket")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_gap", elapsed_micros(previous_end, "session_start") >= gap
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(key, "session")
        .agg(*session_aggs)
        .drop("session")
    )

"""API traffic analytics: sessionization, the visit-to-guild conversion funnel and burst detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lootline.functions.clock import (
    SECOND,
    WEEK,
    bucket_start_micros,
    elapsed_micros,
    utc_date,
)
from lootline.functions.routes import JOIN_GUILD, PURCHASE_SWORD, matches_route
from lootline.operators.balance import detect_hot_groups
from lootline.operators.joins import salted_lookup_join
from lootline.operators.sessions import merge_sessions
from lootline.operators.stacking import union_with_label

_SPANS_PER_BLOCK = 30


def _filter_player_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("host").isNotNull())


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Sessionize each player's requests using a 30-minute inactivity gap, recording entry and exit paths."""
    request = struct("ts", "request_id", "url_path")
    initial_sessions = (
        _filter_player_requests(requests)
        .select("host", "ts", "request_id", "url_path")
        .distinct()
        .withColumns(
            {
                "session_start": col("ts"),
                "session_end": col("ts"),
                "num_requests": lit(1),
            }
        )
        .withColumns({"first": request, "last": request})
    )
    aggregates = [
        F.sum("num_requests").alias("num_requests"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    return (
        merge_sessions(initial_sessions, "host", aggregates)
        .withColumns(
            {"entry_path": col("first.url_path"), "exit_path": col("last.url_path")}
        )
        .drop("first", "last")
    )


def purchase_guild_funnel(
    requests: DataFrame, conversion_window_micros: int = WEEK
) -> DataFrame:
    """Count players at each successive funnel stage (visit, sword purchase, guild join) by first visit date."""
    path = col("url_path")
    player_requests = _filter_player_requests(requests).select(
        "host", "url_path", struct("ts", "request_id").alias("position")
    )
    is_hot_key = detect_hot_groups(player_requests, ["host"])

    def build_next_stage(previous_stage: DataFrame, event_type: str) -> DataFrame:
        return (
            salted_lookup_join(
                player_requests.filter(matches_route(path, event_type)),
                previous_stage,
                ["host"],
                is_hot_key,
                "inner",
            )
            .filter(
                (col("position") > col("reached"))
                & (elapsed_micros("visited", "position.ts") < conversion_window_micros)
            )
            .groupBy("host", "visited")
            .agg(F.min("position").alias("reached"))
        )

    visitors = (
        player_requests.filter(path == "/")
        .groupBy("host")
        .agg(F.min("position.ts").alias("visited"), F.min("position").alias("reached"))
    )
    buyers = build_next_stage(visitors, PURCHASE_SWORD)
    stages = {
        "visitors": visitors,
        "sword_buyers": buyers,
        "guild_joiners": build_next_stage(buyers, JOIN_GUILD),
    }
    return (
        union_with_label(stages, "stage")
        .groupBy(utc_date("visited").alias("visit_date"))
        .agg(
            *(
                count(when(col("stage") == stage, col("reached"))).alias(stage)
                for stage in stages
            )
        )
    )


def request_bursts(requests: DataFrame, window_micros: int = 10 * SECOND) -> DataFrame:
    """Find each player's peak request count in a sliding window of ``window_micros``, and when it was first reached.

    Requests are bucketed into blocks of a few minutes to bound the window partition size. Timestamps near the
    end of a block are replicated into the next one, because they contribute to its first rolling counts.
    """
    request_counts = (
        _filter_player_requests(requests)
        .groupBy("host", "ts")
        .agg(count_distinct("request_id").alias("requests"))
        .withColumn("micros", unix_micros("ts"))
    )
    block_micros = _SPANS_PER_BLOCK * window_micros
    source_block = bucket_start_micros("ts", block_micros)
    target_blocks = array_distinct(
        array(
            source_block,
            bucket_start_micros(
                timestamp_micros(col("micros") + window_micros), block_micros
            ),
        )
    )

    # Subtracting two cumulative sums takes one pass; a sliding frame would be recomputed for every row.
    block_window = Window.partitionBy("host", "block").orderBy("micros")
    cumulative_count = F.sum("requests").over(
        block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_count = F.sum("requests").over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    return (
        request_counts.withColumn("block", explode(target_blocks))
        .withColumn("load", cumulative_count - coalesce(expired_count, lit(0)))
        .filter(col("block") == source_block)
        .groupBy("host")
        .agg(
            F.sum("requests").alias("num_requests"),
            F.max("load").alias("peak_load"),
            F.min(struct(-col("load"), "ts"))["ts"].alias("peak_at"),
        )
    )

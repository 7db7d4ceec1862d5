"""Approximate aggregations using bounded-size sketches, for low-latency dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from lootline.analytics.activity import get_player_activity, with_event_timestamp
from lootline.functions.clock import week_start
from lootline.functions.distinct import build_hll_sketch
from lootline.operators.stacking import union_with_label

PERCENTILE_ACCURACY = 10_000

# With this many counters, the frequency estimation error is at most 0.043% of the row count.
MAX_TRACKED_ITEMS = 5_000
_MERGE_GROUPS = 256


def build_daily_player_sketches(purchases: DataFrame, guilds: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active ``players`` per ``event_date``."""
    return (
        with_event_timestamp(get_player_activity(purchases, guilds))
        .groupBy("event_date")
        .agg(build_hll_sketch("host").alias("players"))
    )


def estimate_active_players(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per ``day``, per ``week`` and over ``all`` days, using only the daily sketches."""
    periods = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "all": lit(None).cast("date"),
    }
    return (
        union_with_label(
            {
                grain: daily_sketches.withColumn("period", start)
                for grain, start in periods.items()
            },
            "grain",
        )
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("event_date")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("players")).alias("est_players"),
        )
        .drop("period")
    )


def estimate_weekly_spend_percentiles(
    purchases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of spend per paying player for each week."""
    estimates = percentile_approx(
        "spent", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        with_event_timestamp(
            purchases.filter(col("host").isNotNull() & col("cost").isNotNull())
        )
        .groupBy(week_start("event_date").alias("week_start"), "host")
        .agg(F.sum("cost").alias("spent"))
        .groupBy("week_start")
        .agg(
            count("*").alias("num_players"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("pct", "est_spend"))
        .select("week_start", "pct", "num_players", "est_spend")
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find the values in each string column estimated to account for at least ``min_share`` of its non-null rows.

    Each task builds one frequent-items sketch per column, so raw values are never shuffled. Sketches are
    merged in two stages to avoid sending them all to a single task.
    """
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}), {int(2 / min_share)})"
    return (
        df.unpivot([], list(dimensions), "dimension", "entry")
        .filter(col("entry").isNotNull())
        .groupBy("dimension", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(entry, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            count("*").alias("seen"),
        )
        .groupBy("dimension")
        .agg(expr(top_k_expr).alias("top"), F.sum("seen").alias("seen"))
        .select("dimension", "seen", inline("top"))
        .filter(col("count") >= col("seen") * min_share)
        .select("dimension", col("item").alias("entry"), col("count").alias("est_rows"))
    )

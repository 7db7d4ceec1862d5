"""Helpers for detecting data skew from hot keys and low parallelism on small inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

# Session config key and default for the row count below which a group is never worth splitting.
MIN_HOT_ROWS = "spark.lootline.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

_SAMPLES_PER_HOT_GROUP = 16
_SEED = 1


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, num_bytes: int) -> int:
    """Estimate AQE's task count for a shuffle of ``num_bytes``: one per core, within its partition size limits."""
    conf = spark._jsparkSession.sessionState().conf()
    sql_conf_cls = spark._jvm.org.apache.spark.sql.internal.SQLConf
    min_bytes = conf.getConf(sql_conf_cls.COALESCE_PARTITIONS_MIN_PARTITION_SIZE())
    advisory_bytes = conf.getConf(sql_conf_cls.ADVISORY_PARTITION_SIZE_IN_BYTES())
    return max(
        1,
        math.ceil(num_bytes / advisory_bytes),
        min(num_bytes // min_bytes, spark.sparkContext.defaultParallelism),
    )


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching groups that would each fill half a shuffle partition, or None if there are none.

    Sizes are estimated from a sample, so use this only to choose between plans that produce the same result.
    """
    max_hot_groups = 2 * shuffle_partitions(df)
    min_rows = int(df.sparkSession.conf.get(MIN_HOT_ROWS, str(DEFAULT_MIN_HOT_ROWS)))
    min_samples = min(_SAMPLES_PER_HOT_GROUP, min_rows)
    # Hash collisions are harmless: the colliding groups are just handled the same way.
    group_hash = xxhash64(*keys)
    sample_counts = (
        df.select(group_hash.alias("group"))
        .sample(min_samples / min_rows, _SEED)
        .rollup("group")
        .count()
    )
    largest = (
        sample_counts.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .limit(max_hot_groups + 1)
        .toArrow()
    )
    counts_by_hash = dict(zip(*largest.to_pydict().values(), strict=True))
    sample_size = counts_by_hash.pop(None, 0)
    hot_hashes = [
        hash_value
        for hash_value, count in counts_by_hash.items()
        if count * max_hot_groups >= sample_size
    ]
    return group_hash.isin(hot_hashes) if hot_hashes else None


def ensure_parallelism(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition across all cores if the scan would leave most of them idle.

    Useful before expensive per-row work. Streams and inputs with enough partitions are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 4 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, *partition_cols)

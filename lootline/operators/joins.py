"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from lootline.operators.balance import shuffle_partitions

_SALT = "_salt"
_SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df`` on ``keys`` without concentrating a hot key in one task.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if its size is under the session's threshold and
    shuffles otherwise. AQE splits a skewed partition only if both sides are shuffled specifically for this
    join and nothing downstream relies on that partitioning. A plain equi-join next to an aggregation on the
    same keys shares its partitioning and is never split; a null-safe join always has its own partitioning.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough to broadcast in a :func:`lookup_join`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Run :func:`lookup_join` on freshly scanned rows, salting keys that match ``is_hot`` across all tasks.

    Such rows may contain many duplicates, which compress too well for AQE to detect the skew.
    The salt comes from a row's position in the scan, so it separates duplicates and is stable across task retries.
    """
    if is_hot is None:
        return lookup_join(df, lookup_df, keys, how)
    num_salts = when(is_hot, _SALTS_PER_TASK * shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn(_SALT, monotonically_increasing_id() % num_salts)
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def semi_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a null-safe match on all columns of ``lookup_df``."""
    return lookup_join(df, lookup_df, lookup_df.columns, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no null-safe match on all columns of ``lookup_df``."""
    return lookup_join(df, lookup_df, lookup_df.columns, "left_anti")


def anti_join_history(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Run :func:`anti_join` on a checkpointed ``batch`` against a much larger ``history``.

    A semi-join runs first so that Spark can broadcast a small batch and avoid shuffling the history.
    """
    return anti_join(batch, semi_join(history, batch.select(*history.columns)))

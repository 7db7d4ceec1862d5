"""Attach group aggregates to each row, using salting to handle heavily skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from lootline.operators.balance import shuffle_partitions
from lootline.operators.joins import lookup_join

_SALTS_PER_TASK = 2


def with_group_representative(
    df: DataFrame, key: str, rank: Column, agg_func: Callable[[Column], Column] = F.min
) -> DataFrame:
    """Add each ``key`` group's ``group_size`` and ``leader``, the ``rank`` selected by ``agg_func`` (min or max).

    Groups are salted by ``rank``. The final aggregation sees only one subtotal per salt, and the totals are joined
    back on key and salt. ``df`` is read twice, so it should be materialized.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(rank), lit(_SALTS_PER_TASK * shuffle_partitions(df)))
    )
    subtotals_df = salted_df.groupBy(key, "salt").agg(
        agg_func(rank).alias("leader"), count("*").alias("group_size")
    )
    group_window = Window.partitionBy(key)
    totals_df = subtotals_df.withColumns(
        {
            "leader": agg_func(col("leader")).over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
    return lookup_join(salted_df, totals_df, [key, "salt"], "inner").drop("salt")

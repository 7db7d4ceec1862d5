"""Top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, overall or ``within`` each group, with a 1-based rank in ``place``.

    Spark applies the limit in every map task, so only ``n`` rows per task and group are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    candidates = df if within else df.orderBy(*order_by).limit(n)
    return candidates.withColumn("place", rank).filter(col("place") <= n)

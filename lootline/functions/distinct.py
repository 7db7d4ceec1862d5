"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers give a standard error of about 0.8% in at most 16 KiB.
LOG2_REGISTERS = 14


def build_hll_sketch(column: Column | str) -> Column:
    """Aggregate a column of non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip the empty string, which is a valid host.
    """
    return hll_sketch_agg(xxhash64(column), LOG2_REGISTERS)

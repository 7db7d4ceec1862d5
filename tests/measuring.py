"""Helpers for tracking a job's reads and cached RDDs, since timing on small inputs won't reveal redundant scans."""

from pyspark.sql.functions import udf

from lootline.sources.topic import FileTopic


def count_values_read(spark, monkeypatch):
    """Patch FileTopic.read and return an accumulator counting the message values read by subsequent batch jobs."""
    read_count = spark.sparkContext.accumulator(0)
    original_read = FileTopic.read

    def track_read(value):
        read_count.add(1)
        return value

    value_col = udf(track_read, "binary").asNondeterministic()("msg_value")
    monkeypatch.setattr(
        FileTopic,
        "read",
        lambda *args, **kwargs: original_read(*args, **kwargs).withColumn(
            "msg_value", value_col
        ),
    )
    return read_count


def get_persisted_rdd_ids(spark):
    """Return the IDs of all RDDs marked as persistent."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())

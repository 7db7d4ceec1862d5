"""Named queries: each is a function of ``(spark, data_dir)`` that runs one job on a data directory.

A query that writes tables also takes a ``warehouse``, where a later run overwrites its output or resumes its work.
Without one, it starts from scratch under ``spark.checkpoint.dir``. A streaming query runs until it has processed all
available data. If a query's result can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant holds the
equivalent DuckDB query, and the tests compare the two results.
"""

"""Ready-to-run queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` file or directory for each table in ``spendstar.schema``.
Queries never modify it. They write to a scratch directory under ``spark.checkpoint.dir``,
unless the query accepts a ``keep_in`` directory for the dimension, model or summary that it persists.

Each ``<QUERY>_SQL`` constant is a DuckDB reference implementation of the corresponding query,
written for clarity rather than scale. The tests compare the two results.
"""

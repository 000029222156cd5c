"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables take an ``output`` directory (see :mod:`earshot.sources.outputs`), which
defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules hold equivalent
DuckDB queries, which the tests use as an independent reference.
"""

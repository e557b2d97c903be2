"""Predefined jobs over the bean, flower and embedding tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables or
models also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules hold equivalent DuckDB queries, which the tests use as a reference for the jobs.
"""

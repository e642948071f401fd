"""End-to-end jobs that run on a directory of input tables.

Each job is a function that takes ``(spark, data_dir)`` and returns its main result. All other parameters are optional.
Jobs that also write tables accept an ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log the path. Each group of jobs has a matching ``*_sql`` module of DuckDB reference
queries, which the tests use to verify the results.
"""

"""Predefined jobs on a dataset directory: each is a function ``(spark, data_dir) -> DataFrame``.

Jobs call the library with the reporting dates in :mod:`statefold.queries.dates`. Any output is
written to a new directory under ``spark.checkpoint.dir``; the dataset itself is never modified.

Where a job's result can be expressed in SQL, a constant next to it holds a DuckDB reference query.
The query is not optimised for scale; the tests use it to verify the job's output.
"""

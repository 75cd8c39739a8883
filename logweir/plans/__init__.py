"""Predefined pipelines over a directory of input tables. Each plan is a function `(spark, data_dir) -> DataFrame`.

A plan that writes data gets its own `Workspace` and returns the data read back from it. Most plans have an
equivalent, straightforward DuckDB query that the tests use as a reference implementation.
"""

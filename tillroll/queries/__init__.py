"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables defined in `sources.tables`. Queries that write data use a
new directory under `spark.checkpoint.dir` and never write to `data_dir`.

Each constant ending in `_SQL` is the DuckDB SQL equivalent of the query above it, run against
views named after the input tables. The tests compare the two results.
"""

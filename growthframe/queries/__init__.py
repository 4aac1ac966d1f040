"""Predefined queries over a folder of input tables.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` holds one ``NAME.parquet`` per table, and returns a DataFrame. Queries
that write output also take a ``target`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
Rerunning a query with the same target overwrites its output or resumes an interrupted run.

Each module has a companion ``NAME_sql`` module with unoptimized DuckDB SQL for the queries that have exact results.
The tests use this SQL as the reference implementation.
"""

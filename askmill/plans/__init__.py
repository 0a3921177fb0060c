"""End-to-end queries and jobs. Each takes a session and a data directory and returns a DataFrame.

Batch jobs that write output also take an ``output_dir``. If it is omitted, they write to a scratch
directory under ``spark.checkpoint.dir`` that exists for the lifetime of the Spark application.

Each ``<area>_sql`` module holds DuckDB SQL reference implementations of the queries in ``<area>``.
The tests validate each query against its reference SQL.
"""

"""End-to-end queries and jobs, composed from the operators.

A *query* takes ``(spark, data_dir)``, reads the input tables from that directory and returns a DataFrame.
A query that writes output delegates to a job in the same module. The job takes DataFrames and an output
directory, for which the query passes a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds reference implementations of the queries in ``<name>``, in plain DuckDB SQL.
The tests compare each query's result with its reference.
"""

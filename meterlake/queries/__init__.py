"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its tables to
a new warehouse in the cluster's shared directory and return the stored result. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

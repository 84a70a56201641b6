"""Predefined queries on the customs tables. Each takes a SparkSession and the data directory.

Queries that persist data write to their ``folder`` argument, which defaults to a new directory
under ``spark.checkpoint.dir``.

A query module's companion ``*_sql`` module computes the same results in DuckDB SQL, as an
independent reference implementation for the tests.
"""

"""Predefined queries. Each takes a SparkSession and a ``Dataset`` directory and returns a DataFrame.

Queries that write tables use a new scratch warehouse and return the written data. The ``sql``
directory contains DuckDB reference SQL for most queries, which the tests use as expected results.
"""

"""Predefined queries: each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that can be expressed in SQL are followed by an equivalent DuckDB statement named ``NAME_SQL``, and the
tests compare the two. Queries that write output use a new subdirectory of the shared directory.
"""

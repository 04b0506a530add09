"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Each ``<topic>_sql`` module reimplements queries from ``<topic>`` in DuckDB SQL, and the tests compare the results.
"""

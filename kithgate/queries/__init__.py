"""Predefined queries. Each takes a SparkSession and a folder of source tables and returns a DataFrame.

Queries that wrap a job run it against a temporary store, previewing its result without modifying the
source folder. The `*_sql` modules provide independent reference implementations in DuckDB SQL.
"""

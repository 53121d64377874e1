"""Batch jobs, with one package per pipeline stage from the feed to the reports.

In each package, ``queries`` holds the named queries, which take a SparkSession and a dataset
directory. ``steps`` exposes intermediate steps with the same signature, for tracing where a row
changed. ``duckdb_sql`` holds independent reference implementations that the tests compare against.
"""

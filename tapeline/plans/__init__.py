"""Batch jobs, grouped by domain.

In each package, the job modules take DataFrames and tables, ``queries`` runs them on a snapshot
directory, and ``expected_sql`` defines the equivalent DuckDB reference queries for the tests.
"""

"""Predefined analytical queries over a review warehouse.

Every query takes a session and the directory containing the warehouse's Parquet tables, and
returns a DataFrame. Queries that write take an optional ``output`` directory, which defaults to a
new path in the checkpoint directory. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB query; the tests compare their results.
"""

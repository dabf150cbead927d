"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

The input directory is never modified. A query that runs a job uses its own trial ledger in the session's
shared directory. Where a result can be expressed in plain SQL, the sibling ``*_sql`` module provides a
DuckDB reference query, and the tests compare the two.
"""

"""Entry points that run each job against a directory of source tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. Any output it writes goes to a new
location in the shared directory. Where a plan can be expressed in SQL, the adjacent ``<NAME>_SQL``
constant holds a simple DuckDB reference query, and the tests compare the two results.
"""

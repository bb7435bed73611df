"""Batch analyses. Each takes DataFrames and returns one; none reads or writes a table."""

"""Batch jobs that load, repair and rewrite stored tables without modifying or deleting their input."""

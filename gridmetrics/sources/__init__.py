"""Readers and writers for the source tables, CSV landing folder, uploads, catalog and versioned tables."""

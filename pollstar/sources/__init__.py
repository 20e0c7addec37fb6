"""Readers and writers: Parquet tables, CSV files and the star snapshot store."""

from pollstar.sources.tables import read_table, read_star, read_exports

__all__ = ["read_table", "read_star", "read_exports"]

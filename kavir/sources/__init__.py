"""Readers and writers: Parquet tables, the message log, result sinks and archives."""

from kavir.sources.tables import read_table

__all__ = ["read_table"]

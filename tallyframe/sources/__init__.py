"""Readers for the raw tables and for delimited text, and text sinks."""

from tallyframe.sources.tables import TABLE_NAMES, read_table, read_tables

__all__ = ["TABLE_NAMES", "read_table", "read_tables"]

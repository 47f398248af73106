"""Readers with declared schemas: no schema inference pass, stable column types."""

from hourglass.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]

"""Readers and writers for the input tables and the stored stages."""

from quarterline.sources.tables import InputTables, read_table, TABLE_COLUMNS
from quarterline.sources.store import TableStore

__all__ = ["InputTables", "read_table", "TABLE_COLUMNS", "TableStore"]

"""Readers and writers for source tables and feed files."""
from ledgerline.sources.tables import Tables, read_jdbc_table, read_table, table_path

__all__ = [
    "Tables",
    "read_jdbc_table",
    "read_table",
    "table_path",
]

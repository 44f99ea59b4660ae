"""Table loading and delimited / JSON Lines readers and writers."""

from scorelens.sources.tables import load_tables, read_table, register_tables

__all__ = ["load_tables", "read_table", "register_tables"]

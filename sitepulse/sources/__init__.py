"""Reads and writes: typed tables, landed payloads, configuration documents."""

from sitepulse.sources.tables import Tables, read_table, sized_broadcast

__all__ = ["Tables", "read_table", "sized_broadcast"]

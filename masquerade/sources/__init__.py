"""Input tables: batch and streaming readers and declared schemas."""

from masquerade.sources.schemas import ACTIVITY_SCHEMA, EVENTS_SCHEMA, SCHEMAS, VISITS_SCHEMA
from masquerade.sources.tables import read_table, read_table_stream, register_tables, table_path

__all__ = [
    "ACTIVITY_SCHEMA",
    "EVENTS_SCHEMA",
    "SCHEMAS",
    "VISITS_SCHEMA",
    "read_table",
    "read_table_stream",
    "register_tables",
    "table_path",
]

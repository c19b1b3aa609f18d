"""Sinks: CSV folders, catalog tables, external warehouse tables and message topics."""

from orderflow.sinks.writers import (
    count_table,
    publish_messages,
    read_warehouse,
    replace_parts,
    replace_table,
    write_csv,
    write_warehouse,
)

__all__ = [
    "count_table",
    "publish_messages",
    "read_warehouse",
    "replace_parts",
    "replace_table",
    "write_csv",
    "write_warehouse",
]

"""Readers and writers: Parquet, CSV, ORC, JSON lines, entity dumps and tables."""
from tablewright.sources.files import (
    read_csv,
    read_files,
    read_table,
    write_files,
)
from tablewright.sources.tables import (
    KeySet,
    broadcast_limit,
    materialize,
    sql_over_view,
    write_table,
)

__all__ = [
    "KeySet",
    "broadcast_limit",
    "materialize",
    "read_csv",
    "read_files",
    "read_table",
    "sql_over_view",
    "write_files",
    "write_table",
]

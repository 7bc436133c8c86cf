"""Readers for the landing tables and writers for the report outputs."""
from hourloom.sources.tables import (
    Tables,
    read_field_defs,
    read_project_rows,
    read_tasks,
    read_time_log,
)

__all__ = [
    "Tables",
    "read_field_defs",
    "read_project_rows",
    "read_tasks",
    "read_time_log",
]

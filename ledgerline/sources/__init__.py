"""Readers for bronze tables, landed files and JSON feeds."""

from ledgerline.sources.tables import (
    CHANGE_LOGS,
    ChangeLog,
    read_log,
    read_table,
    source_columns,
    table_path,
)

__all__ = ["CHANGE_LOGS", "ChangeLog", "read_log", "read_table", "source_columns", "table_path"]

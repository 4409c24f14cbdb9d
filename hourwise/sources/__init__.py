"""Table readers and writers, dropped-file parsing and extract sinks."""

from hourwise.sources.sinks import deliver, export_csv, export_json
from hourwise.sources.tables import (
    append_to_table,
    conform,
    ensure_table,
    latest_version,
    overwrite_table,
    read_path,
    read_table,
)

__all__ = [
    "append_to_table",
    "conform",
    "deliver",
    "ensure_table",
    "export_csv",
    "export_json",
    "latest_version",
    "overwrite_table",
    "read_path",
    "read_table",
]

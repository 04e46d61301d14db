"""Reading exports and writing result tables."""

from ledgerlens.sources.exports import (
    EXPORT_SCHEMAS,
    ROW_POS,
    read_csv_export,
    read_export,
    typed_export,
)
from ledgerlens.sources.tables import latest_table, output_root, write_table

__all__ = [
    "EXPORT_SCHEMAS",
    "ROW_POS",
    "latest_table",
    "output_root",
    "read_csv_export",
    "read_export",
    "typed_export",
    "write_table",
]

"""Scans: CSV exports, text lines, named datasets and the project's input tables."""

from orderflow.sources.files import (
    CSV_OPTIONS,
    STORED_CSV_OPTIONS,
    number_lines,
    read_table,
    scan_csv,
    scan_csv_inferred,
    scan_datasets,
    scan_lines,
)

__all__ = ["CSV_OPTIONS", "STORED_CSV_OPTIONS", "number_lines", "read_table", "scan_csv", "scan_csv_inferred", "scan_datasets", "scan_lines"]

"""Readers and writers of the raw inputs and of the CSV hand-over files."""

from tabforge.sources.tables import read_table, table_path
from tabforge.sources.accidents import read_accidents, read_accident_csv
from tabforge.sources.connection_lines import (
    connection_line_errors,
    labeled_text_scan,
    parse_connection_lines,
    read_connection_lines,
    read_labeled_text,
)
from tabforge.sources.run_reports import parse_run_reports, read_run_reports

__all__ = [
    "connection_line_errors",
    "labeled_text_scan",
    "parse_connection_lines",
    "parse_run_reports",
    "read_accident_csv",
    "read_accidents",
    "read_connection_lines",
    "read_labeled_text",
    "read_run_reports",
    "read_table",
    "table_path",
]

"""Readers: stored tables, CSV files, and CSV text stored line by line."""

from coursestats.sources.csv_files import read_departments_csv, read_user_logs_csv
from coursestats.sources.lines import parse_department_lines, parse_export_lines
from coursestats.sources.tables import read_table

__all__ = [
    "parse_department_lines",
    "parse_export_lines",
    "read_departments_csv",
    "read_table",
    "read_user_logs_csv",
]

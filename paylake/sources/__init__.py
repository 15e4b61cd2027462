"""Readers and writers for the payroll tables."""

from paylake.sources.tables import (
    read_table, read_extract, read_cleaned, read_known_agencies, read_known_titles, read_known_employees,
)
from paylake.sources.raw import read_na_tokens, read_raw_csv, header_mapping, standardize_headers, with_extract_names
from paylake.sources.sinks import write_snapshot, read_snapshot, latest_snapshot, write_csv_folder

__all__ = [
    "read_table", "read_extract", "read_cleaned", "read_known_agencies", "read_known_titles",
    "read_known_employees", "read_na_tokens", "read_raw_csv", "header_mapping", "standardize_headers", "with_extract_names",
    "write_snapshot",
    "read_snapshot", "latest_snapshot", "write_csv_folder",
]

"""Readers: landed log tables, raw log text files and CSV hand-off folders."""

from weblens.sources.csv import read_csv_strings, read_csv_typed
from weblens.sources.logs import access_log_tokens, read_access_log, tokens_from_lines
from weblens.sources.tables import read_table

__all__ = [
    "access_log_tokens",
    "read_access_log",
    "read_csv_strings",
    "read_csv_typed",
    "read_table",
    "tokens_from_lines",
]

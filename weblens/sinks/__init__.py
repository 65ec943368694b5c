"""Writers: CSV hand-off folders, single-file exports, catalog tables and warehouses."""

from weblens.sinks.files import append_csv, export_csv, write_partitioned
from weblens.sinks.tables import count_table_rows, overwrite_table, save_table

__all__ = [
    "append_csv",
    "export_csv",
    "overwrite_table",
    "save_table",
    "write_partitioned",
]

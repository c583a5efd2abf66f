"""Where tables come from and go to: Parquet, CSV folders, snapshot tables, scratch space."""

from tabular_insights.sources.csv import read_csv, read_csv_parts, write_csv
from tabular_insights.sources.scratch import fresh_path, reliable_checkpoint, scratch_root, stored
from tabular_insights.sources.tables import read_table, table_path

__all__ = [
    "fresh_path",
    "read_csv",
    "read_csv_parts",
    "read_table",
    "reliable_checkpoint",
    "scratch_root",
    "stored",
    "table_path",
    "write_csv",
]

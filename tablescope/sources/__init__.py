"""Sources and sinks: Parquet tables, CSV files, uploaded CSV text, saved models."""

from tablescope.sources.csv import read_csv, write_csv
from tablescope.sources.models import load_model, save_model
from tablescope.sources.tables import read_table

__all__ = ["read_csv", "write_csv", "read_table", "save_model", "load_model"]

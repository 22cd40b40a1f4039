"""File jobs: writing a table as CSV and reading it back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import tables
from tablescope.session import output_path
from tablescope.sources.csv import read_csv, read_csv_round_trip, write_csv


def write_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every loan as CSV with a header (replacing earlier output) and read it back with its schema."""
    loans = tables.loans(spark, data_dir)
    path = output_path(spark, data_dir, "csv/loans")
    write_csv(loans, path, mode="overwrite")
    return read_csv_round_trip(spark, path, loans.schema)


def load_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every loan as CSV, load it without a schema, and report its columns, types and rows."""
    path = output_path(spark, data_dir, "csv/loans_untyped")
    write_csv(tables.loans(spark, data_dir), path, mode="overwrite")
    loaded = read_csv(spark, path)
    rows = loaded.count()
    columns = [(i, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(loaded.schema.fields, 1)]
    return spark.createDataFrame(columns, "position int, column_name string, data_type string, row_count bigint")


WRITE_CSV_ROUND_TRIP_SQL = "SELECT * FROM loans"

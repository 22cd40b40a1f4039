"""The lending tables: names, shapes and the column roles the jobs use."""

from pyspark.sql import DataFrame, SparkSession

from tablescope.sources.tables import read_table

# Columns of the returned-loans table and their SQL types, in schema order.
LOANS_SCHEMA = [
    ("loan_id", "bigint"),
    ("reader_id", "bigint"),
    ("book_id", "bigint"),
    ("genre", "string"),
    ("year_published", "int"),
    ("loan_period_days", "int"),
    ("reader_age", "int"),
    ("reader_total_loans", "double"),
    ("reader_prev_overdue", "double"),
    ("distance_km", "double"),
    ("copies_available", "int"),
    ("days_overdue", "double"),
    ("fine_amount", "double"),
    ("is_overdue", "int"),
    ("loaned_at", "timestamp_ntz"),
    ("recorded_at", "timestamp_ntz"),
]
LOANS_COLUMNS = [name for name, _ in LOANS_SCHEMA]
NUMERIC_SQL_TYPES = ("smallint", "int", "bigint", "float", "double")
LOANS_NUMERIC = [name for name, t in LOANS_SCHEMA if t in NUMERIC_SQL_TYPES]

# The 13 columns of an uploaded loans export, in header order, with their types.
UPLOAD_SCHEMA = [
    ("reader_id", "bigint"),
    ("book_id", "bigint"),
    ("genre", "string"),
    ("year_published", "int"),
    ("loan_period_days", "int"),
    ("reader_age", "int"),
    ("reader_total_loans", "double"),
    ("reader_prev_overdue", "double"),
    ("distance_km", "double"),
    ("copies_available", "int"),
    ("days_overdue", "double"),
    ("fine_amount", "double"),
    ("is_overdue", "int"),
]

# Features of the overdue classifier: the four that drive lateness, then three more.
OVERDUE_FEATURES = [
    "reader_prev_overdue",
    "distance_km",
    "reader_age",
    "loan_period_days",
    "reader_total_loans",
    "year_published",
    "copies_available",
]
RULE_FEATURES = OVERDUE_FEATURES[:4]
TARGET = "is_overdue"
LOAN_KEY = ["loan_id"]
SEED = 42


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def pending_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pending_loans")


def reader_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reader_stats")


def loan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_uploads")

# Columns of the reader table and their SQL types, in schema order: card facts,
# two nested columns, 24 monthly loan counts (oldest first), fines and notes.
READER_STATS_SCHEMA = (
    [
        ("reader_id", "bigint"),
        ("registered_at", "timestamp_ntz"),
        ("home_branch", "string"),
        ("birth_year", "int"),
        ("card_status", "string"),
        ("recent_genres", "array<string>"),
        ("address", "struct<city:string,postcode:string>"),
    ]
    + [(f"loans_m{m:02d}", "double") for m in range(1, 25)]
    + [("fines_total", "double"), ("notes", "string")]
)
READER_STATS_NUMERIC = [name for name, t in READER_STATS_SCHEMA if t in NUMERIC_SQL_TYPES]

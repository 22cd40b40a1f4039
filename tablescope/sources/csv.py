"""CSV files with a header row.

Reading keeps Spark's CSV defaults (header row, inferred types unless a schema
is given) and passes any other option through. Writing is set up so that a
table comes back unchanged when read with its schema: strings keep their
spaces, quotes are escaped by doubling, nulls are empty fields, NaN is the
text ``NaN`` and timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamp text with all six fractional digits, so nothing is lost on the way.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_TZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ROUND_TRIP_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_TZ_FORMAT,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Scan CSV files with a header row.

    Without ``schema`` the types are inferred, which costs one extra pass over
    the files; give a schema for large inputs. ``multiLine='true'`` is needed
    for quoted line breaks and makes each file one task, so keep such files
    moderately sized (``write_csv`` does).
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    max_records_per_file: int = 1_000_000,
    **options: str,
) -> None:
    """Write ``df`` as CSV files with a header row, one or more per partition.

    By default an existing ``path`` is an error; pass ``mode='overwrite'`` to
    replace earlier output there. Files hold at most ``max_records_per_file``
    records so a multi-line read stays parallel.
    """
    writer = (
        df.write.mode(mode)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", str(max_records_per_file))
    )
    for key, value in {**ROUND_TRIP_OPTIONS, **options}.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_round_trip(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with their schema."""
    return read_csv(spark, path, schema=schema, multiLine="true", **{k: v for k, v in ROUND_TRIP_OPTIONS.items() if k != "header"})

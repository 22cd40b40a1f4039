"""Ingest uploads as they land: the batch ingest, one micro-batch of whole uploads at a time.

An upload lands as a folder of any number of Parquet files of its lines
``(file_id, file_name, line_no, line)``. Once all are there, a row ``(file_id,
path, finished_at)`` that names the folder is added to the folder of finished
uploads, and only these rows are streamed: an upload is taken whole or not at
all. Each batch is validated exactly as the batch job does and replaces its
uploads in the output tables: if a batch is replayed after a failure it
rewrites the same uploads, so nothing is lost or written twice. An upload that
is sent again replaces its older records. Read the tables with
``tablescope.plans.uploads.read_ingested``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.plans.uploads import write_ingest
from tablescope.streaming.common import file_stream, start

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def ingest_stream(
    spark: SparkSession,
    finished_dir: str,
    good_path: str,
    bad_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate newly finished uploads; write valid records and quarantine the rest.

    ``max_files_per_trigger`` counts files of finished uploads' rows, not the
    uploads' own files.
    """
    stream = file_stream(spark, finished_dir, FINISHED_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One path per upload that finished since the last batch.
        latest = batch.groupBy("file_id").agg(F.max_by("path", "finished_at").alias("path"))
        paths = [row["path"] for row in latest.collect()]
        if paths:
            write_ingest(spark.read.schema(LINES_SCHEMA).parquet(*paths), good_path, bad_path)

    return start(stream, handle, checkpoint_dir, "append", available_now, None)

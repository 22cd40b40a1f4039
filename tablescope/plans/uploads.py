"""Upload jobs: load, validate, quarantine, profile and train on uploaded loan CSV files.

Uploads are read from the ``loan_uploads`` table (one row per physical line
of each uploaded file). Ingest checks every record against the declared
13-column loan schema, writes the valid ones to a loans table partitioned by
upload, and writes the rest, with the reason, to a quarantine table. The batch
job covers all uploads and replaces both tables whole; a stream replaces the
uploads that it sees. Running either again over the same uploads adds nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators import models as ML
from tablescope.operators import profile as P
from tablescope.plans import stored, tables
from tablescope.plans.training import REPORT_COLUMNS, model_path
from tablescope.session import output_path
from tablescope.sources import uploads as U

UPLOAD_COLUMNS = [name for name, _ in tables.UPLOAD_SCHEMA]
# The header an accepted export starts with: the 13 demo columns in order.
UPLOAD_HEADER = ",".join(UPLOAD_COLUMNS)
INGEST_COLUMNS = ["file_id", "line_no", *UPLOAD_COLUMNS]
QUARANTINE_COLUMNS = ["file_id", "line_no", "record", "reason"]
REJECTED_COLUMNS = ["file_id", "header", "file_name", "reason"]


def checked_records(lines: DataFrame) -> DataFrame:
    """Every data record of every upload, typed where it fits, with ``valid`` and ``reason``."""
    return U.validate(U.records(lines), tables.UPLOAD_SCHEMA, UPLOAD_HEADER)


def rejected_uploads(lines: DataFrame) -> DataFrame:
    """``file_id, file_name, header, reason`` for each upload whose first line is not the declared header."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_id", "file_name", U.line_text(F.col("line")).alias("header")
    )
    return first.where(F.col("header") != F.lit(UPLOAD_HEADER)).withColumn(
        "reason", F.lit("header is not the 13 declared loan columns in order")
    )


def _write_uploads(df: DataFrame, uploads: DataFrame | None, path: str) -> None:
    """Write ``df`` by upload, replacing the whole table, or only the given ``uploads``.

    Spark replaces a partition only if it gets rows. So each of ``uploads``
    also gets one row that holds nothing but its ``file_id``, which clears the
    old rows of an upload that has no new ones; :func:`read_ingested` leaves
    these rows out.
    """
    mode = "static"
    if uploads is not None:
        df, mode = df.unionByName(uploads, allowMissingColumns=True), "dynamic"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("file_id").parquet(path)


def write_ingest(lines: DataFrame, good_path: str, bad_path: str, replace_all: bool = False) -> None:
    """Validate the uploads in ``lines`` and write three tables, partitioned by ``file_id``.

    * ``good_path``: valid records, typed (``INGEST_COLUMNS``);
    * ``bad_path``: quarantined records with raw text and reason (``QUARANTINE_COLUMNS``);
    * ``<bad_path>_files``: uploads whose header is rejected, and why (``REJECTED_COLUMNS``).

    ``replace_all`` replaces the tables whole, so uploads that are gone from
    ``lines`` go from the tables too; otherwise only the uploads in ``lines``
    are replaced. Read the tables with :func:`read_ingested`. The three
    folders belong to the ingest and hold nothing else. The line states (one
    shuffle of the lines) are persisted until the checked records are built,
    and those until both writes are done, memory first and spilling to disk;
    lost blocks are recomputed from the lines.
    """
    uploads = None if replace_all else lines.select("file_id").distinct()
    states = U.line_states(lines).persist(StorageLevel.MEMORY_AND_DISK)
    # One small row per chunk, used by both the single-line and the multi-line records.
    chunks = U.chunk_summary(states).persist(StorageLevel.MEMORY_AND_DISK)
    checked = U.validate(U.records_from_states(states, chunks), tables.UPLOAD_SCHEMA, UPLOAD_HEADER)
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_uploads(checked.where("valid").select(*INGEST_COLUMNS), uploads, good_path)
        # The checked records are cached now; the line states are no longer needed.
        states.unpersist()
        chunks.unpersist()
        _write_uploads(checked.where(~F.col("valid")).select(*QUARANTINE_COLUMNS), uploads, bad_path)
    finally:
        checked.unpersist()
        chunks.unpersist()
        states.unpersist()
    _write_uploads(rejected_uploads(lines), uploads, f"{bad_path}_files")


def read_ingested(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A table of :func:`write_ingest`, with its declared columns; it may hold no rows at all."""
    kinds = dict(tables.UPLOAD_SCHEMA) | {"file_id": "bigint", "line_no": "bigint"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in columns)
    # The second column is never null in a real row of any of the tables.
    return spark.read.schema(schema).parquet(path).select(*columns).where(F.col(columns[1]).isNotNull())


def _paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return output_path(spark, data_dir, "ingest/loans"), output_path(spark, data_dir, "ingest/quarantine")


def ingested(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written ``(loans, quarantine)`` tables; ingest runs first if the uploads have changed since."""
    good_path, bad_path = _paths(spark, data_dir)
    if not stored.is_current(spark, good_path, data_dir, "loan_uploads"):
        return ingest(spark, data_dir)
    return read_ingested(spark, good_path, INGEST_COLUMNS), read_ingested(spark, bad_path, QUARANTINE_COLUMNS)


def ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest of all uploads; return the written ``(loans, quarantine)`` tables."""
    good_path, bad_path = _paths(spark, data_dir)
    lines = tables.loan_uploads(spark, data_dir)
    stored.run_noted(
        spark, good_path, data_dir, "loan_uploads", lambda: write_ingest(lines, good_path, bad_path, replace_all=True)
    )
    return read_ingested(spark, good_path, INGEST_COLUMNS), read_ingested(spark, bad_path, QUARANTINE_COLUMNS)


def ingest_loan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid loan records of accepted uploads, typed by the declared schema, as written."""
    return ingest(spark, data_dir)[0]


def quarantined_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records ingest rejects, with their upload, first line, raw text and reason."""
    return ingested(spark, data_dir)[1]


def upload_file_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: header accepted, records, kept, quarantined, and kept columns with gaps.

    A report over the tables that ingest wrote, counted per upload. Uploads with no records still get
    a row, from their first line.
    """
    good, bad = ingested(spark, data_dir)
    lines = tables.loan_uploads(spark, data_dir)
    kept = good.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"gap{i}") for i, c in enumerate(UPLOAD_COLUMNS)],
    )
    held = bad.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined_records"))
    files = lines.where(F.col("line_no") == 1).select(
        "file_id", "file_name", (U.line_text(F.col("line")) == F.lit(UPLOAD_HEADER)).alias("header_ok")
    )
    with_gaps = sum((F.when(F.col(f"gap{i}") > 0, 1).otherwise(0) for i in range(len(UPLOAD_COLUMNS))), F.lit(0))
    valid = F.coalesce(F.col("valid_records"), F.lit(0))
    quarantined = F.coalesce(F.col("quarantined_records"), F.lit(0))
    return files.join(kept, "file_id", "left").join(held, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        (valid + quarantined).cast("bigint").alias("records"),
        valid.cast("bigint").alias("valid_records"),
        quarantined.cast("bigint").alias("quarantined_records"),
        F.coalesce(with_gaps, F.lit(0)).cast("int").alias("columns_with_missing"),
    )


def upload_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, what a plain header-row CSV load gives: rows (one per non-blank line) and columns.

    The line-per-record reading of a CSV loader's defaults: a quoted line
    break does not join lines, blank lines are skipped, and the header's
    fields (commas outside quotes) give the column count.
    """
    lines = tables.loan_uploads(spark, data_dir).select(
        "file_id", "file_name", "line_no", U.line_text(F.col("line")).alias("text")
    )
    return lines.groupBy("file_id").agg(
        F.first("file_name").alias("file_name"),
        F.count_if((F.col("line_no") > 1) & (F.trim("text") != "")).cast("bigint").alias("row_count"),
        F.max(F.when(F.col("line_no") == 1, U.field_count(F.col("text")))).cast("int").alias("column_count"),
    )


def upload_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the 13 columns over every valid record of every upload."""
    good, _ = ingested(spark, data_dir)
    return P.profile(good.select(*UPLOAD_COLUMNS)).drop("nullable")


def write_upload_parts(lines: DataFrame, path: str) -> None:
    """Write for each upload in ``lines`` its name and the profile of its valid records in parts.

    An upload without any still has a row.
    """
    good = checked_records(lines).where("valid").select("file_id", *UPLOAD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = lines.groupBy("file_id").agg(F.first("file_name").alias("file_name"))
        names.join(P.profile_parts(good, "file_id"), "file_id", "left").write.mode("overwrite").parquet(path)
    finally:
        good.unpersist()


def current_uploads_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the valid records of the current branch uploads, kept up to date as files arrive.

    An upload replaces earlier ones of the same name. What each upload adds to the profile is
    stored, so only new files of uploads are read; the lines of an upload arrive together.
    """
    parts = stored.summarised(spark, output_path(spark, data_dir, "branch-profile"), data_dir, "branch_uploads", write_upload_parts)
    current = parts.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    schema = T.StructType().fromDDL(", ".join(f"{name} {kind}" for name, kind in tables.UPLOAD_SCHEMA))
    return P.merged_profile(parts.join(current.select("file_id"), "file_id", "left_semi"), schema).drop("nullable")


def upload_and_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default forest trained on the valid upload records (split keyed on upload and line)."""
    good, _ = ingested(spark, data_dir)
    result = ML.train_and_evaluate(
        good, tables.OVERDUE_FEATURES, tables.TARGET, "random_forest", 0.2, tables.SEED,
        key=["file_id", "line_no"], model_path=model_path(spark, data_dir, "upload_forest"), replace_model=True,
    )
    return result.report.select(*REPORT_COLUMNS)


UPLOAD_CSV_LOAD_SQL = r"""
WITH l AS (SELECT file_id, file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM loan_uploads)
SELECT file_id, first(file_name) AS file_name,
       CAST(count_if(line_no > 1 AND trim(text) <> '') AS BIGINT) AS row_count,
       CAST(max(CASE WHEN line_no = 1 THEN
            length(regexp_replace(text, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(text, '"[^"]*"', '', 'g'), ',', '')) + 1
            END) AS INTEGER) AS column_count
FROM l GROUP BY file_id"""


def upload_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid upload records that occur more than once, within or across uploads, with how often.

    Repeated records are kept by ingest (a reader may really borrow twice),
    but they weigh double in training; this lists them for review. One row per
    distinct repeated record: its 13 values, ``copies``, and the number of
    uploads it appears in. The count is a map-side combined aggregate, so a
    record repeated very many times does not land in one task.
    """
    good, _ = ingested(spark, data_dir)
    return (
        good.groupBy(*UPLOAD_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.countDistinct("file_id").cast("bigint").alias("uploads"))
        .where(F.col("copies") > 1)
    )

"""Running profiles of a stream of loan records: gaps per column, table overview, class balance, histogram.

The state is one small aggregate (a row count and a missing count per
column, or a count per class or value), updated by every micro-batch and kept in the
checkpoint; no watermark is used, so a record that arrives late counts like
any other. Each batch overwrites the result table with the current totals,
so ``out_path`` must be a folder given to the stream for its result alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.functions.missing import is_missing, missing_count, pct_half_up
from tablescope.operators.profile import quoted
from tablescope.operators.stats import histogram_of_counts
from tablescope.streaming.common import file_stream, start


def _totals(stream: DataFrame) -> DataFrame:
    fields = stream.schema.fields
    return stream.agg(
        F.count(F.lit(1)).alias("rows"),
        *[missing_count(quoted(f.name), f.dataType).alias(f"miss_{i}") for i, f in enumerate(fields)],
    )


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    return write


def missing_profile_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``column_name, row_count, missing_count, missing_pct`` for every column up to date."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    fields = schema.fields

    def handle(totals: DataFrame, batch_id: int) -> None:
        structs = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"miss_{i}").alias("missing_count"))
            for i, f in enumerate(fields)
        ]
        long = totals.select("rows", F.inline(F.array(*structs))).select(
            "column_name",
            F.col("rows").cast("bigint").alias("row_count"),
            "missing_count",
            pct_half_up("missing_count", "rows").alias("missing_pct"),
        )
        _overwrite(out_path)(long, batch_id)

    return start(_totals(stream), handle, checkpoint_dir, "complete", available_now, None)


def table_overview_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``row_count, column_count, columns_with_missing`` up to date."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    k = len(schema.fields)

    def handle(totals: DataFrame, batch_id: int) -> None:
        gaps = sum((F.when(F.col(f"miss_{i}") > 0, 1).otherwise(0) for i in range(k)), F.lit(0))
        overview = totals.select(
            F.col("rows").cast("bigint").alias("row_count"),
            F.lit(k).cast("int").alias("column_count"),
            gaps.cast("bigint").alias("columns_with_missing"),
        )
        _overwrite(out_path)(overview, batch_id)

    return start(_totals(stream), handle, checkpoint_dir, "complete", available_now, None)


def label_balance_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    target: str,
    out_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``label, count, pct`` of the target's classes up to date."""
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    counts = stream.groupBy(quoted(target).alias("label")).agg(F.count(F.lit(1)).alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch holds one row per class, so the window runs over K rows.
        total = F.sum("count").over(Window.partitionBy(F.lit(0)))
        out = batch.select(
            "label", F.col("count").cast("bigint").alias("count"), pct_half_up(F.col("count"), total).alias("pct")
        )
        _overwrite(out_path)(out, batch_id)

    return start(counts, handle, checkpoint_dir, "complete", available_now, None)


def histogram_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    column: str,
    out_path: str,
    checkpoint_dir: str,
    bins: int = 50,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``bin, bin_start, bin_end, count`` of a numeric column up to date.

    The bins span the range seen so far, so their edges move as it grows. The state therefore
    counts rows by value, spread over all tasks, and every batch bins these counts anew: a value
    always stands in the bin that the present edges give it. The state grows with the number of
    different values, not with the rows.
    """
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    present = stream.where(~is_missing(quoted(column), schema[column].dataType))
    counts = present.groupBy(quoted(column).cast("double").alias("x")).agg(F.count(F.lit(1)).alias("n"))

    def handle(values: DataFrame, batch_id: int) -> None:
        values = values.persist()
        try:
            _overwrite(out_path)(histogram_of_counts(values, bins), batch_id)
        finally:
            values.unpersist()

    return start(counts, handle, checkpoint_dir, "complete", available_now, None)

"""Score open loans as they arrive, writing each loan's prediction once.

A repeated record of a loan is dropped by streaming deduplication on
``loan_id``; its state lives in the checkpoint (use the RocksDB state store
provider for large loan populations). The saved model is loaded once, before
the stream starts. Each micro-batch's predictions go to their own batch
partition with overwrite, so a replayed batch rewrites the same rows;
``out_path`` must be a folder given to the stream for its scores alone.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescope.operators.models import predict
from tablescope.streaming.common import file_stream, start


def scoring_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    model: PipelineModel,
    features: list[str],
    label_type: T.DataType,
    key: str,
    out_col: str,
    out_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    event_time: str | None = None,
    copies_within: str | None = None,
) -> StreamingQuery:
    """Append ``key, out_col`` for each new distinct key; ``out_col`` is null where a feature is missing.

    By default every key seen is remembered, so a copy arriving at any later
    time is dropped. Where copies are known to arrive within a bounded delay
    of each other, pass ``event_time`` and ``copies_within`` (for example
    ``"7 days"``): keys are then forgotten once the watermark passes them,
    which bounds the state.
    """
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    if event_time and copies_within:
        # Watermarks need a zoned timestamp; only the delays between rows matter here.
        stream = (
            stream.select(key, F.col(event_time).cast("timestamp").alias("_event_time"), *features)
            .withWatermark("_event_time", copies_within)
            .dropDuplicatesWithinWatermark([key])
            .drop("_event_time")
        )
    else:
        stream = stream.select(key, *features).dropDuplicates([key])

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = predict(model, batch, features, label_type, out_col).select(key, out_col)
        scored.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start(stream, handle, checkpoint_dir, "append", available_now, None)


def read_scores(spark: SparkSession, out_path: str, key: str, out_col: str) -> DataFrame:
    """The scores written so far, one row per key."""
    return spark.read.parquet(out_path).select(key, out_col)

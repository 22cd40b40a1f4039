"""The corpus pipeline: from raw documents to tokenised training text.

Each stage takes the session, the documents its predecessor kept and the data folder, and
returns what goes on. Between stages, documents are written to the shared folder, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.decontamination import drop_leaks
from tablescope.llm.exact_dedup import drop_exact_copies
from tablescope.llm.near_duplicates import drop_near_duplicates
from tablescope.llm.pieces import MODEL_FILE, encode_texts
from tablescope.llm.quality import grade_texts, quality_model
from tablescope.session import shared_dir
from tablescope.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor or toxic than good."""
    graded = grade_texts(docs, quality_model(spark, sf_dir))
    return graded.where("top_probability >= 0.5").select(*docs.columns)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are linked by a similarity of 0.8 or more."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the pieces of every text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", select_quality),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows.

    What a stage has written is removed once the next one has finished.
    """
    folder = f"{shared_dir(spark)}/tablescope/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number > 1:
            done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return docs

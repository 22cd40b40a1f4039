"""Exact copies of texts, found by sorting the content itself.

Spark samples the normalised texts to choose range splitters, sends each range of
texts to one partition and sorts it on disk as needed, so equal texts end up next
to each other. Comparing whole neighbours then gives the groups. A salt in the sort
key splits a text with very many copies over several partitions; their partial
groups meet again as one short row each. Only built-in column functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.session import shared_dir
from tablescope.sources.tables import read_table

# A group of copies is sorted in up to this many pieces.
COPY_SALTS = 32
# Characters of the text that lead the sort key; sampled splitters stay this short.
KEY_CHARS = 48


def normalised(text: str):
    """The text with A-Z lower-cased and null as empty; other letters keep their case."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id that stays, the group's size and whether this row stays.

    Of equal texts the row with the largest id stays. A null text is an empty one,
    and a null id is smaller than any other. Of rows that repeat an id and a text,
    one stays. ``text_sha256`` is the digest of the normalised text in UTF-8.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("content")).select(
        "doc_id",
        "content",
        F.substring("content", 1, KEY_CHARS).alias("head"),
        F.xxhash64("content").alias("tie"),
        F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SALTS)).alias("salt"),
    )
    piece = Window.partitionBy("head", "tie", "salt", "content")
    pieces = (
        keyed.repartitionByRange("head", "tie", "salt")
        .select(
            "doc_id",
            "salt",
            F.row_number().over(piece.orderBy(F.col("doc_id").desc_nulls_last())).alias("place"),
            F.count("*").over(piece).alias("copies"),
            F.sha2("content", 256).alias("text_sha256"),
        )
        .checkpoint()
    )
    group = Window.partitionBy("text_sha256")
    first = group.orderBy(F.col("doc_id").desc_nulls_last())
    whole = pieces.where("place = 1").select(
        "text_sha256",
        "salt",
        F.max("doc_id").over(group).alias("keep_id"),
        F.sum("copies").over(group).alias("group_size"),
        (F.row_number().over(first) == 1).alias("leads"),
    )
    return pieces.join(whole, ["text_sha256", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("leads") & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows and columns with one row left of each group of equal texts."""
    digest = "_" * max(map(len, docs.columns)) + "_digest"  # longer than any column's name
    kept = exact_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept_digest"))
    rows = docs.withColumn(digest, F.sha2(normalised(text_col), 256))
    same = rows[id_col].eqNullSafe(kept["_id"]) & (rows[digest] == kept["_kept_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return exact_copies(read_table(spark, data_dir, "documents"))

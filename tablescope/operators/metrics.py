"""Scoring predictions and describing targets: accuracy, confusion matrix, class balance, class indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import pct_half_up
from tablescope.operators.profile import quoted


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: ``correct, total, accuracy_pct`` (half up to 2 places, 0 on no rows)."""
    agg = df.agg(
        F.count_if(quoted(label) == quoted(prediction)).cast("bigint").alias("correct"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    return agg.select("correct", "total", pct_half_up("correct", "total").alias("accuracy_pct"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per ``(true_label, predicted_label)`` over the union of both class sets, zero cells included.

    The counts are one grouped aggregate; the K x K grid is generated from the
    (small) set of classes seen in it, so no join with the input is needed.
    """
    counts = (
        df.where(quoted(label).isNotNull() & quoted(prediction).isNotNull())
        .groupBy(quoted(label).alias("true_label"), quoted(prediction).alias("predicted_label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    classes = counts.agg(
        F.array_sort(F.array_union(F.collect_set("true_label"), F.collect_set("predicted_label"))).alias("classes")
    )
    grid = classes.select(F.explode("classes").alias("true_label"), "classes").select(
        "true_label", F.explode("classes").alias("predicted_label")
    )
    return (
        grid.join(counts, ["true_label", "predicted_label"], "left")
        .select("true_label", "predicted_label", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("true_label", "predicted_label")
    )


def label_balance(df: DataFrame, target: str, out: str = "label") -> DataFrame:
    """Class counts and shares of ``target``: ``label, count, pct``; null is a class of its own."""
    total = df.count()
    counts = df.groupBy(quoted(target).alias(out)).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return counts.select(out, "count", pct_half_up(F.col("count"), F.lit(total)).alias("pct"))


def class_values(df: DataFrame, target: str) -> DataFrame:
    """``v``: the distinct non-null values of a discrete target.

    A float target with a fractional value is rejected: it is not a class label.
    """
    data_type = df.schema[target].dataType
    values = df.select(quoted(target).alias("v")).where(F.col("v").isNotNull())
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        fractional = values.where((F.col("v") != F.floor("v")) | F.isnan(F.col("v").cast("double"))).limit(1).count()
        if fractional:
            raise ValueError(f"target {target!r} has fractional values; it is not a class label")
    return values.distinct()


def class_labels(df: DataFrame, target: str) -> list:
    """Distinct non-null values of a discrete target, sorted in its own type's order.

    Numbers sort numerically (1, 2, 10) and strings by code point, case and
    spaces kept. The list comes to the driver, as a classifier's dictionary does.
    """
    return sorted(r["v"] for r in class_values(df, target).collect())


def label_encoding(df: DataFrame, target: str) -> DataFrame:
    """``label, label_index``: each distinct value's rank from 0 in sorted order."""
    rank = F.row_number().over(Window.orderBy("v")) - 1
    return class_values(df, target).select(F.col("v").alias("label"), rank.cast("int").alias("label_index"))

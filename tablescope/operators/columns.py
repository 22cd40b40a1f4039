"""Choosing columns and rows: numeric columns, complete rows, missing rows, feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import is_missing
from tablescope.functions.types import is_numeric, sql_type_name
from tablescope.operators.profile import quoted


def numeric_columns(df: DataFrame, extended: bool = False) -> list[str]:
    """Names of the short, int, bigint, float and double columns, in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType, extended)]


def select_numeric(df: DataFrame, extended: bool = False) -> DataFrame:
    """Keep only the numeric columns (``extended`` adds byte and decimal)."""
    return df.select(*[quoted(n) for n in numeric_columns(df, extended)])


def numeric_column_report(df: DataFrame, extended: bool = False) -> DataFrame:
    """``position, column_name, data_type`` of each numeric column; position is in the full schema."""
    rows = [
        (i + 1, f.name, sql_type_name(f.dataType))
        for i, f in enumerate(df.schema.fields)
        if is_numeric(f.dataType, extended)
    ]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def complete_predicate(df: DataFrame, cols: Sequence[str]) -> Column:
    """True where none of ``cols`` is null, nor NaN for float and double columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(quoted(c), types[c])
    return cond


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols`` and keep the rows with no null or NaN in any of them.

    Infinity is a value; identical rows are all kept.
    """
    return df.select(*[quoted(c) for c in cols]).where(complete_predicate(df, cols))


def missing_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows, all columns, where ``col`` is null (or NaN for float and double)."""
    data_type = df.schema[col].dataType
    return df.where(is_missing(quoted(col), data_type))


def assemble_features(
    df: DataFrame, cols: Sequence[str], out: str = "features", as_array: bool = False
) -> DataFrame:
    """Pack numeric ``cols`` into one feature column ``out``, element i being ``cols[i]``.

    By default ``out`` is an ML vector (``VectorAssembler``; a null or NaN
    feature raises, so drop such rows first with :func:`complete_cases`).
    ``as_array=True`` gives an ``array<double>`` built by a plain expression.
    """
    if as_array:
        return df.withColumn(out, F.array(*[quoted(c).cast("double") for c in cols]))
    assembler = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")
    return assembler.transform(df)


def vector_as_array(df: DataFrame, col: str) -> DataFrame:
    """Turn an ML vector column into ``array<double>``."""
    return df.withColumn(col, vector_to_array(F.col(col)))

"""Column profiles: schema, missing values and describe statistics.

A profile is one aggregate over the table: every column's missing count and
statistics are computed in the same scan, then turned into one row per column
inside Spark. Only the schema is read on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import is_missing, missing_count, pct_half_up, severity
from tablescope.functions.types import is_numeric, sql_type_name

PROFILE_COLUMNS = [
    "position", "column_name", "data_type", "nullable", "missing_count", "missing_pct",
    "severity", "count", "mean", "stddev", "min_num", "max_num", "min_str", "max_str",
]
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "stddev", "min_num", "max_num", "min_str", "max_str"]


def quoted(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def schema_report(df: DataFrame) -> DataFrame:
    """Position (from 1), name, SQL type name and nullability of each top-level column."""
    rows = [
        (i + 1, f.name, sql_type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def _wide_profile(df: DataFrame) -> DataFrame:
    """One row: the row count and, per column i, its missing count ``miss_i``."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(missing_count(quoted(f.name), f.dataType).alias(f"miss_{i}"))
    return df.agg(*aggs)


def _entry(i: int, name: str, data_type: T.DataType) -> Column:
    """One column's contribution to the profile, for one row."""
    c = quoted(name)
    null_d = F.lit(None).cast("double")
    numeric = is_numeric(data_type, extended=True)
    text = isinstance(data_type, T.StringType)
    number = c.cast("double") if numeric else c.try_cast("double") if text else null_d
    return F.struct(
        F.lit(i).alias("i"),
        is_missing(c, data_type).alias("missing"),
        (c.isNotNull() if numeric or text else F.lit(None).cast("boolean")).alias("present"),
        number.alias("number"),
        (c.cast("double") if numeric else null_d).alias("num"),
    )


def _string_extremes(df: DataFrame) -> DataFrame:
    """``i, min_str, max_str`` of the string columns: one global aggregate over those columns only.

    Kept apart from the grouped profile because string minima and maxima
    need variable-width buffers, which would turn the grouped hash
    aggregate into a sort of every entry.
    """
    spark = df.sparkSession
    text = [(i, f.name) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    if not text:
        return spark.createDataFrame([], "i int, min_str string, max_str string")
    wide = df.agg(
        *[F.min(quoted(n)).alias(f"lo_{i}") for i, n in text],
        *[F.max(quoted(n)).alias(f"hi_{i}") for i, n in text],
    )
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.col(f"lo_{i}").alias("min_str"), F.col(f"hi_{i}").alias("max_str"))
                    for i, _ in text
                ]
            )
        )
    )


def profile(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Profile every column in one scan.

    Columns: ``position, column_name, data_type, nullable, missing_count,
    missing_pct, severity, count, mean, stddev, min_num, max_num, min_str,
    max_str``. Missing is null, or NaN for float and double. ``count`` counts
    non-null values (NaN included); a NaN makes mean, stddev and ``max_num``
    NaN while ``min_num`` skips it. String columns get mean and stddev over
    values that read as numbers and code-point ``min_str``/``max_str``;
    other types get nulls.

    Each row is unpivoted into one small entry per column and the entries are
    aggregated by column number: one scan for every missing count and
    numeric statistic, a fixed handful of hash aggregates however wide the
    table, combined map-side. String minima and maxima come from a second,
    narrower aggregate over the string columns alone.
    """
    fields = df.schema.fields
    if not fields:
        return _report(df.sparkSession, df.schema, None, threshold)
    entries = df.select(F.inline(F.array(*[_entry(i, f.name, f.dataType) for i, f in enumerate(fields)])))
    per_column = entries.groupBy("i").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").cast("bigint").alias("missing_count"),
        F.count_if("present").cast("bigint").alias("count"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("stddev"),
        F.min("num").alias("min_num"),
        F.max("num").alias("max_num"),
    )
    return _report(df.sparkSession, df.schema, per_column.join(F.broadcast(_string_extremes(df)), "i", "left"), threshold)


def _report(spark: SparkSession, schema: T.StructType, per_column: DataFrame | None, threshold: float) -> DataFrame:
    """The finished profile from each column's totals; a column without any has no rows."""
    meta = spark.createDataFrame(
        [
            (i, f.name, sql_type_name(f.dataType), f.nullable, is_numeric(f.dataType, True) or isinstance(f.dataType, T.StringType))
            for i, f in enumerate(schema.fields)
        ],
        "i int, column_name string, data_type string, nullable boolean, describable boolean",
    )
    if per_column is None:
        return meta.select(*[F.lit(None).alias(c) for c in PROFILE_COLUMNS]).limit(0)
    # The totals have one row per column, so they are broadcast.
    joined = meta.join(F.broadcast(per_column), "i", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    missing = F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint")
    pct = pct_half_up(missing, rows)
    return joined.select(
        (F.col("i") + 1).cast("int").alias("position"),
        "column_name",
        "data_type",
        "nullable",
        missing.alias("missing_count"),
        pct.alias("missing_pct"),
        severity(pct, threshold).alias("severity"),
        F.when(F.col("describable"), F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("count"),
        "mean", "stddev", "min_num", "max_num", "min_str", "max_str",
    )


def profile_parts(df: DataFrame, key: str) -> DataFrame:
    """The profile of each group of rows with one value of ``key``, in a form that can be added up.

    One small row per group and column ``i``; ``key`` is not profiled. See :func:`merged_profile`.
    """
    fields = [f for f in df.schema.fields if f.name != key]
    entries = df.select(quoted(key), F.inline(F.array(*[_entry(i, f.name, f.dataType) for i, f in enumerate(fields)])))
    numbers = entries.groupBy(key, "i").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").alias("missing_count"),
        F.count_if("present").alias("count"),
        F.count("number").alias("numbers"),
        F.avg("number").alias("mean"),
        (F.var_pop("number") * F.count("number")).alias("squares"),
        F.min("num").alias("min_num"),
        F.max("num").alias("max_num"),
    )
    text = [(i, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    if not text:
        return numbers.withColumns({"min_str": F.lit(None).cast("string"), "max_str": F.lit(None).cast("string")})
    extremes = [F.struct(F.min(quoted(n)).alias("min_str"), F.max(quoted(n)).alias("max_str")).alias(f"x{i}") for i, n in text]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"x{i}.min_str"), F.col(f"x{i}.max_str")) for i, _ in text])
    return numbers.join(df.groupBy(key).agg(*extremes).select(key, F.inline(entries)), [key, "i"], "left")


def merged_profile(parts: DataFrame, schema: T.StructType, threshold: float = 10.0) -> DataFrame:
    """:func:`profile` of all rows behind ``parts``, without reading them again.

    ``schema`` is that of the profiled columns. Squared deviations are added up around the
    overall mean, as exactly as in one scan.
    """
    known = parts.where("i is not null")
    totals = known.groupBy("i").agg(
        *[F.sum(c).alias(c) for c in ("rows", "missing_count", "count", "numbers")],
        F.try_divide(F.sum(F.col("numbers") * F.col("mean")), F.sum("numbers")).alias("mean"),
        *[F.min(c).alias(c) for c in ("min_num", "min_str")],
        *[F.max(c).alias(c) for c in ("max_num", "max_str")],
    )
    # One row per column.
    around = known.join(F.broadcast(totals.select("i", F.col("mean").alias("overall"))), "i")
    squares = around.groupBy("i").agg(F.sum(F.expr("squares + numbers * (mean - overall) * (mean - overall)")).alias("squares"))
    stddev = F.when(F.col("numbers") > 1, F.sqrt(F.try_divide(F.col("squares"), F.col("numbers") - 1)))
    return _report(parts.sparkSession, schema, totals.join(F.broadcast(squares), "i").withColumn("stddev", stddev), threshold)


def missing_profile(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per column: position, name, type, missing count, rounded percent and grade, in one scan."""
    fields = df.schema.fields
    wide = _wide_profile(df)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(sql_type_name(f.dataType)).alias("data_type"),
            F.col(f"miss_{i}").alias("missing_count"),
        )
        for i, f in enumerate(fields)
    ]
    long = wide.select("rows", F.inline(F.array(*structs)))
    pct = pct_half_up("missing_count", "rows")
    return long.select(
        "position", "column_name", "data_type", "missing_count",
        pct.alias("missing_pct"), severity(pct, threshold).alias("severity"),
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, column count, and columns whose missing *count* is above 0 (one scan)."""
    fields = df.schema.fields
    wide = _wide_profile(df)
    with_gaps = sum(
        (F.when(F.col(f"miss_{i}") > 0, 1).otherwise(0) for i in range(len(fields))),
        F.lit(0),
    )
    return wide.select(
        F.col("rows").cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"),
        with_gaps.cast("bigint").alias("columns_with_missing"),
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed ``describe``: one row per numeric or string column.

    Columns: ``column_name, count, mean, stddev, min_num, max_num, min_str, max_str``.
    """
    from tablescope.functions.types import is_describable

    names = list(cols) if cols is not None else [f.name for f in df.schema.fields if is_describable(f.dataType)]
    picked = df.select(*[quoted(n) for n in names])
    return profile(picked).select(*DESCRIBE_COLUMNS)


def grouped_missing_profile(
    df: DataFrame, key: Column, key_name: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Missing counts per group and column, one aggregate over the table.

    Returns ``<key_name>, column_name, row_count, missing_count, missing_pct``
    for every group and every column not in ``exclude`` (pass the columns the
    key is built from); groups with no gaps in a column still get a row with 0. The
    aggregate is combined map-side, so a group holding most rows does not
    land in one task.
    """
    fields = [f for f in df.schema.fields if f.name not in set(exclude)]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        missing_count(quoted(f.name), f.dataType).alias(f"miss_{i}") for i, f in enumerate(fields)
    ]
    grouped = df.groupBy(key.alias(key_name)).agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"miss_{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ]
    long = grouped.select(key_name, "rows", F.inline(F.array(*structs)))
    return long.select(
        key_name,
        "column_name",
        F.col("rows").cast("bigint").alias("row_count"),
        "missing_count",
        pct_half_up("missing_count", "rows").alias("missing_pct"),
    )


def missing_severity(df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``column_name, missing_count, missing_pct, severity``: each column graded by its rounded percent."""
    return missing_profile(df, threshold).select("column_name", "missing_count", "missing_pct", "severity")

"""Running totals over sorted tables of any size, and what follows from them.

A running total needs all earlier rows, yet no task may hold a whole group. Rows are
therefore sorted into ranges over all tasks, each range adds up its own rows, and a group
that goes on over several ranges gets the totals of the ranges before. Each range begins
in the middle of one group at most, so these totals are few, whatever the data.

On this rest the measures that need the exact order of values: how well a column separates
two classes, how far two distributions lie apart, and quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import is_missing, pct_half_up
from tablescope.functions.types import is_floating, is_numeric
from tablescope.operators.columns import numeric_columns
from tablescope.operators.profile import quoted
from tablescope.session import shared_dir

RANGE = "_range"
# A value to sort by: whole numbers keep all their digits, other numbers are doubles.
VALUE = ["whole", "number"]


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before``: the sum over the rows of the same group that sort strictly earlier.

    Groups are equal in ``by`` (null is a group), rows sort by ``order`` (nulls first), and rows
    that tie do not count for each other. The first row has 0.
    """
    shared_dir(df.sparkSession)
    sums = [F.sum(v).alias(v) for v in values]
    ranged = df.repartitionByRange(*by, *order).withColumn(RANGE, F.spark_partition_id()).checkpoint()
    begun = ranged.groupBy(RANGE).agg(F.min(F.struct(*by)).alias("group")).select("group.*").distinct()
    parts = _same(ranged, F.broadcast(begun), by).groupBy(*by, RANGE).agg(*sums)
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*by, RANGE, *[F.sum(v).over(earlier).alias(f"{v}_carried") for v in values])

    upto = Window.partitionBy(RANGE, *by).orderBy(*order)
    ties = Window.partitionBy(RANGE, *by, *order)
    within = ranged.select("*", *[(F.sum(v).over(upto) - F.sum(v).over(ties)).alias(f"{v}_before") for v in values])
    joined = _same(within, F.broadcast(carried), [*by, RANGE], "left")
    return joined.select(
        *df.columns, *[(F.col(f"{v}_before") + F.coalesce(f"{v}_carried", F.lit(0))).alias(f"{v}_before") for v in values]
    )


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null; the left side's keys stay."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    equal = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(right, equal, how).drop(*[f"_right_{k}" for k in keys])


def counts_before(df: DataFrame, by: str, at: str, known: dict[str, Column]) -> DataFrame:
    """Add to each row how many rows of its group were known when it happened.

    ``known`` gives for each new column the time from which a row counts there (null: never).
    Only times strictly before the row's own time ``at`` count, so rows made at one instant do
    not see each other. Groups may have any number of rows.
    """
    nothing = [F.lit(0).cast("bigint").alias(name) for name in known]
    row = F.struct(*[quoted(c) for c in df.columns])
    asking = df.select(quoted(by).alias("group"), quoted(at).alias("moment"), row.alias("row"), *nothing)
    counted = df.select(
        quoted(by).alias("group"),
        F.inline(F.array(*[
            F.struct(time.alias("moment"), *[F.lit(int(name == other)).cast("bigint").alias(other) for other in known])
            for name, time in known.items()
        ])),
    )
    counted = counted.where("moment is not null").withColumn("row", F.lit(None).cast(asking.schema["row"].dataType))
    totals = running_totals(asking.unionByName(counted), ["group"], ["moment"], list(known)).where("row is not null")
    return totals.select("row.*", *[F.col(f"{name}_before").alias(name) for name in known])


def value_counts(df: DataFrame, columns: Sequence[str], counts: dict[str, Column]) -> DataFrame:
    """Each column's different values with the number of rows for which each of ``counts`` is true.

    One row per ``column_name`` and value. Numbers stand in ``whole`` or ``number``, strings in
    ``text``; missing values (null, or NaN) are one row in which all three are null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for name in columns:
        kind, c = types[name], quoted(name)
        floating, whole = is_floating(kind), is_numeric(kind) and not is_floating(kind)
        if not (floating or whole or isinstance(kind, T.StringType)):
            raise ValueError(f"values of {name} cannot be counted: {kind.simpleString()}")
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(F.lit(whole), c if whole else None).cast("bigint").alias("whole"),
                F.when(F.lit(floating) & ~is_missing(c, kind), c if floating else None).cast("double").alias("number"),
                F.when(F.lit(not (floating or whole)), c).cast("string").alias("text"),
            )
        )
    flags = df.select(*[quoted(c) for c in columns], *[test.alias(f"_{name}") for name, test in counts.items()])
    rows = flags.select(*[f"_{name}" for name in counts], F.inline(F.array(*entries)))
    return rows.groupBy("column_name", *VALUE, "text").agg(*[F.count_if(f"_{name}").alias(name) for name in counts])


def separation(df: DataFrame, label: str, columns: Sequence[str] | None = None) -> DataFrame:
    """How well each numeric column alone tells rows with ``label`` 1 from those with 0.

    ``auc`` is the share of pairs of one row each in which the row labelled 1 has the larger
    value, ties counting half: 0.5 means no separation, 0 and 1 a column that gives the label
    away. It is null if a class has no rows. Missing values are left out column by column.
    """
    columns = list(columns) if columns is not None else [c for c in numeric_columns(df) if c != label]
    counts = value_counts(df, columns, {"ones": quoted(label) == 1, "zeros": quoted(label) == 0})
    present = running_totals(counts.where("whole is not null or number is not null"), ["column_name"], VALUE, ["zeros"])
    wins = F.sum(F.expr("cast(ones as decimal(19,0)) * cast(2 * zeros_before + zeros as decimal(19,0))"))
    found = present.groupBy("column_name").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), wins.alias("wins"))
    pairs = F.expr("2 * cast(ones as double) * cast(zeros as double)")
    return _listed(df, columns).join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("ones", F.lit(0)).alias("ones"),
        F.coalesce("zeros", F.lit(0)).alias("zeros"),
        F.when((F.col("ones") > 0) & (F.col("zeros") > 0), F.col("wins").cast("double") / pairs).alias("auc"),
    )


def _listed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def distribution_gap(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing percent and mean of each column in two tables, and how far its distributions differ.

    ``max_gap`` is the largest difference, over all numbers v, between the tables' shares of
    values that are at most v (the Kolmogorov-Smirnov distance), on exact values. Means and
    the gap are null where a table that they need has no value.
    """
    keys = ["column_name", *VALUE, "text"]
    one, two = (value_counts(df, columns, {"n": F.lit(True)}) for df in (first, second))
    none = F.lit(0).cast("bigint")
    both = one.select(*keys, F.col("n").alias("a"), none.alias("b")).unionByName(two.select(*keys, none.alias("a"), F.col("n").alias("b")))
    both = both.groupBy(keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    both = both.withColumn("value", F.coalesce(F.col("number"), F.col("whole").cast("double")))
    # One row per column, a number that the caller's list fixes.
    totals = both.groupBy("column_name").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in "ab"],
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(side))), F.lit(0)).alias(f"{side}_values") for side in "ab"],
        *[F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))).alias(f"{side}_sum") for side in "ab"],
    )
    present = running_totals(both.where("value is not null"), ["column_name"], VALUE, ["a", "b"])
    share = {side: (F.col(f"{side}_before") + F.col(side)) / F.col(f"{side}_values") for side in "ab"}
    gaps = (
        present.join(F.broadcast(totals.where("a_values > 0 and b_values > 0")), "column_name")
        .groupBy("column_name")
        .agg(F.max(F.abs(share["a"] - share["b"])).alias("max_gap"))
    )
    rows = _listed(first, columns).join(totals, "column_name", "left").join(gaps, "column_name", "left")
    missing = {side: F.coalesce(F.col(f"{side}_rows") - F.col(f"{side}_values"), F.lit(0)) for side in "ab"}
    return rows.select(
        "column_name",
        *[pct_half_up(missing[s], F.coalesce(f"{s}_rows", F.lit(0))).alias(f"{s}_missing_pct") for s in "ab"],
        *[F.when(F.col(f"{s}_values") > 0, F.col(f"{s}_sum") / F.col(f"{s}_values")).alias(f"{s}_mean") for s in "ab"],
        "max_gap",
    )


QUARTILES = {"q25": 25, "median": 50, "q75": 75}


def value_distribution(df: DataFrame) -> DataFrame:
    """Distinct values, the most frequent value and exact quartiles of numeric and string columns.

    Missing values are left out. Of equally frequent values the smallest is shown. A quartile
    is the smallest value that at least so many percent of the values do not exceed.
    """
    columns = [f.name for f in df.schema.fields if is_numeric(f.dataType) or isinstance(f.dataType, T.StringType)]
    counts = value_counts(df, columns, {"n": F.lit(True)}).where("whole is not null or number is not null or text is not null")
    shared_dir(df.sparkSession)
    counts = counts.checkpoint()
    common = F.min(F.struct((-F.col("n")).alias("n"), *VALUE, "text"))
    per_column = counts.groupBy("column_name").agg(F.count("*").alias("distinct_count"), common.alias("top"), F.sum("n").alias("rows"))
    running = running_totals(counts.where("text is null").drop("text"), ["column_name"], VALUE, ["n"])
    # One row per column of the table.
    running = running.join(F.broadcast(per_column.select("column_name", "rows")), "column_name")
    value = F.struct(*VALUE)
    reached = {q: F.expr(f"100 * cast(n_before + n as decimal(20,0)) >= {pct} * cast(rows as decimal(20,0))") for q, pct in QUARTILES.items()}
    quartiles = running.groupBy("column_name").agg(*[F.min(F.when(test, value)).alias(q) for q, test in reached.items()])

    def number(c: str) -> Column:
        return F.coalesce(F.col(f"{c}.number"), F.col(f"{c}.whole").cast("double"))

    return _listed(df, columns).join(per_column, "column_name", "left").join(quartiles, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"),
        number("top").alias("top_num"),
        F.col("top.text").alias("top_str"),
        *[number(q).alias(q) for q in QUARTILES],
    )

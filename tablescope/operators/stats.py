"""Histograms and correlation matrices, computed on the whole table.

Both are aggregates: a histogram is a min/max pass followed by a grouped
count of bin numbers, and a correlation matrix is one pass of matrix
products. Only their small results (bin edges, the k x k matrix) pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.missing import is_missing
from tablescope.functions.random import uniform
from tablescope.operators.columns import complete_predicate, numeric_columns
from tablescope.operators.profile import quoted

HISTOGRAM_COLUMNS = ["bin", "bin_start", "bin_end", "count"]
CORRELATION_COLUMNS = ["column_x", "column_y", "correlation"]
# Rows whose median stands for a column's typical value.
TYPICAL_ROWS = 100


# ---------------------------------------------------------------- histograms


def bin_range(lo: float | None, hi: float | None, n: int) -> tuple[float, float]:
    """The histogram range: min to max, ``v +/- 0.5`` for a constant, ``[0, 1]`` when empty."""
    if n == 0 or lo is None or hi is None:
        return 0.0, 1.0
    if lo in (float("inf"), float("-inf")) or hi in (float("inf"), float("-inf")):
        raise ValueError("histogram range is infinite: the column holds an infinite value")
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin number of ``x`` for equal-width bins on ``[lo, hi]``, as one expression.

    Bin i is ``[lo + i*step, lo + (i+1)*step)``, the last one closed at ``hi``.
    The first guess from the scaled value is corrected by comparing with the
    edges themselves, so a value on an edge lands where the edges say. For
    many columns at once use :func:`with_bins`, which generates far less code.
    """
    return _corrected(x, _guess(x, lo, hi, bins), lo, hi, bins)


def _guess(x: Column, lo: float, hi: float, bins: int) -> Column:
    return F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1)).cast("int")


def _corrected(x: Column, guess: Column, lo: float, hi: float, bins: int) -> Column:
    step = (hi - lo) / bins
    left = F.lit(lo) + guess.cast("double") * F.lit(step)
    right = F.lit(lo) + (guess + 1).cast("double") * F.lit(step)
    fixed = F.when(x < left, guess - 1).when((guess < bins - 1) & (x >= right), guess + 1).otherwise(guess)
    return F.greatest(F.least(fixed, F.lit(bins - 1)), F.lit(0))


def with_bins(
    df: DataFrame,
    specs: Sequence[tuple[str, float, float, str]],
    bins: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add bin numbers for ``(value_col, lo, hi, out_col)`` specs; values are doubles, null stays null.

    The first guess of every column is its own projection and the edge
    correction a second one, so the generated code holds each guess once.
    """
    guessed = df.select(
        *keep,
        *[F.col(v) for v, _, _, _ in specs],
        *[_guess(F.col(v), lo, hi, bins).alias(f"_guess_{i}") for i, (v, lo, hi, _) in enumerate(specs)],
    )
    return guessed.select(
        *keep,
        *[
            F.when(F.col(v).isNotNull(), _corrected(F.col(v), F.col(f"_guess_{i}"), lo, hi, bins)).alias(out)
            for i, (v, lo, hi, out) in enumerate(specs)
        ],
    )


def _edges(bin_col: Column, lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    step = (hi - lo) / F.lit(float(bins))
    start = lo + bin_col.cast("double") * step
    end = F.when(bin_col == bins - 1, hi).otherwise(lo + (bin_col + 1).cast("double") * step)
    return start, end


def _present_values(df: DataFrame, col: str) -> DataFrame:
    data_type = df.schema[col].dataType
    return df.select(quoted(col).cast("double").alias("x")).where(~is_missing(F.col("x"), data_type))


def histogram(
    df: DataFrame,
    col: str,
    bins: int = 50,
    max_rows: int | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Counts of ``col``'s non-missing values in ``bins`` equal-width bins from min to max.

    Returns ``bin, bin_start, bin_end, count`` with every bin present. The
    whole column is binned; ``max_rows`` keeps only the first ``max_rows``
    non-missing values in ``order_by`` order, as a capped chart does.
    """
    spark = df.sparkSession
    if max_rows is not None:
        if not order_by:
            raise ValueError("max_rows needs order_by so that 'first' is repeatable")
        from tablescope.operators.sampling import first_rows

        data_type = df.schema[col].dataType
        present = df.where(~is_missing(quoted(col), data_type))
        values = first_rows(present, list(order_by), max_rows).select(quoted(col).cast("double").alias("x"))
    else:
        values = _present_values(df, col)
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = bin_range(stats["lo"], stats["hi"], stats["n"])
    counts = with_bins(values, [("x", lo, hi, "bin")], bins).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return _zero_filled(spark.range(bins).select(F.col("id").cast("int").alias("bin")), counts, lo, hi, bins)


def histogram_of_counts(values: DataFrame, bins: int = 50) -> DataFrame:
    """:func:`histogram` of a column given as different values ``x`` (no missing ones) and their counts ``n``."""
    found = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).first()
    lo, hi = bin_range(found["lo"], found["hi"], found["n"])
    counts = with_bins(values, [("x", lo, hi, "bin")], bins, keep=["n"]).groupBy("bin").agg(F.sum("n").alias("count"))
    return _zero_filled(values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), counts, lo, hi, bins)


def _zero_filled(grid: DataFrame, counts: DataFrame, lo: float, hi: float, bins: int) -> DataFrame:
    start, end = _edges(F.col("bin"), F.lit(lo), F.lit(hi), bins)
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            start.alias("bin_start"),
            end.alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def grouped_histogram(df: DataFrame, col: str, key: Column, key_name: str, bins: int = 50) -> DataFrame:
    """Histograms of ``col`` per group, all on the column's overall range so they can be compared.

    Returns ``<key_name>, bin, bin_start, bin_end, count`` with every bin of
    every group present. One min/max pass, then one grouped count of
    ``(group, bin)`` pairs, combined map-side so a large group does not
    land in one task.
    """
    spark = df.sparkSession
    data_type = df.schema[col].dataType
    present = df.where(~is_missing(quoted(col), data_type)).select(key.alias(key_name), quoted(col).cast("double").alias("x"))
    stats = present.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = bin_range(stats["lo"], stats["hi"], stats["n"])
    binned = with_bins(present, [("x", lo, hi, "_bin")], bins, keep=[key_name])
    counts = binned.groupBy(F.col(key_name).alias("_group"), "_bin").agg(F.count(F.lit(1)).alias("_count"))
    groups = df.select(key.alias(key_name)).distinct()
    grid = groups.select(key_name, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    start, end = _edges(F.col("bin"), F.lit(lo), F.lit(hi), bins)
    matched = grid.join(
        counts, F.col(key_name).eqNullSafe(F.col("_group")) & (F.col("bin") == F.col("_bin")), "left"
    )
    return matched.select(
        key_name,
        "bin",
        start.alias("bin_start"),
        end.alias("bin_end"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count"),
    )


def approx_histogram(
    df: DataFrame,
    col: str,
    bins: int = 50,
    sample_size: int = 100_000,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Histogram with exact edges from the full column and counts estimated from a sample.

    Each value is kept with probability ``sample_size / n`` and the bin
    counts are scaled back up; with ``n <= sample_size`` nothing is sampled
    and the counts are exact. With ``key`` the draw is a function of the key
    and the seed, so the result does not depend on partitioning.
    """
    spark = df.sparkSession
    data_type = df.schema[col].dataType
    present = df.where(~is_missing(quoted(col), data_type))
    stats = present.agg(
        F.min(quoted(col).cast("double")).alias("lo"),
        F.max(quoted(col).cast("double")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = stats["n"]
    lo, hi = bin_range(stats["lo"], stats["hi"], n)
    fraction = 1.0 if n <= sample_size else sample_size / n
    if fraction < 1.0:
        if key:
            present = present.where(uniform("histogram-sample", seed, key) < F.lit(fraction))
        else:
            present = present.sample(withReplacement=False, fraction=fraction, seed=seed)
    values = present.select(quoted(col).cast("double").alias("x"))
    counts = with_bins(values, [("x", lo, hi, "bin")], bins).groupBy("bin").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("count")
    )
    return _zero_filled(spark.range(bins).select(F.col("id").cast("int").alias("bin")), counts, lo, hi, bins)


def histograms(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 50) -> DataFrame:
    """Equal-width histograms of many numeric columns in two scans.

    The first scan takes every column's min, max and count; the second bins
    every value of every column and counts ``(column_name, bin)`` pairs,
    combined map-side. Returns ``column_name, bin, bin_start, bin_end, count``.
    """
    spark = df.sparkSession
    names = list(cols) if cols is not None else numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    stat_aggs = []
    for i, name in enumerate(names):
        present = F.when(~is_missing(quoted(name), types[name]), quoted(name).cast("double"))
        stat_aggs += [F.min(present).alias(f"lo_{i}"), F.max(present).alias(f"hi_{i}"), F.count(present).alias(f"n_{i}")]
    stats = df.agg(*stat_aggs).first()
    ranges = [bin_range(stats[f"lo_{i}"], stats[f"hi_{i}"], stats[f"n_{i}"]) for i in range(len(names))]
    # Bin numbers are computed in a plain projection first (shared
    # subexpressions are evaluated once there), then paired with their column.
    values = df.select(
        *[
            F.when(~is_missing(quoted(name), types[name]), quoted(name).cast("double")).alias(f"x{i}")
            for i, name in enumerate(names)
        ]
    )
    binned = with_bins(
        values, [(f"x{i}", ranges[i][0], ranges[i][1], f"b{i}") for i in range(len(names))], bins
    )
    pairs = [F.struct(F.lit(i).alias("c"), F.col(f"b{i}").alias("bin")) for i in range(len(names))]
    counts = (
        binned.select(F.inline(F.array(*pairs)))
        .where(F.col("bin").isNotNull())
        .groupBy("c", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.createDataFrame(
        [(i, name, ranges[i][0], ranges[i][1]) for i, name in enumerate(names)],
        "c int, column_name string, lo double, hi double",
    ).select("c", "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    start, end = _edges(F.col("bin"), F.col("lo"), F.col("hi"), bins)
    return (
        grid.join(counts, ["c", "bin"], "left")
        .select(
            "column_name",
            "bin",
            start.alias("bin_start"),
            end.alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("c", "bin")
    )


# -------------------------------------------------------------- correlation

def _products(complete: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed products of all pairs of columns, and each column's minimum and maximum, from one scan.

    A column of ones comes last, so its products are the plain sums and the row count. Values are
    taken from a typical one (the median of the first rows), so products of large numbers such
    as identifiers keep their precision.
    """
    first = np.array(complete.take(TYPICAL_ROWS), float).reshape(-1, k)
    typical = np.append(np.median(first, axis=0), 0.0) if len(first) else np.zeros(k + 1)
    i, j = np.triu_indices(k + 1)

    def run(batches):
        products, low, high = np.zeros((k + 1, k + 1)), np.full(k + 1, np.inf), np.full(k + 1, -np.inf)
        with np.errstate(invalid="ignore"):  # infinite values have no products
            for batch in batches:
                rows = np.stack([*(c.to_numpy() for c in batch.columns), np.ones(batch.num_rows)], axis=1)
                low, high = np.minimum(low, rows.min(axis=0, initial=np.inf)), np.maximum(high, rows.max(axis=0, initial=-np.inf))
                rows -= typical
                products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (i, j, products[i, j], low[j], high[j])], ["i", "j", "product", "low", "high"])

    parts = complete.mapInArrow(run, "i bigint, j bigint, product double, low double, high double")
    found = parts.groupBy("i", "j").agg(F.sum("product"), F.min("low"), F.max("high")).collect()
    products, low, high = np.zeros((k + 1, k + 1)), np.zeros(k + 1), np.zeros(k + 1)
    for a, b, product, least, most in found:
        products[a, b] = products[b, a] = product
        low[b], high[b] = least, most
    return products, low[:k], high[:k]


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over complete rows.

    Deletion is listwise: a null or NaN in any of the columns drops the row
    from every pair. Returns ``column_x, column_y, correlation`` with k*k rows;
    the diagonal is 1.0, and a cell is null where a column is constant or holds
    an infinite value, or fewer than 2 rows remain. Needs at least 2 columns.

    One scan adds up the products of all pairs of columns by matrix products; only the
    k x k sums reach the driver.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    if len(names) < 2:
        raise ValueError("a correlation matrix needs at least 2 numeric columns")
    k = len(names)
    complete = df.where(complete_predicate(df, names)).select(
        *[quoted(n).cast("double").alias(f"x{i}") for i, n in enumerate(names)]
    )
    products, low, high = _products(complete, k)
    n, sums = products[k, k], products[:k, k]
    with np.errstate(invalid="ignore", divide="ignore"):
        centred = products[:k, :k] - np.outer(sums, sums) / n
        spread = np.sqrt(np.diag(centred))
        matrix = np.clip(centred / np.outer(spread, spread), -1, 1)
    matrix[(low == high) | (n < 2)] = matrix[:, (low == high) | (n < 2)] = np.nan
    np.fill_diagonal(matrix, 1.0)
    rows = [(x, y, None if np.isnan(v) else float(v)) for x, own in zip(names, matrix, strict=True) for y, v in zip(names, own, strict=True)]
    return df.sparkSession.createDataFrame(rows, "column_x string, column_y string, correlation double")


def approx_correlation_matrix(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    sample_size: int = 200_000,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """:func:`correlation_matrix` over a random sample of about ``sample_size`` complete rows.

    With ``sample_size`` or fewer complete rows the result is exact.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    complete = df.where(complete_predicate(df, names))
    n = complete.count()
    if n > sample_size:
        fraction = sample_size / n
        if key:
            complete = complete.where(uniform("correlation-sample", seed, key) < F.lit(fraction))
        else:
            complete = complete.sample(withReplacement=False, fraction=fraction, seed=seed)
    return correlation_matrix(complete, names)

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.operators import stats


def _counts(df):
    return [r["count"] for r in df.orderBy("bin").collect()]


@pytest.mark.parametrize(
    "values",
    [
        [i / 10 for i in range(451)],
        list(np.random.default_rng(7).exponential(3, 2000).round(1)),
        list(np.random.default_rng(8).normal(0, 1e6, 1000)),
        [0.1, 0.2, 0.30000000000000004, 0.7, 1.1],
    ],
)
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    got = stats.histogram(df, "x", 50)
    want, edges = np.histogram(np.array(values), bins=50)
    assert _counts(got) == want.tolist()
    starts = [r["bin_start"] for r in got.orderBy("bin").collect()]
    assert np.allclose(starts, edges[:-1], rtol=0, atol=1e-9 * max(1.0, abs(edges).max()))


def test_histogram_constant_empty_and_infinite(spark):
    const = spark.createDataFrame([(7,), (7,), (7,)], "k int")
    rows = stats.histogram(const, "k").orderBy("bin").collect()
    assert rows[0]["bin_start"] == 6.5 and rows[-1]["bin_end"] == 7.5 and rows[25]["count"] == 3
    empty = spark.createDataFrame([(None,)], "v double")
    rows = stats.histogram(empty, "v").orderBy("bin").collect()
    assert rows[0]["bin_start"] == 0.0 and rows[-1]["bin_end"] == 1.0 and sum(r["count"] for r in rows) == 0
    inf = spark.createDataFrame([(1.0,), (float("inf"),)], "v double")
    with pytest.raises(ValueError):
        stats.histogram(inf, "v")


def test_histograms_equal_single_column_histograms(spark):
    rng = np.random.default_rng(3)
    pdf = [(int(a), float(b) if i % 7 else None) for i, (a, b) in enumerate(zip(rng.integers(0, 9, 500), rng.normal(size=500)))]
    df = spark.createDataFrame(pdf, "a int, b double")
    many = stats.histograms(df)
    for name in ("a", "b"):
        one = stats.histogram(df, name)
        assert _counts(many.where(F.col("column_name") == name)) == _counts(one)


def test_histogram_first_rows_cap(spark):
    df = spark.range(1000).select((F.col("id") % 100).cast("double").alias("x"), F.col("id").alias("t"))
    got = stats.histogram(df, "x", 50, max_rows=100, order_by=["t"])
    want, _ = np.histogram(np.arange(100, dtype=float), bins=50)
    assert _counts(got) == want.tolist()


def test_approx_histogram_exact_when_small(spark):
    df = spark.range(5000).select((F.col("id") % 37).cast("double").alias("x"), F.col("id").alias("k"))
    assert _counts(stats.approx_histogram(df, "x", key=["k"])) == _counts(stats.histogram(df, "x"))


def test_correlation_listwise_and_constant(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(size=300)
    z = rng.normal(size=300)
    rows = [(float(a), float(b), float(c), 5) for a, b, c in zip(x, y, z)]
    rows.append((1e6, -1e6, None, 5))  # an (x, y) outlier whose z is missing
    df = spark.createDataFrame(rows, "x double, y double, z double, k int")
    got = {(r["column_x"], r["column_y"]): r["correlation"] for r in stats.correlation_matrix(df).collect()}
    want = np.corrcoef(np.vstack([x, y, z]))
    names = ["x", "y", "z"]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert got[(a, b)] == pytest.approx(want[i, j], abs=1e-12)
    assert got[("x", "k")] is None and got[("k", "k")] == 1.0
    assert len(got) == 16


def test_correlation_needs_two_columns(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        stats.correlation_matrix(df)


def test_correlation_of_large_identifiers_outliers_and_infinity(spark):
    rng = np.random.default_rng(6)
    ids = 10**12 + rng.permutation(2000)
    x = ids - 10**12 + rng.normal(size=2000) * 300
    y = rng.normal(size=2000)
    y[0] = 1e6
    z = np.where(np.arange(2000) == 77, np.inf, 1.0)
    rows = [(int(i), float(a), float(b), float(c)) for i, a, b, c in zip(ids, x, y, z, strict=True)]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double").repartition(7)
    got = {(r.column_x, r.column_y): r.correlation for r in stats.correlation_matrix(df).collect()}
    want = np.corrcoef([ids - 10**12, x, y])
    for i, a in enumerate(["id", "x", "y"]):
        for j, b in enumerate(["id", "x", "y"]):
            assert got[a, b] == pytest.approx(want[i, j], abs=1e-9)
        assert got[a, "z"] is None

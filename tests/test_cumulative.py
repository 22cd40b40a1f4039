"""Running totals over split groups, and the measures on them, against brute force."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablescope.operators.cumulative import RANGE, counts_before, distribution_gap, running_totals, separation, value_distribution
from tablescope.plans import history


@pytest.fixture()
def many_ranges(spark):
    """Keep small partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_of_a_group_in_many_ranges(spark, many_ranges):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randrange(300), rng.randrange(5)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int, n long").repartition(6)
    got = running_totals(df, ["g"], ["t"], ["n"]).collect()
    want = sorted(((g, t, n, sum(m for h, s, m in rows if h == g and s < t)) for g, t, n in rows), key=repr)
    assert sorted(map(tuple, got), key=repr) == want
    ranges = df.repartitionByRange("g", "t").withColumn(RANGE, F.spark_partition_id()).where("g = 'hot'").groupBy(RANGE).count().collect()
    assert len(ranges) >= 5 and max(r["count"] for r in ranges) < 1000


def test_counts_before(spark, many_ranges):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        at = start + timedelta(hours=rng.randrange(400))
        rows.append((i, rng.choice([1, 1, 1, 2, 3]), at, at + timedelta(hours=rng.randrange(100)) if i % 3 else None))
    df = spark.createDataFrame(rows, "i int, g int, at timestamp_ntz, known timestamp_ntz")
    got = counts_before(df, "g", "at", {"all": F.col("at"), "some": F.col("known")}).collect()
    for i, g, at, known, everything, some in got:
        same = [r for r in rows if r[1] == g]
        assert (everything, some) == (sum(r[2] < at for r in same), sum(r[3] is not None and r[3] < at for r in same))
        assert rows[i] == (i, g, at, known)
    assert len(got) == len(rows)


def auc(pairs):
    ones, zeros = ([v for v, label in pairs if label == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    return wins / (len(ones) * len(zeros)) if ones and zeros else None


def test_separation(spark, many_ranges):
    """Ties, gaps, identifiers that doubles cannot tell apart, a leaking column and an empty one."""
    rng = random.Random(3)
    labels = [rng.choice([0, 1, 1, None]) for _ in range(500)]
    nan, infinity = float("nan"), float("inf")
    rows = [
        (y, 2**60 + i, rng.randrange(4), rng.choice([None, nan, infinity, -0.0, 0.0, 1.5]), None, float(y or 0), "text")
        for i, y in enumerate(labels)
    ]
    df = spark.createDataFrame(rows, "y int, id long, ties short, gaps double, empty int, `the.leak` float, name string")
    got = {r.column_name: r for r in separation(df, "y").collect()}
    assert set(got) == {"id", "ties", "gaps", "empty", "the.leak"}
    for k, name in enumerate(["id", "ties", "gaps", "empty", "the.leak"], 1):
        pairs = [(r[k], r[0]) for r in rows if r[k] is not None and r[k] == r[k]]
        assert got[name].auc == (None if auc(pairs) is None else pytest.approx(auc(pairs)))
        assert (got[name].ones, got[name].zeros) == tuple(sum(y == k for _, y in pairs) for k in (1, 0))
    swapped = {r.column_name: r.auc for r in separation(df.withColumn("y", 1 - F.col("y")), "y").collect()}
    assert got["the.leak"].auc == 1 and swapped["ties"] == pytest.approx(1 - got["ties"].auc)


def test_distribution_gap(spark, many_ranges):
    rng = random.Random(4)
    nan = float("nan")
    a = [(rng.randrange(20), rng.choice([None, nan, 1.0, 2.5]), 1) for _ in range(400)]
    b = [(rng.randrange(5, 30), rng.choice([1.0, 2.0]), None) for _ in range(150)]
    one, two = (spark.createDataFrame(rows, "x int, y double, z int") for rows in (a, b))
    got = {r.column_name: r for r in distribution_gap(one, two, ["x", "y", "z"]).collect()}
    back = {r.column_name: r for r in distribution_gap(two, one, ["x", "y", "z"]).collect()}
    for k, name in enumerate("xyz"):
        left, right = ([r[k] for r in rows if r[k] is not None and r[k] == r[k]] for rows in (a, b))
        assert got[name].a_missing_pct == pytest.approx(100 * (1 - len(left) / len(a)), abs=0.0051)
        assert got[name].a_mean == pytest.approx(sum(left) / len(left))
        if not right:
            assert got[name].b_mean is None and got[name].max_gap is None and got[name].b_missing_pct == 100
            continue
        gap = max(abs(sum(x <= v for x in left) / len(left) - sum(x <= v for x in right) / len(right)) for v in left + right)
        assert got[name].max_gap == back[name].max_gap == pytest.approx(gap)
    nothing = distribution_gap(one.limit(0), two.limit(0), ["x"]).collect()
    assert [tuple(r) for r in nothing] == [("x", 0.0, 0.0, None, None, None)]


def test_value_distribution(spark, many_ranges):
    rows = [(2**60 + i // 2, float(i % 7), ["b", "B", "a ", None][i % 4], None) for i in range(101)]
    got = {r.column_name: tuple(r)[1:] for r in value_distribution(spark.createDataFrame(rows, "i long, d double, s string, n int")).collect()}
    d = sorted(r[1] for r in rows)
    assert got["d"] == (7, 15, 0.0, None, d[25], d[50], d[75])
    assert got["i"][:3] == (51, 2, float(2**60))
    assert got["s"] == (3, 26, None, "b", None, None, None)
    assert got["n"] == (0, 0, None, None, None, None, None)


def test_seasonality_of_constant_months(spark, scratch):
    """Made-up cards: one month is the same for all, one card has a gap."""
    rows = [(*[float((i * m) % 5) if m != 3 else 1.0 for m in range(1, 25)],) for i in range(6)] + [(None, *[9.0] * 23)]
    spark.createDataFrame(rows, ", ".join(f"{m} double" for m in history.MONTHS)).write.parquet(f"{scratch}/reader_stats.parquet")
    got = history.reader_stats_seasonality(spark, scratch).collect()
    assert [r.month for r in got] == list(range(1, 24))
    assert [r.month for r in got if r.correlation is None][:2] == [2, 3] and got[2].mean_loans == 1
    assert all(a.next_mean_loans == b.mean_loans for a, b in zip(got, got[1:], strict=False))

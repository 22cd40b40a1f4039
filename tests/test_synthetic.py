import math

from pyspark.sql import functions as F

from tablescope.operators import synthetic as Y


def test_rule_score_on_odd_values(spark):
    df = spark.createDataFrame(
        [(1, 4.0, 6.0, 17, 14), (2, None, float("nan"), 30, 21), (3, 3.0, 5.0, 18, 30), (4, float("nan"), 5.1, 5, 14)],
        "k long, reader_prev_overdue double, distance_km double, reader_age int, loan_period_days int",
    )
    got = {r["k"]: r["score"] for r in Y.rule_score(df).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 0.0, 4: 0.6}


def test_bernoulli_edges(spark):
    df = spark.createDataFrame([(i, 0.0 if i % 2 else 1.0) for i in range(200)], "k long, p double")
    rows = Y.bernoulli_label(df, "p", ["k"]).collect()
    assert all(r["label"] == (1 if r["p"] == 1.0 else 0) for r in rows)


def test_flip_and_nulls_are_exact(spark):
    df = spark.createDataFrame([(i, i % 2, i % 7) for i in range(1234)] + [(5, 1, 5)], "k long, y int, c int")
    flipped = Y.flip_labels(df, "y", ["k"], 0.1, 42, out="f").dropDuplicates(["k"])
    assert flipped.where(F.col("f") != F.col("y")).count() == math.floor(0.1 * 1234)
    gapped = Y.inject_nulls(df, {"y": 0.02, "c": 0.03}, ["k"]).dropDuplicates(["k"])
    assert gapped.where(F.col("y").isNull()).count() == math.floor(0.02 * 1234)
    assert gapped.where(F.col("c").isNull()).count() == math.floor(0.03 * 1234)


def test_overdue_fines(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(2000)], "k long, flag int")
    rows = Y.overdue_fines(df, "flag", ["k"], 10.0).collect()
    assert all((r["days_overdue"] == 0) == (r["flag"] == 0) for r in rows)
    assert all(1 <= r["days_overdue"] <= 89 for r in rows if r["flag"] == 1)
    assert all(r["fine_amount"] == 10 * r["days_overdue"] for r in rows)

import hashlib
import math

from pyspark.sql import functions as F

from tablescope.operators import sampling as S


def _brute_force(keys, salt, seed, m):
    ranked = sorted(set(keys), key=lambda k: (int(hashlib.md5(f"{salt}:{seed}:{k}".encode()).hexdigest()[:15], 16), k))
    return set(ranked[:m])


def _chosen(df, subset):
    return {r["k"] for r in df.where(subset.predicate()).select("k").distinct().collect()}


def test_keyed_subset_is_exact_with_copies(spark):
    keys = list(range(1, 1001)) + list(range(1, 101))  # 100 keys appear twice
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    subset = S.keyed_subset(df, ["k"], "flip", 42, fraction=0.1)
    assert subset.total == 1000 and subset.m == 100
    assert _chosen(df, subset) == _brute_force(keys, "flip", 42, 100)


def test_keyed_subset_narrowing_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "LOCAL_RANK_LIMIT", 3)
    keys = list(range(5000))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    subset = S.keyed_subset(df, ["k"], "split", 7, m=1234)
    assert _chosen(df, subset) == _brute_force(keys, "split", 7, 1234)


def test_choosing_a_subset_converts_no_hash_to_a_number(spark):
    """Hex digits sort like the numbers, and converting them takes as long as hashing."""
    df = spark.range(100)
    chosen = df.where(~S.keyed_subset(df, ["id"], "split", 42, m=20).predicate())
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert chosen.count() == 80 and "md5(" in plan and "conv(" not in plan


def test_keyed_subset_ignores_partitioning(spark):
    df = spark.range(3000).withColumnRenamed("id", "k")
    a = S.keyed_subset(df.repartition(1), ["k"], "split", 42, fraction=0.2, rounding="ceil")
    b = S.keyed_subset(df.repartition(13), ["k"], "split", 42, fraction=0.2, rounding="ceil")
    assert a.cut_hash == b.cut_hash and _chosen(df, a) == _chosen(df.repartition(5), b)
    c = S.keyed_subset(df, ["k"], "split", 43, fraction=0.2, rounding="ceil")
    assert _chosen(df, a) != _chosen(df, c)


def test_split_is_disjoint_complete_and_exact(spark):
    df = spark.createDataFrame([(k % 997, k) for k in range(2000)], "k long, v long")
    train, test, subset = S.train_test_split(df, 0.2, 42, key=["k"])
    tk = {r["k"] for r in test.collect()}
    rk = {r["k"] for r in train.collect()}
    assert not tk & rk and len(tk | rk) == 997 and len(tk) == math.ceil(0.2 * 997)
    assert train.count() + test.count() == 2000


def test_split_without_key_keeps_identical_rows_together(spark):
    df = spark.createDataFrame([(i % 50, "x") for i in range(200)], "a long, b string")
    train, test, _ = S.train_test_split(df, 0.3, 1)
    assert {r["a"] for r in train.collect()}.isdisjoint({r["a"] for r in test.collect()})
    assert test.select("a").distinct().count() == 15


def test_cap_sample(spark):
    df = spark.range(10_000).withColumnRenamed("id", "k")
    assert S.cap_sample(df, 20_000).count() == 10_000
    capped = S.cap_sample(df, 2_000, key=["k"])
    n = capped.count()
    assert abs(n - 2_000) <= 4 * math.sqrt(2_000)
    assert {r[0] for r in capped.collect()} == {r[0] for r in S.cap_sample(df.repartition(7), 2_000, key=["k"]).collect()}


def test_preview_and_scatter(spark):
    df = spark.createDataFrame([(i, float(i) if i % 3 else None) for i in range(100)], "x long, y double")
    assert [r["x"] for r in S.preview(df, 5, ["x"]).collect()] == [0, 1, 2, 3, 4]
    points = S.scatter_points(df, "x", "y", 10)
    assert points.count() == 10 and points.where(F.col("y").isNull()).count() == 0
    assert S.scatter_points(df, "x", "y", 1000).count() == 66


def test_first_rows_equals_full_sort(spark):
    rows = [(i % 97, (i * 31) % 1000, i) for i in range(3000)]  # many ties on the first column
    df = spark.createDataFrame(rows, "a long, b long, c long").repartition(6)
    got = [tuple(r) for r in S.first_rows(df, ["a", "b", "c"], 500).collect()]
    want = sorted(rows)[:500]
    assert sorted(got) == want
    assert S.first_rows(df, ["a"], 5000).count() == 3000


def test_keyed_subsets_equal_single_searches(spark, monkeypatch):
    keys = list(range(3000)) + list(range(200))
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    requests = [("nulls:a", 0.02, "floor"), ("nulls:b", 0.03, "floor"), ("split", 0.2, "ceil"), ("none", 0.0, "floor")]
    many = S.keyed_subsets(df, ["k"], requests, 42)
    for (salt, fraction, rounding), got in zip(requests, many):
        one = S.keyed_subset(df, ["k"], salt, 42, fraction=fraction, rounding=rounding)
        assert (got.m, got.total, got.cut_hash, got.cut_key) == (one.m, one.total, one.cut_hash, one.cut_key)
    monkeypatch.setattr(S, "LOCAL_RANK_LIMIT", 1)
    narrowed = S.keyed_subsets(df, ["k"], requests[:2], 42)
    assert [(x.cut_hash, x.cut_key) for x in narrowed] == [(x.cut_hash, x.cut_key) for x in many[:2]]


def test_first_rows_keeps_null_keys_first(spark):
    rows = [(None if i % 10 == 0 else i % 50, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(4)

    def order(r):
        return (r[0] is not None, r[0] if r[0] is not None else 0, r[1])

    for m in (60, 150):
        got = sorted((tuple(r) for r in S.first_rows(df, ["a", "b"], m).collect()), key=order)
        assert got == sorted(rows, key=order)[:m]


def test_first_rows_by_time_in_any_session_zone(spark):
    from tablescope.operators.sampling import first_rows

    df = spark.range(1000).selectExpr("id", "timestamp_ntz'2024-03-10 00:00:00' + make_dt_interval(0, 0, int(id)) as t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(r.id for r in first_rows(df, ["t"], 990).collect()) == list(range(990))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

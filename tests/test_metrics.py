import pytest

from tablescope.operators import metrics as M


def test_accuracy_and_confusion_with_never_predicted_class(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (3, 1), (1, 1)], "t int, p int")
    acc = M.accuracy(df, "t", "p").first()
    assert (acc["correct"], acc["total"], acc["accuracy_pct"]) == (3, 5, 60.0)
    cells = {(r["true_label"], r["predicted_label"]): r["count"] for r in M.confusion_matrix(df, "t", "p").collect()}
    assert len(cells) == 9 and cells[(2, 2)] == 0 and cells[(1, 1)] == 2 and sum(cells.values()) == 5


def test_confusion_with_strings(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "b")], "t string, p string")
    cells = {(r[0], r[1]): r[2] for r in M.confusion_matrix(df, "t", "p").collect()}
    assert cells == {("a", "a"): 0, ("a", "b"): 1, ("b", "a"): 0, ("b", "b"): 1}


def test_label_encoding_orders(spark):
    nums = spark.createDataFrame([(10,), (2,), (1,), (None,), (2,)], "y int")
    assert [(r[0], r[1]) for r in M.label_encoding(nums, "y").collect()] == [(1, 0), (2, 1), (10, 2)]
    text = spark.createDataFrame([("fiction",), ("Fiction",), (" fiction",)], "g string")
    assert [r[0] for r in M.label_encoding(text, "g").collect()] == [" fiction", "Fiction", "fiction"]
    frac = spark.createDataFrame([(1.5,), (1.0,)], "y double")
    with pytest.raises(ValueError):
        M.class_labels(frac, "y")


def test_label_balance(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (None,)], "y int")
    got = {r["label"]: (r["count"], r["pct"]) for r in M.label_balance(df, "y").collect()}
    assert got == {None: (1, 25.0), 0: (2, 50.0), 1: (1, 25.0)}


def test_label_encoding_of_many_classes(spark):
    from tablescope.operators.metrics import class_labels, label_encoding

    df = spark.range(600).selectExpr("id % 150 as c")
    assert class_labels(df, "c") == list(range(150))
    assert sorted(map(tuple, label_encoding(df, "c").collect())) == [(i, i) for i in range(150)]

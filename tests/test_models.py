import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators import boosting, forest, trees
from tablescope.operators import models as ML
from tablescope.sources.models import save_model


@pytest.fixture(scope="module")
def rule_table(spark):
    """Rows following a noisy two-feature rule, plus a noise feature and copies of some keys."""
    rng = np.random.default_rng(0)
    n = 3000
    a = rng.integers(0, 20, n).astype(float)
    b = np.round(rng.exponential(3, n), 1)
    c = rng.integers(1, 10, n)
    p = 0.1 + 0.5 * (a > 3) + 0.3 * (b > 5)
    y = (rng.random(n) < np.clip(p, 0, 1)).astype(int)
    rows = [(i, float(a[i]), float(b[i]), int(c[i]), int(y[i])) for i in range(n)]
    rows += rows[:50]
    rows.append((n + 1, None, 1.0, 3, 0))
    return spark.createDataFrame(rows, "k long, a double, b double, c int, y int")


@pytest.mark.parametrize("model_type", ["random_forest", "logistic_regression", "gradient_boosting"])
def test_train_and_evaluate_and_reload(spark, rule_table, model_type, scratch):
    path = f"{scratch}/model"
    params = {"num_trees": 10} if model_type == "random_forest" else {"num_rounds": 10} if model_type == "gradient_boosting" else {}
    result = ML.train_and_evaluate(rule_table, ["a", "b", "c"], "y", model_type, 0.2, 42, key=["k"], model_path=path, **params)
    again = ML.train_and_evaluate(
        rule_table, ["a", "b", "c"], "y", model_type, 0.2, 42, key=["k"], model_path=path, replace_model=True, **params
    )
    assert again.report.first()["accuracy_pct"] == result.report.first()["accuracy_pct"]
    r = result.report.first()
    assert r["total_rows"] == 3050 and r["train_rows"] + r["test_rows"] == 3050
    assert result.predictions.select("k").distinct().count() == 600
    assert 60 <= r["accuracy_pct"] <= 85
    cells = result.confusion.collect()
    assert len(cells) == 4 and sum(x["count"] for x in cells) == r["test_rows"]
    correct = sum(x["count"] for x in cells if x["true_label"] == x["predicted_label"])
    assert round(100 * correct / r["test_rows"], 2) == pytest.approx(r["accuracy_pct"], abs=0.01)
    importance = result.importance.collect()
    assert r["has_importance"] == (model_type != "logistic_regression") == bool(importance)
    if importance:
        assert sum(x["importance"] for x in importance) == pytest.approx(1.0)
        assert [x["importance"] for x in importance] == sorted(x["importance"] for x in importance)
    reloaded = ML.load_pipeline(path)
    unlabelled = rule_table.drop("y")
    before = ML.predict(result.model, rule_table, ["a", "b", "c"], T.IntegerType()).select("k", "prediction")
    scored = ML.predict(reloaded, unlabelled, ["a", "b", "c"], T.IntegerType())
    assert before.exceptAll(scored.select("k", "prediction")).count() == 0
    assert scored.where(F.col("a").isNull() & F.col("prediction").isNotNull()).count() == 0
    assert scored.where(F.col("a").isNotNull() & F.col("prediction").isNull()).count() == 0


def test_logistic_matches_newton_solve(spark, rule_table):
    model = ML.fit_full(rule_table, ["a", "b"], "y", "logistic_regression", max_iter=10_000, tol=1e-12)
    got = dict(ML.logistic_coefficients(model, ["a", "b"]))
    pdf = rule_table.where("a IS NOT NULL").toPandas()
    x = np.column_stack([pdf["a"], pdf["b"], np.ones(len(pdf))])
    y = pdf["y"].to_numpy(float)
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y)
        g[:2] += w[:2]
        h = (x * (p * (1 - p))[:, None]).T @ x
        h[0, 0] += 1
        h[1, 1] += 1
        w -= np.linalg.solve(h, g)
    for name, value in zip(["a", "b", "intercept"], w):
        assert got[name] == pytest.approx(value, rel=1e-4, abs=1e-6)


def test_multiclass_boosting_and_class_only_in_test(spark):
    rows = [(i, float(i % 3), float((i * 7) % 11), [14, 21, 30][i % 3]) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, a double, b double, y int")
    result = ML.train_and_evaluate(df, ["a", "b"], "y", "gradient_boosting", 0.2, 42, key=["k"], num_rounds=5)
    assert result.labels == [14, 21, 30]
    assert len(result.confusion.collect()) == 9
    assert sum(r["importance"] for r in result.importance.collect()) == pytest.approx(1.0)
    assert result.report.first()["accuracy_pct"] > 90


def test_boosting_of_several_classes(spark, scratch):
    """Probabilities add up, a stored model predicts alike, and one model is no worse than one per class."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 3))
    y = np.where(rng.random(3000) < 0.1, rng.integers(0, 3, 3000), np.where(x[:, 0] * x[:, 1] > 0, 0, np.where(x[:, 2] > 0.3, 1, 2)))
    rows = [(i, *map(float, v), 1.0, "abc"[c]) for i, (v, c) in enumerate(zip(x, y, strict=True))]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, same double, y string")
    train, test = df.where("k < 2400"), df.where("k >= 2400")
    features = ["a", "b", "c", "same"]
    model = ML.fit_gradient_boosting(train, features, "y", num_rounds=12)
    again = ML.fit_gradient_boosting(train.repartition(7), features, "y", num_rounds=12)
    importance = dict(ML.feature_importances(model, features))
    assert importance["same"] == 0 and sum(importance.values()) == pytest.approx(1)
    assert importance == dict(ML.feature_importances(again, features))

    save_model(model, f"{scratch}/model")
    loaded = ML.load_pipeline(f"{scratch}/model")
    named = test.select("y", *[F.col(f).alias(f"_input{i}") for i, f in enumerate(features)])
    found = loaded.transform(named.withColumnRenamed("y", "_label")).select("probability", "_predicted_text").collect()
    assert all(sum(r.probability) == pytest.approx(1) and len(r.probability) == 3 for r in found)
    assert all(r._predicted_text == "abc"[int(np.argmax(r.probability))] for r in found)

    def accuracy(scored, column):
        return scored.where(f"y = {column}").count() / test.count()

    ours = accuracy(ML.predict(loaded, test, features, T.StringType()), "prediction")
    assert ours == accuracy(ML.predict(model, test, features, T.StringType()), "prediction")
    prepared = VectorAssembler(inputCols=features, outputCol="features").transform(df.withColumn("label", F.instr(F.lit("abc"), F.col("y")) - 1.0))
    one_each = OneVsRest(classifier=GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.1), parallelism=3).fit(prepared.where("k < 2400"))
    assert ours >= accuracy(one_each.transform(prepared.where("k >= 2400")), "substring('abc', prediction + 1, 1)") - 0.01


def test_guards(spark, rule_table):
    with pytest.raises(ValueError):
        ML.train_and_evaluate(rule_table, ["a", "y"], "y")
    with pytest.raises(ValueError):
        ML.train_and_evaluate(rule_table, ["a"], "y", "svm")
    with pytest.raises(ValueError):
        ML.train_and_evaluate(rule_table, [], "y")


def test_named_fits_and_encode_labels(spark, rule_table):
    forest = ML.fit_random_forest(rule_table, ["a", "b"], "y", num_trees=5)
    logistic = ML.fit_logistic_regression(rule_table, ["a", "b"], "y")
    boosted = ML.fit_gradient_boosting(rule_table, ["a", "b"], "y", num_rounds=3)
    for model in (forest, logistic, boosted):
        scored = ML.predict(model, rule_table.drop("y"), ["a", "b"], T.IntegerType())
        assert set(r["prediction"] for r in scored.select("prediction").distinct().collect()) <= {0, 1, None}
    nums = spark.createDataFrame([(10,), (2,), (None,), (1,)], "y int")
    got = [(r["y"], r["label_index"]) for r in ML.encode_labels(nums, "y").collect()]
    assert sorted(got, key=str) == sorted([(10, 2), (2, 1), (None, None), (1, 0)], key=str)


def test_feature_and_target_names_may_hold_dots(spark, rule_table, scratch):
    dotted = rule_table.select("k", F.col("a").alias("reader.a"), F.col("b").alias("b"), F.col("y").alias("is.late"))
    features, path = ["reader.a", "b"], f"{scratch}/model"
    result = ML.train_and_evaluate(
        dotted, features, "is.late", "random_forest", key=["k"], model_path=path, num_trees=5
    )
    assert [r["feature"] for r in result.importance.orderBy("feature").collect()] == sorted(features)
    scored = ML.predict(ML.load_pipeline(path), dotted.drop("is.late"), features, T.IntegerType())
    assert scored.columns == ["k", "reader.a", "b", "prediction"]
    assert {r["prediction"] for r in scored.select("prediction").distinct().collect()} <= {0, 1, None}


def test_partitions_follow_the_row_count():
    counts = [ML.training_partitions(n) for n in (0, 25_000, 200_000, 10**8, 10**9, 10**11)]
    assert counts == sorted(counts) and counts[:3] == [1, 1, 8] and counts[-1] == 10**5


def test_a_fit_does_not_depend_on_how_its_input_is_split(spark, rule_table):
    """More rows than one partition takes, dealt out as clusters of different sizes would."""
    big = rule_table.crossJoin(spark.range(10).withColumnRenamed("id", "copy")).select("k", "a", "b", F.col("copy").alias("c"), "y")
    scores = []
    for cores in (1, 3, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(cores))
        result = ML.train_and_evaluate(big.repartition(cores), ["a", "b", "c"], "y", key=["k", "c"], num_trees=5)
        scores.append({(r["k"], r["c"]): r["prediction"] for r in result.predictions.collect()})
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert scores[0] == scores[1] == scores[2] and len(set(scores[0].values())) == 2


def test_a_table_of_some_million_rows_is_few_tasks():
    """A fit passes over its rows hundreds of times, and each task of a pass has a fixed cost."""
    assert ML.training_partitions(15_000_000) <= 50


def test_forest_and_boosting_of_two_classes_are_as_good_as_spark_s_own(spark, rule_table):
    train, test = rule_table.where("k < 2400"), rule_table.where("k >= 2400 AND a IS NOT NULL")
    features = ["a", "b", "c"]
    prepared = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(rule_table.withColumnRenamed("y", "label"))

    def right(scored, label):
        return scored.where(f"{label} = prediction").count() / test.count()

    others = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1), GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.1)
    ours = ML.fit_random_forest(train, features, "y", num_trees=20, max_depth=5), ML.fit_gradient_boosting(train, features, "y", num_rounds=20)
    for model, other in zip(ours, others, strict=True):
        expected = right(other.fit(prepared.where("k < 2400")).transform(prepared.where("k >= 2400")), "label")
        assert right(ML.predict(model, test, features, T.IntegerType()), "y") >= expected - 0.03
        importance = dict(ML.feature_importances(model, features))
        assert importance["c"] < importance["b"] < importance["a"]


def test_splits_of_a_level():
    """One node is parted between bins 3 and 4 by its second feature; another holds one class and stays whole."""
    counts = np.zeros((2, 2, forest.MAX_BINS, 2))
    counts[0, 0, 0] = [5, 7]
    counts[1, 0, 3], counts[1, 0, 4] = [5, 0], [0, 7]
    counts[:, 1, 9] = [0, 4]
    level, gain, below = forest._split(counts, np.array([[2, 6], [0, 1]]))
    assert level.feature[0] == 6 and level.bin[0] == 3 and level.child.tolist() == [0, 2]
    assert gain.tolist() == pytest.approx([12 - (25 + 49) / 12, 0])
    assert below.tolist() == [[5, 0], [0, 7], [0, 4]]
    moved = level.moved(np.array([[0] * 6 + [3], [0] * 6 + [4], [31] * 7], np.uint8), np.array([0, 0, 1]))
    assert moved.tolist() == [0, 1, 2]


def test_forest_counts_drawn_rows_only(monkeypatch):
    """A tree counts the rows of its sample, about 63 % of all, and each as often as it was drawn."""
    random, n = np.random.default_rng(1), 40_000
    bins, labels = random.integers(0, forest.MAX_BINS, (n, 3), np.uint8), random.integers(0, 2, n, np.int32)
    nodes, features = random.integers(0, 2, n, np.uint8), np.array([[0, 2], [1, 0]])
    counted = _counted(monkeypatch)
    found = forest._histogram(labels, bins, nodes, forest.sample([7], n), features, 2)
    assert 0.6 * n < sum(counted) / 2 < 0.66 * n
    expected = np.zeros_like(found)
    for rows, times, places in forest.sample([7], n):
        for place in range(2):
            node = nodes[places]
            np.add.at(expected[place], (node, bins[rows, features[node, place]], labels[rows]), times)
    assert (found == expected).all()
    assert found[0].sum() == pytest.approx(n, rel=0.03)


def test_boosting_counts_features_in_pairs(monkeypatch):
    """The sums of three features take two passes over a chunk of rows for the gradients and two for the curvatures."""
    random, n = np.random.default_rng(2), 5_000
    bins, labels = random.integers(0, boosting.MAX_BINS, (n, 3), np.uint8), random.integers(0, 2, n, np.int32)

    class Blocks:
        """Stands for the distributed blocks: one partition, worked on here."""

        def mapPartitions(self, run):
            self.sums = list(run([(0, labels, bins, np.zeros((1, n)))]))
            return self

        def getNumPartitions(self):
            return 1

        def treeReduce(self, add, depth):
            return self.sums[0]

    counted = _counted(monkeypatch)
    first = boosting.Trees(np.array([[1]]), np.array([[9]]), np.zeros((1, 2)))
    found = boosting._sums(Blocks(), first, 3)
    assert len(counted) == 4
    expected = np.zeros((2, 1, 2, 3, boosting.MAX_BINS))
    for feature in range(3):
        at = (0, (bins[:, 1] > 9).astype(int), feature, bins[:, feature])
        np.add.at(expected[0], at, labels - 0.5)
        np.add.at(expected[1], at, 0.25)
    assert (found == expected).all()


def test_leaves_of_boosted_trees():
    """Rows reach the same leaves however their bins lie in memory, and a leaf's number takes one byte."""
    random = np.random.default_rng(3)
    rows = random.integers(0, boosting.MAX_BINS, (500, 4), np.uint8)
    grown = boosting.Trees(random.integers(0, 4, (2, 7)), random.integers(0, 31, (2, 7)), np.zeros((2, 8)))
    for tree in range(2):
        expected = []
        for row in rows:
            node = 0
            for _ in range(3):
                node = 2 * node + 1 + (row[grown.features[tree, node]] > grown.bins[tree, node])
            expected.append(node - 7)
        for laid in (rows, np.asfortranarray(rows)):
            found = grown.leaves(laid, tree)
            assert found.tolist() == expected and found.itemsize == 1


@pytest.mark.parametrize("fit", [ML.fit_random_forest, ML.fit_gradient_boosting])
def test_rows_are_not_packed_again_for_every_pass(spark, rule_table, monkeypatch, fit):
    """What a fit keeps between its passes stays in memory as it is, neither serialized nor compressed."""
    levels, persist = [], RDD.persist
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: levels.append(level) or persist(rdd, level))
    fit(rule_table, ["a", "b"], "y", 2, 2)
    assert len(levels) >= 3 and all(level.deserialized and level.useDisk for level in levels)


def _counted(monkeypatch) -> list[int]:
    """Gets the number of rows of each call of ``np.bincount`` from now on."""
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda rows, *rest: sizes.append(len(rows)) or bincount(rows, *rest))
    return sizes


def test_trees_read_their_features_without_making_vectors(spark, rule_table):
    """A vector for every row takes longer to write and read than the row takes to bin."""
    for fit in (ML.fit_random_forest, ML.fit_gradient_boosting):
        model = fit(rule_table, ["a", "c"], "y", 2, 2)
        named = rule_table.selectExpr("a _input0", "c _input1", "'0' _label")
        assert dict(model.transform(named).dtypes)["_features"] == "array<double>"
        scored = ML.predict(model, rule_table, ["a", "c"], T.IntegerType()).select("k", "prediction")
        vectors = VectorAssembler(inputCols=["a", "c"], outputCol="_features", handleInvalid="keep").transform(rule_table)
        found = ML.classifier_stage(model).transform(vectors).where("a IS NOT NULL").selectExpr("k", "cast(_predicted_index as int) prediction")
        assert found.exceptAll(scored).count() == 0


def test_kept_predictions(spark):
    """The scored holdout can stay persisted, so that writing it out does not score it again."""
    rows = spark.range(200).selectExpr("id", "cast(id % 7 as double) a", "cast(id % 2 as int) y")
    for keep in (True, False):
        result = ML.train_and_evaluate(rows, ["a"], "y", key=["id"], keep_predictions=keep, num_trees=1, max_depth=1)
        assert result.predictions.is_cached == keep
        result.predictions.unpersist()


def test_blocks_of_a_large_partition(spark):
    """A partition becomes blocks of bounded size with numbers of their own, which hold its rows in order."""
    rows = spark.range(0, 25, 1, 2).selectExpr("cast(id as int) label", "array(cast(id as double)) features")
    found = sorted(trees.blocks(rows, [[9.0]], 5).map(lambda block: (block[0], block[1].tolist(), block[2].ravel().tolist())).collect())
    assert len({number for number, _, _ in found}) == len(found) == 6
    assert max(len(labels) for _, labels, _ in found) == 5
    assert [(label, bin_) for _, labels, bins in found for label, bin_ in zip(labels, bins)] == [(i, int(i > 9)) for i in range(25)]

"""Classifiers: random forest, logistic regression and gradient-boosted trees.

A fitted model is a ``PipelineModel``: class dictionary (built from the
whole table before any split), feature vector, classifier, and a stage that
maps class indexes back to the target's values. It can be saved, reloaded
and used on rows that have no label column.

``train_and_evaluate`` is the training job: drop incomplete rows, optionally
cap the row count, split by key, fit, score the holdout, save the model and
report accuracy, fit time and row counts, with the confusion matrix and
feature importances as side outputs.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.missing import pct_half_up
from tablescope.operators.boosting import BoostingClassifier
from tablescope.operators.columns import complete_predicate
from tablescope.operators.forest import ForestClassifier
from tablescope.operators.metrics import class_labels
from tablescope.operators.profile import quoted
from tablescope.operators.sampling import KeyedSubset, cap_sample, keyed_subset, keyed_subsets
from tablescope.operators.trees import TreeModel
from tablescope.sources.models import save_model

MODEL_NAMES = {
    "random_forest": "random forest",
    "logistic_regression": "logistic regression",
    "gradient_boosting": "gradient boosting",
}

LABEL_INDEX = "_label_index"
FEATURES = "_features"
# Training rows of one partition: few, so that all cores work on a small table. Beyond
# MANY_PARTITIONS more tasks would cost more than they save in the hundreds of passes of a fit,
# and partitions grow up to LARGE_ROWS.
SMALL_ROWS, MANY_PARTITIONS, LARGE_ROWS = 25_000, 48, 1_000_000
PREDICTED_INDEX = "_predicted_index"
LABEL = "_label"
INPUT = "_input"
PREDICTED_TEXT = "_predicted_text"

REPORT_SCHEMA = (
    "model_name string, accuracy_pct double, train_seconds double, train_rows bigint, "
    "test_rows bigint, total_rows bigint, has_importance boolean"
)


def _label_text(value) -> str:
    """The text Spark gives a label value when it casts it to string."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and abs(value) >= 1e7:
        sign, digits, exponent = Decimal(repr(value)).as_tuple()
        digits = "".join(map(str, digits))
        rest = digits[1:].rstrip("0") or "0"
        return f"{'-' * sign}{digits[0]}.{rest}E{len(digits) - 1 + exponent}"
    return str(value)


def make_classifier(model_type: str, num_classes: int, train_rows: int, seed: int = 42, **params):
    """The estimator for a model type, with the library's defaults.

    * ``random_forest``: 100 trees, depth 8, sqrt(k) features per split.
    * ``logistic_regression``: L2 with C = 1 on unscaled features, i.e.
      ``regParam = 1 / train_rows``; at most 1,000 iterations.
    * ``gradient_boosting``: 100 rounds of depth-3 trees, step 0.1, log
      loss; one tree per class and round when there are 3 or more classes.
    """
    common = {"featuresCol": FEATURES, "labelCol": LABEL_INDEX, "predictionCol": PREDICTED_INDEX}
    if model_type == "random_forest":
        return ForestClassifier(
            numClasses=num_classes,
            numTrees=params.get("num_trees", 100),
            maxDepth=params.get("max_depth", 8),
            seed=seed,
            **common,
        )
    if model_type == "logistic_regression":
        c = params.get("c", 1.0)
        return LogisticRegression(
            maxIter=params.get("max_iter", 1000),
            regParam=1.0 / (c * max(train_rows, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            tol=params.get("tol", 1e-6),
            **common,
        )
    if model_type == "gradient_boosting":
        return BoostingClassifier(
            numClasses=num_classes,
            maxIter=params.get("num_rounds", 100),
            maxDepth=params.get("max_depth", 3),
            stepSize=params.get("step_size", 0.1),
            **common,
        )
    raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_NAMES)}")


def _with_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the features under the plain names the pipeline reads; their own names may hold dots."""
    return df.withColumns({f"{INPUT}{i}": quoted(f) for i, f in enumerate(features)})


def fit_pipeline(data: DataFrame, features: Sequence[str], target: str, labels: list, classifier) -> PipelineModel:
    """Fit class dictionary, features in one column, classifier, and class index back to label text."""
    texts = [_label_text(v) for v in labels]
    indexer = StringIndexerModel.from_labels(texts, inputCol=LABEL, outputCol=LABEL_INDEX, handleInvalid="error")
    inputs = [f"{INPUT}{i}" for i in range(len(features))]
    if isinstance(classifier, (ForestClassifier, BoostingClassifier)):
        values = ", ".join(f"CAST({name} AS DOUBLE)" for name in inputs)
        assembler = SQLTransformer(statement=f"SELECT *, array({values}) AS {FEATURES} FROM __THIS__")
    else:
        assembler = VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="keep")
    back = IndexToString(inputCol=PREDICTED_INDEX, outputCol=PREDICTED_TEXT, labels=texts)
    named = _with_inputs(data, features).withColumn(LABEL, quoted(target))
    return Pipeline(stages=[indexer, assembler, classifier, back]).fit(named.select(LABEL, *inputs))


def predict(
    model: PipelineModel,
    df: DataFrame,
    features: Sequence[str],
    target_type: T.DataType,
    out: str = "prediction",
) -> DataFrame:
    """Add ``out``: the predicted class in the target's own type, null where a feature is missing.

    ``df`` needs the feature columns only; a label column is not required.
    """
    scored = model.transform(_with_inputs(df, features))
    complete = complete_predicate(df, features)
    value = F.when(complete, F.col(PREDICTED_TEXT).cast(target_type))
    drop = [c for c in scored.columns if c.startswith("_") and c not in df.columns]
    drop += [c for c in ("rawPrediction", "probability") if c in scored.columns and c not in df.columns]
    return scored.withColumn(out, value).drop(*drop)


def class_probability(model: PipelineModel, df: DataFrame, features: Sequence[str], label, out: str = "probability") -> DataFrame:
    """Add ``out``: the probability of class ``label``, null where a feature is missing, 0 for a class the model does not know."""
    scored = model.transform(_with_inputs(df, features))
    known = model.stages[3].getLabels()
    text = _label_text(label)
    share = vector_to_array("probability")[known.index(text)] if text in known else F.lit(0.0)
    value = F.when(complete_predicate(df, features), share)
    return scored.select(*[quoted(c) for c in df.columns if c != out], value.alias(out))


def classifier_stage(model: PipelineModel):
    return model.stages[2]


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]] | None:
    """Importances per feature, which sum to 1, or ``None`` for a model without them (logistic)."""
    stage = classifier_stage(model)
    if not isinstance(stage, TreeModel):
        return None
    return [(f, float(v)) for f, v in zip(features, stage.feature_importances)]


def feature_importance(spark, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """``feature, importance`` sorted ascending (ties by name); no rows for logistic regression."""
    pairs = feature_importances(model, features) or []
    pairs = sorted(pairs, key=lambda p: (p[1], p[0]))
    return spark.createDataFrame(pairs, "feature string, importance double")


def logistic_coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """Binary logistic regression terms: one per feature, then ``intercept``."""
    stage = classifier_stage(model)
    if not isinstance(stage, LogisticRegressionModel):
        raise ValueError("the model is not a logistic regression")
    coef = stage.coefficients.toArray().tolist()
    return [(f, float(c)) for f, c in zip(features, coef)] + [("intercept", float(stage.intercept))]


@dataclass
class TrainResult:
    """What one training run produces."""

    report: DataFrame
    model: PipelineModel
    predictions: DataFrame
    confusion: DataFrame
    importance: DataFrame
    split: KeyedSubset
    labels: list


def training_partitions(rows: int) -> int:
    """Partitions for so many training rows; the same on any cluster."""
    return max(min(math.ceil(rows / SMALL_ROWS), MANY_PARTITIONS), math.ceil(rows / LARGE_ROWS), 1)


def spread(df: DataFrame, rows: int, partitions: int | None = None) -> DataFrame:
    """Deal about ``rows`` training rows out by their values, into the same partitions on any cluster.

    Learners draw their samples by partition and place, so with sorted partitions a fit depends
    on the rows and the seed only.
    """
    columns = [quoted(c) for c in df.columns]
    return df.repartition(partitions or training_partitions(rows), *columns).sortWithinPartitions(*columns)


@dataclass
class PreparedData:
    """Complete rows, class dictionary and holdout split, shared by any number of fits."""

    features: list[str]
    target: str
    target_type: T.DataType
    labels: list
    total_rows: int
    train: DataFrame
    test: DataFrame
    train_rows: int
    split: KeyedSubset

    def release(self) -> None:
        """Drop the cached training rows."""
        self.train.unpersist()


def prepare_training(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    test_size: float = 0.2,
    seed: int = 42,
    key: Sequence[str] | None = None,
    max_rows: int | None = None,
    partitions: int | None = None,
) -> PreparedData:
    """Steps 1-4 of :func:`train_and_evaluate`: complete rows, classes, optional cap, split.

    The training rows are persisted (memory, spilling to disk); if an
    executor is lost its blocks are recomputed from the scan. Their number of
    partitions follows from the row count unless ``partitions`` is given. Call
    :meth:`PreparedData.release` when done.
    """
    features = list(features)
    if not features:
        raise ValueError("choose at least one feature")
    if target in features:
        raise ValueError("the target cannot also be a feature")
    if len(set(features)) != len(features):
        raise ValueError("features are repeated")
    key_cols = list(key) if key else []
    cols = list(dict.fromkeys(key_cols + features + [target]))
    data = df.select(*[quoted(c) for c in cols]).where(complete_predicate(df, features + [target]))
    labels = class_labels(data, target)
    total_rows = None
    if max_rows is not None:
        total_rows = data.count()
        data = cap_sample(data, max_rows, seed, key_cols or None, total=total_rows)
    subset = keyed_subset(data, key_cols or cols, "split", seed, fraction=test_size, rounding="ceil")
    if total_rows is None:
        # Without a cap, the split's key count already counted every complete row.
        total_rows = subset.rows
    in_test = subset.predicate()
    train = spread(data.where(~in_test), subset.rows, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = train.count()
    return PreparedData(
        features=features,
        target=target,
        target_type=df.schema[target].dataType,
        labels=labels,
        total_rows=total_rows,
        train=train,
        test=data.where(in_test),
        train_rows=train_rows,
        split=subset,
    )


def prepare_holdouts(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    test_sizes: Sequence[float],
    seed: int = 42,
    key: Sequence[str] | None = None,
):
    """One :class:`PreparedData` per test size, sharing the complete rows, the classes and the split search.

    Each size gets its own ``ceil(size * d)`` split, exactly as
    :func:`prepare_training` would make it; the splits are found together
    (one counting pass and one pass for the deciding keys). Yields the
    prepared data one size at a time, persisting each training set only
    while it is in use: call :meth:`PreparedData.release` before the next.
    """
    features = list(features)
    key_cols = list(key) if key else []
    cols = list(dict.fromkeys(key_cols + features + [target]))
    data = df.select(*[quoted(c) for c in cols]).where(complete_predicate(df, features + [target]))
    labels = class_labels(data, target)
    subsets = keyed_subsets(data, key_cols or cols, [("split", size, "ceil") for size in test_sizes], seed)
    total_rows = data.count()
    for subset in subsets:
        in_test = subset.predicate()
        train = spread(data.where(~in_test), total_rows).persist(StorageLevel.MEMORY_AND_DISK)
        yield PreparedData(
            features=features,
            target=target,
            target_type=df.schema[target].dataType,
            labels=labels,
            total_rows=total_rows,
            train=train,
            test=data.where(in_test),
            train_rows=train.count(),
            split=subset,
        )


def fit_and_report(
    prepared: PreparedData,
    model_type: str = "random_forest",
    seed: int = 42,
    model_path: str | None = None,
    replace_model: bool = False,
    keep_predictions: bool = False,
    **params,
) -> TrainResult:
    """Steps 5-6 of :func:`train_and_evaluate`: fit, save, score the holdout, report."""
    if model_type not in MODEL_NAMES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_NAMES)}")
    spark = prepared.train.sparkSession
    features, target = prepared.features, prepared.target
    classifier = make_classifier(model_type, len(prepared.labels), prepared.train_rows, seed, **params)
    started = time.perf_counter()
    model = fit_pipeline(prepared.train, features, target, prepared.labels, classifier)
    train_seconds = time.perf_counter() - started
    if model_path:
        save_model(model, model_path, replace=replace_model)
    predictions = predict(model, prepared.test, features, prepared.target_type)
    if keep_predictions:
        predictions = predictions.persist(StorageLevel.MEMORY_AND_DISK)
    # One pass over the holdout: counts per (true, predicted) pair, at most
    # K x K rows, give the test size, the accuracy and the confusion matrix.
    cells = {
        (r["t"], r["p"]): r["n"]
        for r in predictions.groupBy(quoted(target).alias("t"), F.col("prediction").alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    test_rows = sum(cells.values())
    correct = sum(n for (t, p), n in cells.items() if t == p)
    classes = sorted({t for t, _ in cells} | {p for _, p in cells if p is not None})
    confusion = spark.createDataFrame(
        [(t, p, cells.get((t, p), 0)) for t in classes for p in classes],
        T.StructType(
            [
                T.StructField("true_label", prepared.target_type),
                T.StructField("predicted_label", prepared.target_type),
                T.StructField("count", T.LongType()),
            ]
        ),
    )
    importances = feature_importances(model, features)
    report = spark.createDataFrame(
        [(MODEL_NAMES[model_type], 0.0, round(train_seconds, 3), prepared.train_rows, test_rows,
          prepared.total_rows, importances is not None)],
        REPORT_SCHEMA,
    ).withColumn("accuracy_pct", pct_half_up(F.lit(correct), F.lit(test_rows)))
    return TrainResult(
        report=report,
        model=model,
        predictions=predictions,
        confusion=confusion,
        importance=feature_importance(spark, model, features),
        split=prepared.split,
        labels=prepared.labels,
    )


def train_and_evaluate(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    model_type: str = "random_forest",
    test_size: float = 0.2,
    seed: int = 42,
    key: Sequence[str] | None = None,
    max_rows: int | None = None,
    model_path: str | None = None,
    replace_model: bool = False,
    partitions: int | None = None,
    keep_predictions: bool = False,
    **params,
) -> TrainResult:
    """Train one classifier and report on a holdout.

    1. Project ``key + features + target`` and drop rows with a null or NaN in
       any feature or the target; ``total_rows`` counts what is left.
    2. Build the class dictionary from those rows, before any split.
    3. With ``max_rows``, keep a keyed Bernoulli sample of about that many rows.
    4. Split by key: ``ceil(test_size * d)`` of the ``d`` distinct keys are test.
    5. Fit on the (persisted) training rows; ``train_seconds`` is the fit alone.
    6. Save the model to ``model_path`` (an existing model there is replaced
       only with ``replace_model=True``), score the test rows and report
       ``model_name, accuracy_pct, train_seconds, train_rows, test_rows,
       total_rows, has_importance``.

    With ``keep_predictions`` the scored test rows stay persisted, for callers that read them
    again; they unpersist ``predictions`` when done.
    """
    if model_type not in MODEL_NAMES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_NAMES)}")
    prepared = prepare_training(df, features, target, test_size, seed, key, max_rows, partitions)
    try:
        return fit_and_report(prepared, model_type, seed, model_path, replace_model, keep_predictions, **params)
    finally:
        prepared.release()


def load_pipeline(path: str) -> PipelineModel:
    """Load a fitted pipeline saved by a training job."""
    return PipelineModel.load(path)


def fit_full(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    model_type: str,
    seed: int = 42,
    **params,
) -> PipelineModel:
    """Fit on every complete row, without a holdout (for inspecting a model's parameters)."""
    features = list(features)
    data = df.select(*[quoted(c) for c in features + [target]]).where(complete_predicate(df, features + [target]))
    n = data.count()
    data = spread(data, n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = class_labels(data, target)
        classifier = make_classifier(model_type, len(labels), n, seed, **params)
        return fit_pipeline(data, features, target, labels, classifier)
    finally:
        data.unpersist()


def _fit(train: DataFrame, features: Sequence[str], target: str, model_type: str, seed: int, **params) -> PipelineModel:
    features = list(features)
    data = train.where(complete_predicate(train, features + [target]))
    rows = data.count()
    data = spread(data, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = class_labels(data, target)
        classifier = make_classifier(model_type, len(labels), rows, seed, **params)
        return fit_pipeline(data, features, target, labels, classifier)
    finally:
        data.unpersist()


def fit_random_forest(
    train: DataFrame, features: Sequence[str], target: str, num_trees: int = 100, max_depth: int = 8,
    seed: int = 42,
) -> PipelineModel:
    """A random forest pipeline (binary or multiclass) fitted on the complete rows of ``train``."""
    return _fit(train, features, target, "random_forest", seed, num_trees=num_trees, max_depth=max_depth)


def fit_logistic_regression(
    train: DataFrame, features: Sequence[str], target: str, max_iter: int = 1000, c: float = 1.0,
) -> PipelineModel:
    """L2 logistic regression with strength ``1 / c`` on unscaled features (binomial or multinomial)."""
    return _fit(train, features, target, "logistic_regression", 42, max_iter=max_iter, c=c)


def fit_gradient_boosting(
    train: DataFrame, features: Sequence[str], target: str, num_rounds: int = 100, max_depth: int = 3,
    seed: int = 42,
) -> PipelineModel:
    """Gradient-boosted trees, step 0.1; for 3 or more classes on the softmax loss."""
    return _fit(train, features, target, "gradient_boosting", seed, num_rounds=num_rounds, max_depth=max_depth)


def encode_labels(df: DataFrame, target: str, out: str = "label_index") -> DataFrame:
    """Add ``out``: the class index 0..K-1 of ``target`` in its sorted order (null for null targets)."""
    labels = class_labels(df, target)
    texts = [_label_text(v) for v in labels]
    indexer = StringIndexerModel.from_labels(texts, inputCol=target, outputCol=out, handleInvalid="keep")
    indexed = indexer.transform(df)
    return indexed.withColumn(
        out, F.when(quoted(target).isNotNull(), F.col(out).cast("int"))
    )

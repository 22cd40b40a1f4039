"""Training jobs: the overdue classifier and its variants, with their side outputs.

The default job fits a 100-tree random forest on the seven loan features,
with a seed-42, 20 % holdout keyed on ``loan_id`` (copies of a loan stay on
one side), saves the model under the session's shared folder, and writes the
holdout confusion matrix and the feature importances next to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators import models as ML
from tablescope.operators.models import TrainResult
from tablescope.plans import stored, tables
from tablescope.session import output_path, path_exists
from tablescope.sources.models import save_model

MULTICLASS_TARGET = "loan_period_days"
MULTICLASS_FEATURES = [
    "reader_prev_overdue", "distance_km", "reader_age", "reader_total_loans", "year_published", "copies_available", "is_overdue",
]
TEST_SIZES = [0.1, 0.2, 0.3]
REPORT_COLUMNS = ["model_name", "accuracy_pct", "train_seconds", "train_rows", "test_rows", "total_rows", "has_importance"]


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its fitted model (replaced by each run)."""
    return output_path(spark, data_dir, f"models/{name}")


def _write_side_outputs(result: TrainResult, path: str) -> None:
    """Store the holdout confusion matrix and the importances beside the model."""
    result.confusion.write.mode("overwrite").parquet(f"{path}-confusion")
    result.importance.write.mode("overwrite").parquet(f"{path}-importance")


def _stored(spark: SparkSession, data_dir: str, name: str, job: Callable, output: str) -> DataFrame:
    """A side output of model ``name``; ``job`` trains it first if it is missing or ``loans`` has changed."""
    path = model_path(spark, data_dir, name)
    if not stored.is_current(spark, path, data_dir, "loans"):
        job(spark, data_dir)
    return spark.read.parquet(f"{path}-{output}")


def overdue_forest(spark: SparkSession, data_dir: str, **params) -> TrainResult:
    """Fit, save and evaluate the default overdue forest; write its side outputs and holdout predictions."""
    path = model_path(spark, data_dir, "overdue_forest")

    def job() -> TrainResult:
        result = ML.train_and_evaluate(
            tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, "random_forest",
            0.2, tables.SEED, key=tables.LOAN_KEY, model_path=path, replace_model=True, keep_predictions=True, **params,
        )
        _write_side_outputs(result, path)
        holdout = result.predictions.select("loan_id", "is_overdue", "prediction").dropDuplicates(["loan_id"])
        holdout.write.mode("overwrite").parquet(f"{path}-holdout")
        result.predictions.unpersist()
        return result

    return stored.run_noted(spark, path, data_dir, "loans", job)


def train_random_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and row counts of the default 100-tree forest on a 20 % holdout."""
    return overdue_forest(spark, data_dir).report.select(*REPORT_COLUMNS)


def _overdue_model(spark: SparkSession, data_dir: str, model_type: str, name: str) -> TrainResult:
    path = model_path(spark, data_dir, name)
    result = ML.train_and_evaluate(
        tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, model_type,
        0.2, tables.SEED, key=tables.LOAN_KEY, model_path=path, replace_model=True,
    )
    _write_side_outputs(result, path)
    return result


def train_logistic_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, unscaled, up to 1,000 iterations) on the same split."""
    return _overdue_model(spark, data_dir, "logistic_regression", "overdue_logistic").report.select(*REPORT_COLUMNS)


def train_gradient_boosting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-3 boosted trees, step 0.1, on the same split."""
    return _overdue_model(spark, data_dir, "gradient_boosting", "overdue_boosting").report.select(*REPORT_COLUMNS)


def compare_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three classifiers on one shared split: one accuracy row per model."""
    prepared = ML.prepare_training(
        tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, 0.2, tables.SEED, key=tables.LOAN_KEY
    )
    try:
        reports = [
            ML.fit_and_report(prepared, model_type, tables.SEED).report
            for model_type in ("random_forest", "logistic_regression", "gradient_boosting")
        ]
    finally:
        prepared.release()
    out = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return out.select("model_name", "accuracy_pct", "train_seconds", "train_rows", "test_rows")


def test_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest accuracy for each holdout size offered: 10 %, 20 % and 30 %, each its own split.

    The complete rows, the class list and the three split searches are
    shared; the three forests are fitted one after another.
    """
    rows = []
    holdouts = ML.prepare_holdouts(
        tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, TEST_SIZES, tables.SEED,
        key=tables.LOAN_KEY,
    )
    for size, prepared in zip(TEST_SIZES, holdouts):
        try:
            r = ML.fit_and_report(prepared, "random_forest", tables.SEED).report.first()
        finally:
            prepared.release()
        rows.append((size, r["train_rows"], r["test_rows"], r["accuracy_pct"]))
    return spark.createDataFrame(rows, "test_size double, train_rows bigint, test_rows bigint, accuracy_pct double")


def multiclass_boosting(spark: SparkSession, data_dir: str) -> TrainResult:
    """Boosted trees on the three loan periods (one binary model per class), saved with side outputs."""
    path = model_path(spark, data_dir, "period_boosting")

    def job() -> TrainResult:
        result = ML.train_and_evaluate(
            tables.loans(spark, data_dir), MULTICLASS_FEATURES, MULTICLASS_TARGET, "gradient_boosting",
            0.2, tables.SEED, key=tables.LOAN_KEY, model_path=path, replace_model=True,
        )
        _write_side_outputs(result, path)
        return result

    return stored.run_noted(spark, path, data_dir, "loans", job)


def train_multiclass_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and row counts of the three-class boosting job."""
    return multiclass_boosting(spark, data_dir).report.select(*REPORT_COLUMNS)


def multiclass_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 true-against-predicted counts on the three-class job's holdout."""
    cells = _stored(spark, data_dir, "period_boosting", multiclass_boosting, "confusion")
    return cells.orderBy("true_label", "predicted_label")


def multiclass_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature importance of the three-class model, averaged over its per-class models."""
    return _stored(spark, data_dir, "period_boosting", multiclass_boosting, "importance").orderBy("importance", "feature")


def train_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default forest on ``genre`` as stored (many classes); predictions come back as genre text."""
    result = ML.train_and_evaluate(
        tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, "genre", "random_forest",
        0.2, tables.SEED, key=tables.LOAN_KEY, model_path=model_path(spark, data_dir, "genre_forest"), replace_model=True,
    )
    return result.report.select(*REPORT_COLUMNS)


def train_with_sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default forest on a seeded sample of about 200,000 complete rows when there are more."""
    result = ML.train_and_evaluate(
        tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, "random_forest",
        0.2, tables.SEED, key=tables.LOAN_KEY, max_rows=200_000,
        model_path=model_path(spark, data_dir, "overdue_forest_capped"), replace_model=True,
    )
    return result.report.select(*REPORT_COLUMNS)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct holdout loan with its stored label and the default forest's prediction."""
    return _stored(spark, data_dir, "overdue_forest", overdue_forest, "holdout")


def training_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted counts on the default forest's holdout, zeros included."""
    cells = _stored(spark, data_dir, "overdue_forest", overdue_forest, "confusion")
    return cells.orderBy("true_label", "predicted_label")


def training_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the default forest, ascending."""
    return _stored(spark, data_dir, "overdue_forest", overdue_forest, "importance").orderBy("importance", "feature")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest, save it over an older model, reload it, and compare predictions.

    If no older model is stored yet, a small one of a single tree is saved first.
    """
    path = model_path(spark, data_dir, "overdue_forest")
    if not path_exists(spark, path):
        # Saved without a note of its source, so no report takes it for the default forest.
        small = ML.fit_full(tables.loans(spark, data_dir), tables.OVERDUE_FEATURES, tables.TARGET, "random_forest", num_trees=1)
        save_model(small, path)
    result = overdue_forest(spark, data_dir)
    reloaded = ML.load_pipeline(path)
    test = result.predictions.select("loan_id", *tables.OVERDUE_FEATURES, F.col("prediction").alias("prediction_before"))
    unlabelled = test.dropDuplicates(["loan_id"])
    after = ML.predict(reloaded, unlabelled, tables.OVERDUE_FEATURES, result.predictions.schema["prediction"].dataType, "prediction_after")
    return after.select("loan_id", "prediction_before", "prediction_after")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1, unscaled) on the four rule features, to convergence.

    Fitted on every complete row (no holdout), minimising
    ``0.5 |w|^2 + sum of log-losses`` with an unpenalised intercept.
    """
    result = ML.fit_full(
        tables.loans(spark, data_dir), tables.RULE_FEATURES, tables.TARGET, "logistic_regression",
        max_iter=10_000, tol=1e-12,
    )
    terms = ML.logistic_coefficients(result, tables.RULE_FEATURES)
    return spark.createDataFrame(terms, "term string, coefficient double")


def forest_model(spark: SparkSession, data_dir: str):
    """The saved default forest, read back from storage; fitted and saved first if it is missing or ``loans`` has changed."""
    path = model_path(spark, data_dir, "overdue_forest")
    if not stored.is_current(spark, path, data_dir, "loans"):
        overdue_forest(spark, data_dir)
    return ML.load_pipeline(path)


def score_loans(model, loans: DataFrame) -> DataFrame:
    """``loan_id, predicted_overdue`` for each distinct loan; null where a feature is missing."""
    distinct = loans.select("loan_id", *tables.OVERDUE_FEATURES).dropDuplicates(["loan_id"])
    scored = ML.predict(model, distinct, tables.OVERDUE_FEATURES, T.IntegerType(), "predicted_overdue")
    return scored.select("loan_id", "predicted_overdue")


def score_pending_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which open loans will come back late with the saved forest; write the predictions.

    The model is read from storage, not refitted. Predictions are written to
    a table with one row per ``loan_id``, clustered by ``loan_id``, replacing
    the previous scoring run, and returned as read back.
    """
    model = forest_model(spark, data_dir)
    scored = score_loans(model, tables.pending_loans(spark, data_dir))
    path = output_path(spark, data_dir, "scores/pending_loans")
    cores = spark.sparkContext.defaultParallelism
    (
        scored.repartitionByRange(cores, "loan_id")
        .sortWithinPartitions("loan_id")
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)


def logistic_multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial L2 logistic regression (C = 1, unscaled) on the three loan periods.

    The linear counterpart of the three-class boosting job: same target,
    features, complete rows and seed-42 20 % split; one report row.
    """
    result = ML.train_and_evaluate(
        tables.loans(spark, data_dir), MULTICLASS_FEATURES, MULTICLASS_TARGET, "logistic_regression",
        0.2, tables.SEED, key=tables.LOAN_KEY, model_path=model_path(spark, data_dir, "period_logistic"), replace_model=True,
    )
    return result.report.select(*REPORT_COLUMNS)

"""Reports reuse what a finished job stored, until the job's input changes."""

import os

import pytest

from tablescope.operators import models as ML
from tablescope.operators import profile
from tablescope.plans import stored, training, uploads
from tablescope.sources.tables import read_table


@pytest.fixture()
def data_dir(spark, small_dir, scratch):
    """A folder of its own with part of the loans and uploads, so that the test can change them."""
    read_table(spark, small_dir, "loans").limit(500).write.parquet(f"{scratch}/loans.parquet")
    read_table(spark, small_dir, "loan_uploads").where("file_id <= 3").write.parquet(f"{scratch}/loan_uploads.parquet")
    return scratch


def test_reports_of_a_trained_forest_do_not_fit_again(spark, data_dir, monkeypatch):
    result = training.overdue_forest(spark, data_dir, num_trees=3)
    report = result.report.first()
    fits = []
    fit = ML.fit_pipeline
    monkeypatch.setattr(ML, "fit_pipeline", lambda *args: fits.append(1) or fit(*args))
    cells = training.training_confusion_matrix(spark, data_dir).collect()
    correct = sum(c["count"] for c in cells if c["true_label"] == c["predicted_label"])
    assert sum(c["count"] for c in cells) == report["test_rows"]
    assert round(100 * correct / report["test_rows"], 2) == pytest.approx(float(report["accuracy_pct"]), abs=0.01)
    shares = [r["importance"] for r in training.training_feature_importance(spark, data_dir).collect()]
    assert shares == sorted(shares) and sum(shares) == pytest.approx(1)
    held = training.holdout_predictions(spark, data_dir)
    assert held.count() == held.select("loan_id").distinct().count() > 0
    assert not fits
    read_table(spark, data_dir, "loans").limit(50).write.mode("append").parquet(f"{data_dir}/loans.parquet")
    training.training_feature_importance(spark, data_dir)
    assert len(fits) == 1


def test_upload_reports_follow_the_uploads(spark, data_dir):
    good = uploads.ingest_loan_uploads(spark, data_dir).count()
    path = uploads._paths(spark, data_dir)[0]
    written = sorted(os.listdir(path))
    assert stored.is_current(spark, path, data_dir, "loan_uploads")
    overview = uploads.upload_file_overview(spark, data_dir).collect()
    assert sum(r["valid_records"] for r in overview) == good
    more = spark.createDataFrame(
        [(99, "more.csv", 1, uploads.UPLOAD_HEADER), (99, "more.csv", 2, "," * 12)],
        "file_id long, file_name string, line_no long, line string",
    )
    more.write.mode("append").parquet(f"{data_dir}/loan_uploads.parquet")
    assert not stored.is_current(spark, path, data_dir, "loan_uploads")
    overview = {r["file_id"]: r for r in uploads.upload_file_overview(spark, data_dir).collect()}
    assert overview[99]["valid_records"] == 1 and overview[99]["columns_with_missing"] == 13
    assert sorted(os.listdir(path)) != written


def test_current_uploads_are_profiled_from_new_files_only(spark, scratch, monkeypatch):
    """Made-up uploads: one is replaced by a rejected one, one by a smaller one, and one file changes."""
    row = "1,2,{genre},2000,14,30,{n}.0,0.0,1.5,2,0.0,0.0,0"
    header = uploads.UPLOAD_HEADER

    def upload(number, name, lines, mode="append"):
        rows = [(number, name, i, line) for i, line in enumerate(lines, 1)]
        schema = "file_id long, file_name string, line_no long, line string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{scratch}/branch_uploads.parquet")

    read, write = [], uploads.write_upload_parts
    monkeypatch.setattr(uploads, "write_upload_parts", lambda lines, path: read.append(lines.select("file_id").distinct().count()) or write(lines, path))

    def check(uploads_read):
        lines = read_table(spark, scratch, "branch_uploads")
        last = {r.file_name: r.file_id for r in sorted(lines.select("file_name", "file_id").distinct().collect(), key=lambda r: r.file_id)}
        good = uploads.checked_records(lines.where(lines.file_id.isin(list(last.values())))).where("valid")
        want = profile.profile(good.select(*uploads.UPLOAD_COLUMNS)).drop("nullable").orderBy("position").collect()
        got = uploads.current_uploads_profile(spark, scratch).orderBy("position").collect()
        assert read == uploads_read
        assert len(got) == len(want) == 13
        for a, b in zip(got, want, strict=True):
            assert all(x == (pytest.approx(y) if isinstance(y, float) else y) for x, y in zip(a, b, strict=True))
        return {r.column_name: r for r in got}

    upload(1, "a.csv", [header, *(row.format(genre="zoo", n=n) for n in (1, 5, 9))])
    assert check([1])["genre"].max_str == "zoo"
    upload(2, "b.csv", [header, row.format(genre="art", n=3), row.format(genre="", n=700), "broken"])
    assert check([1, 1])["genre"]["count"] == 4
    upload(3, "b.csv", [header, row.format(genre="art", n=3)])
    upload(4, "a.csv", ["another,header", row.format(genre="art", n=3)])
    assert check([1, 1, 2])["reader_total_loans"].max_num == 3
    upload(5, "b.csv", ["no header"])
    assert check([1, 1, 2, 1])["genre"]["count"] == 0
    upload(9, "c.csv", [header, row.format(genre="art", n=8)], "overwrite")
    assert check([1, 1, 2, 1, 1])["reader_total_loans"].mean == 8

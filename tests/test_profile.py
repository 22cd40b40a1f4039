import math

from pyspark.sql import functions as F

from tablescope.operators import profile as P
from tablescope.operators.columns import complete_cases, missing_rows, numeric_columns


def test_null_and_nan_are_missing_but_describe_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "v double")
    row = P.profile(df).first()
    assert row["missing_count"] == 2 and row["missing_pct"] == 66.67 and row["severity"] == "high"
    assert row["count"] == 2 and math.isnan(row["mean"]) and math.isnan(row["max_num"]) and row["min_num"] == 1.0
    assert complete_cases(df, ["v"]).count() == 1
    assert missing_rows(df, "v").count() == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "v double")
    row = P.profile(df).first()
    assert row["missing_count"] == 0 and row["missing_pct"] == 0.0 and row["severity"] == "ok"
    assert P.table_overview(df).first().asDict() == {"row_count": 0, "column_count": 1, "columns_with_missing": 0}


def test_severity_uses_rounded_pct_and_overview_raw_count(spark):
    n = 100_000
    df = spark.range(n).select(
        F.col("id").alias("a"),
        F.when(F.col("id") != 5, F.col("id")).alias("b"),
        F.when(F.col("id") >= 9_994, F.col("id")).alias("c"),
        F.when(F.col("id") >= 9_996, F.col("id")).alias("d"),
    )
    got = {r["column_name"]: (r["missing_count"], r["severity"]) for r in P.missing_profile(df).collect()}
    assert got == {"a": (0, "ok"), "b": (1, "ok"), "c": (9_994, "low"), "d": (9_996, "high")}
    assert P.table_overview(df).first()["columns_with_missing"] == 3


def test_dotted_names_and_strings(spark):
    df = spark.createDataFrame([("1.5", " a"), ("x", "B"), (None, "a")], "`a.b` string, s string")
    rows = {r["column_name"]: r for r in P.profile(df).collect()}
    assert rows["a.b"]["mean"] == 1.5 and rows["a.b"]["stddev"] is None and rows["a.b"]["count"] == 2
    assert rows["s"]["min_str"] == " a" and rows["s"]["max_str"] == "a"
    assert rows["a.b"]["missing_count"] == 1


def test_nested_columns_present_when_empty(spark):
    df = spark.createDataFrame(
        [([], (None, None)), (None, None), (["x"], ("c", None))],
        "l array<string>, s struct<city:string,postcode:string>",
    )
    got = {r["column_name"]: (r["data_type"], r["missing_count"]) for r in P.missing_profile(df).collect()}
    assert got == {"l": ("array<string>", 1), "s": ("struct<city:string,postcode:string>", 1)}
    assert numeric_columns(df) == []


def test_profile_reads_the_table_once(spark, small_dir):
    """Every missing count comes from one scan of all columns; only string columns are read again."""
    df = spark.read.parquet(f"{small_dir}/loans.parquet")
    plan = P.profile(df)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    full = [s for s in schemas if "loan_id" in s]
    assert len(full) == 1
    assert all(s == "struct<genre:string>" for s in schemas if s not in full)
    assert P.missing_profile(df)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_grouped_missing_profile_sums_to_whole(spark):
    df = spark.createDataFrame([("a", None), ("a", 1.0), (None, float("nan")), ("b", 2.0)], "g string, v double")
    rows = P.grouped_missing_profile(df, F.col("g"), "g", exclude=["g"]).collect()
    assert {r["column_name"] for r in rows} == {"v"}
    got = {r["g"]: (r["row_count"], r["missing_count"], r["missing_pct"]) for r in rows}
    assert got == {"a": (2, 1, 50.0), None: (1, 1, 100.0), "b": (1, 0, 0.0)}


def test_describe_skips_other_types(spark):
    df = spark.createDataFrame([(1, True, "x")], "i int, b boolean, s string")
    assert [r["column_name"] for r in P.describe(df).collect()] == ["i", "s"]

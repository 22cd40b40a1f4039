import hashlib

from pyspark.sql import types as T

from tablescope.functions.missing import pct_half_up, severity
from tablescope.functions.random import key_hash, uniform
from tablescope.functions.types import is_numeric, sql_type_name


def test_pct_half_up_ties_and_zero(spark):
    rows = [(1, 800), (2675, 100000), (1, 8), (0, 0), (3, 3), (1, 3), (2, 3)]
    df = spark.createDataFrame(rows, "k long, n long")
    got = [r[0] for r in df.select(pct_half_up("k", "n")).collect()]
    assert got == [0.13, 2.68, 12.5, 0.0, 100.0, 33.33, 66.67]


def test_severity_grades(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (9.99,), (10.0,)], "p double")
    assert [r[0] for r in df.select(severity("p")).collect()] == ["ok", "low", "low", "high"]


def test_key_hash_is_md5_prefix(spark):
    df = spark.createDataFrame([(1,), (42,), (10**12,)], "k long")
    got = [r[0] for r in df.select(key_hash("split", 42, ["k"])).collect()]
    want = [int(hashlib.md5(f"split:42:{k}".encode()).hexdigest()[:15], 16) for k in (1, 42, 10**12)]
    assert got == want
    u = [r[0] for r in df.select(uniform("split", 42, ["k"])).collect()]
    assert all(0.0 <= x < 1.0 for x in u)


def test_numeric_rules():
    assert is_numeric(T.ShortType()) and is_numeric(T.DoubleType()) and is_numeric(T.LongType())
    assert not is_numeric(T.ByteType()) and not is_numeric(T.DecimalType(10, 0))
    assert is_numeric(T.ByteType(), extended=True)
    assert not is_numeric(T.ArrayType(T.FloatType()))
    assert sql_type_name(T.StructType([T.StructField("city", T.StringType())])) == "struct<city:string>"
    assert sql_type_name(T.TimestampNTZType()) == "timestamp_ntz"

import datetime
import math

import pytest

from tablescope.sources.csv import read_csv, read_csv_round_trip, write_csv


def test_round_trip_keeps_values(spark, scratch):
    rows = [
        (1, " spaced ", float("nan"), datetime.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, None, None, None),
        (3, 'quote " and, comma', 1.5, datetime.datetime(2023, 12, 31, 23, 59, 59, 1)),
        (4, "line\nbreak", float("inf"), datetime.datetime(2023, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, s string, x double, t timestamp_ntz")
    path = f"{scratch}/out"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)  # an existing path is not replaced unless asked
    write_csv(df, path, mode="overwrite")
    back = {r["id"]: r for r in read_csv_round_trip(spark, path, df.schema).collect()}
    assert len(back) == 4
    assert back[1]["s"] == " spaced " and math.isnan(back[1]["x"]) and back[1]["t"] == rows[0][3]
    assert back[2]["s"] is None and back[2]["x"] is None and back[2]["t"] is None
    assert back[3]["s"] == 'quote " and, comma' and back[3]["t"] == rows[2][3]
    assert back[4]["s"] == "line\nbreak" and back[4]["x"] == float("inf")


def test_read_csv_infers_types(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w") as f:
        f.write("a.b,x,x,\n1,3000000000,1.5,\n2,4,2.5,\n")
    df = read_csv(spark, path)
    assert df.columns == ["a.b", "x1", "x2", "_c3"]
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "string"]

"""Uploaded CSV text to records: checked against Python's csv module on awkward files.

The upload lines below are made up for the test.
"""

import csv

import pytest

from tablescope.sources import uploads as U

HEADER = "a,b,c"
SCHEMA = [("a", "bigint"), ("b", "double"), ("c", "string")]

FILES = {
    1: [HEADER, "1,2.5,x", '2,3e2,"say ""hi"", then go"', "", "3,,\r", '4,1.0,"two', 'lines, here"', "5,NaN,y", "6,1,2,3"],
    2: ["a,b", "1,2"],
    3: [HEADER],
    4: [HEADER, '7,.5,"a', "b", 'c"', " 8 , 9 , z "],
    # Stray quotes inside unquoted fields, one of them on the last line.
    5: [HEADER, '1,1,ar"t', "2,2,x", '3,3,"q,r"', '4,4,5"'],
    # One field with very many doubled quotes.
    6: [HEADER, '1,1,"' + '""' * 20_000 + '"', "2,2,x"],
    # Quoted fields that end and start again on the same line, and doubled quotes at line ends.
    7: [HEADER, '1,1,"a', 'b""', '""c"', '2,2,"d', '"', '3,"4","e', ',"",', 'f"'],
}


def _lines(spark, files):
    rows = [(fid, f"f{fid}.csv", i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no long, line string")


def _csv_records(files):
    """First line and fields of each data record, from Python's csv module."""
    out = {}
    for fid, lines in files.items():
        reader = csv.reader([line.removesuffix("\r") + "\n" for line in lines[1:]])
        start = 2
        for fields in reader:
            if fields:
                out[(fid, start)] = [x.strip(" ") or None for x in fields]
            start = reader.line_num + 2
    return out


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1 << 20])
def test_records_and_fields_match_python_csv(spark, chunk_lines):
    want = _csv_records(FILES)
    recs = U.records(_lines(spark, FILES), chunk_lines).where("line_no > 1")
    rows = {(r["file_id"], r["line_no"]): r for r in U.with_fields(recs, 3).collect()}
    assert set(rows) == set(want)
    for key, fields in want.items():
        assert rows[key]["_n"] == len(fields), key
        if len(fields) == 3:
            assert [rows[key][f"_f{i}"] for i in range(3)] == fields, key


@pytest.mark.parametrize("chunk_lines", [1, 2, 1 << 20])
def test_unclosed_quote_rejects_its_line_alone(spark, chunk_lines):
    files = {
        1: [HEADER, "1,1,x", '2,2,"open', "3,3,y", '4,"",z', "5,5,w"],
        # The header's quotes do not reach the records.
        2: ['a,b,"c', "1,1,x", "2,2,y"],
        # A record that opens a second quote after closing the first, never closed.
        3: [HEADER, '1,1,"a', 'b",2,"c', "3,3,y"],
    }
    checked = U.validate(U.records(_lines(spark, files), chunk_lines), SCHEMA, HEADER)
    rows = {(r["file_id"], r["line_no"]): r for r in checked.collect()}
    assert {k for k, r in rows.items() if r["valid"]} == {(1, 2), (1, 4), (1, 5), (1, 6), (3, 4)}
    assert set(rows) == {(1, n) for n in range(2, 7)} | {(2, 2), (2, 3)} | {(3, 2), (3, 3), (3, 4)}
    assert "never closed" in rows[(1, 3)]["reason"] and rows[(1, 3)]["record"] == '2,2,"open'


def test_validate_keeps_and_quarantines(spark):
    checked = U.validate(U.records(_lines(spark, FILES), 2), SCHEMA, HEADER)
    rows = {(r["file_id"], r["line_no"]): r for r in checked.collect()}
    assert rows[(1, 2)]["valid"] and rows[(1, 2)]["b"] == 2.5
    assert rows[(1, 3)]["valid"] and rows[(1, 3)]["c"] == 'say "hi", then go'
    assert rows[(1, 5)]["valid"] and rows[(1, 5)]["b"] is None
    assert rows[(1, 6)]["valid"] and rows[(1, 6)]["c"] == "two\nlines, here"
    assert not rows[(1, 8)]["valid"] and "b" in rows[(1, 8)]["reason"]
    assert not rows[(1, 9)]["valid"] and "4" in rows[(1, 9)]["reason"]
    assert not rows[(2, 2)]["valid"] and "header" in rows[(2, 2)]["reason"]
    assert rows[(4, 2)]["valid"] and rows[(4, 2)]["c"] == "a\nb\nc"
    assert rows[(4, 5)]["valid"] and rows[(4, 5)]["a"] == 8 and rows[(4, 5)]["c"] == "z"
    assert rows[(5, 2)]["valid"] and rows[(5, 2)]["c"] == 'ar"t'
    assert rows[(6, 2)]["valid"] and rows[(6, 2)]["c"] == '"' * 20_000
    assert not any(k[0] == 3 for k in rows)


def test_records_with_many_fields_are_rejected(spark):
    files = {1: [HEADER, "," * 30_000, "1,1,x"]}
    rows = {r["line_no"]: r["reason"] for r in U.validate(U.records(_lines(spark, files)), SCHEMA, HEADER).collect()}
    assert rows == {2: "expected 3 fields, found 30001", 3: None}

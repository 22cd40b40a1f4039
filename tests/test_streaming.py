"""Streams over small files written by the test, stopped and restarted from their checkpoints."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.operators import models as ML
from tablescope.operators import stats
from tablescope.plans import uploads
from tablescope.streaming import profiles, scoring
from tablescope.streaming import uploads as stream_uploads
from tablescope.streaming.common import run_to_end

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType()), T.StructField("y", T.IntegerType())])


def _land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_profiles_survive_restart(spark, scratch):
    src = f"{scratch}/in"
    batches = [
        [(1, 1.0, 0), (2, None, 1)],
        [(3, float("nan"), 1), (3, float("nan"), 1)],
        [(4, 2.0, None)],
    ]
    _land(spark, batches[0], src)
    def run():
        return profiles.missing_profile_stream(spark, src, SCHEMA, f"{scratch}/miss", f"{scratch}/ck1", 1)

    run_to_end(run())
    for b in batches[1:]:
        _land(spark, b, src)
    run_to_end(run())
    run_to_end(run())  # nothing new: nothing counted twice
    got = {r["column_name"]: (r["row_count"], r["missing_count"], r["missing_pct"]) for r in spark.read.parquet(f"{scratch}/miss").collect()}
    assert got == {"k": (5, 0, 0.0), "v": (5, 3, 60.0), "y": (5, 1, 20.0)}
    run_to_end(profiles.table_overview_stream(spark, src, SCHEMA, f"{scratch}/ov", f"{scratch}/ck2"))
    assert spark.read.parquet(f"{scratch}/ov").first().asDict() == {"row_count": 5, "column_count": 3, "columns_with_missing": 2}
    run_to_end(profiles.label_balance_stream(spark, src, SCHEMA, "y", f"{scratch}/lb", f"{scratch}/ck3"))
    got = {r["label"]: (r["count"], r["pct"]) for r in spark.read.parquet(f"{scratch}/lb").collect()}
    assert got == {0: (1, 20.0), 1: (3, 60.0), None: (1, 20.0)}


def test_histogram_of_a_growing_range(spark, scratch):
    """Values on edges that later ranges move, a constant column first, and a restart."""
    src = f"{scratch}/in"
    batches = [[(1, 2.0, 0), (2, 2.0, 0), (3, None, 0)], [(i, i / 10, 0) for i in range(60)], [(9, -7.3, 0), (9, float("nan"), 0), (9, 41.0, 0)]]
    for batch in batches:
        _land(spark, batch, src)
        run_to_end(profiles.histogram_stream(spark, src, SCHEMA, "v", f"{scratch}/out", f"{scratch}/ck", 10))
        whole = stats.histogram(spark.read.parquet(src), "v", 10).collect()
        assert sorted(spark.read.parquet(f"{scratch}/out").collect()) == whole
    assert sum(r["count"] for r in whole) == 64


# Upload lines made up for the tests.
UPLOAD_ROW = "1,2,art,2000,14,30,1.0,0.0,1.5,2,0.0,0.0,0"
BAD_ROW = "bad,2,art,2000,14,30,1.0,0.0,1.5,2,0.0,0.0,0"


def _upload_lines(spark, fid, lines):
    rows = [(fid, f"u{fid}", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, stream_uploads.LINES_SCHEMA)


def _tables(spark, base):
    good = uploads.read_ingested(spark, f"{base}/good", uploads.INGEST_COLUMNS)
    bad = uploads.read_ingested(spark, f"{base}/bad", uploads.QUARANTINE_COLUMNS)
    rejected = uploads.read_ingested(spark, f"{base}/bad_files", uploads.REJECTED_COLUMNS)
    return (
        sorted((r["file_id"], r["line_no"]) for r in good.collect()),
        sorted((r["file_id"], r["line_no"]) for r in bad.collect()),
        sorted((r["file_id"], r["header"]) for r in rejected.collect()),
    )


def test_ingest_stream_takes_whole_uploads_and_replaces_resent_ones(spark, scratch):
    header = uploads.UPLOAD_HEADER
    clock = iter(range(100))

    def land(fid, lines, files=1):
        now = next(clock)
        path = f"{scratch}/landing/{fid}-{now}"
        _upload_lines(spark, fid, lines).repartition(files, "line_no").write.parquet(path)
        finished = [(fid, path, datetime.datetime(2024, 1, 1, 0, now))]
        spark.createDataFrame(finished, stream_uploads.FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/finished")

    def run():
        run_to_end(stream_uploads.ingest_stream(
            spark, f"{scratch}/finished", f"{scratch}/good", f"{scratch}/bad", f"{scratch}/ck", max_files_per_trigger=2))

    land(1, [header, UPLOAD_ROW, BAD_ROW])
    land(2, ["wrong,header", "1,2"])
    land(3, [header, *[UPLOAD_ROW] * 5], files=3)
    run()
    three = [(3, n) for n in range(2, 7)]
    assert _tables(spark, scratch) == ([(1, 2), *three], [(1, 3), (2, 2)], [(2, "wrong,header")])
    # Sent again with the opposite outcome, one of them twice before the next run.
    land(2, [header, BAD_ROW, UPLOAD_ROW])
    land(2, [header, UPLOAD_ROW])
    land(1, [header, BAD_ROW])
    run()
    assert _tables(spark, scratch) == ([(2, 2), *three], [(1, 2)], [])
    land(3, [header])
    run()
    assert _tables(spark, scratch) == ([(2, 2)], [(1, 2)], [])


def test_batch_ingest_replaces_its_tables(spark, scratch):
    header = uploads.UPLOAD_HEADER

    def ingest(*files):
        lines = _upload_lines(spark, 0, [])
        for fid, content in files:
            lines = lines.unionByName(_upload_lines(spark, fid, content))
        uploads.write_ingest(lines, f"{scratch}/good", f"{scratch}/bad", replace_all=True)
        return _tables(spark, scratch)

    assert ingest((1, [header, UPLOAD_ROW]), (2, [header, UPLOAD_ROW])) == ([(1, 2), (2, 2)], [], [])
    assert ingest((1, [header, BAD_ROW])) == ([], [(1, 2)], [])
    assert ingest() == ([], [], [])


def test_scoring_stream_writes_each_key_once(spark, scratch):
    rows = [(i, float(i % 5), i % 2) for i in range(200)]
    train = spark.createDataFrame(rows, SCHEMA)
    model = ML.fit_full(train, ["v"], "y", "logistic_regression")
    src = f"{scratch}/pending"
    _land(spark, rows[:100] + rows[:10], src)
    def run():
        return scoring.scoring_stream(
            spark, src, SCHEMA, model, ["v"], T.IntegerType(), "k", "p", f"{scratch}/scores", f"{scratch}/ck", 1
        )

    run_to_end(run())
    _land(spark, rows[100:] + rows[95:105] + [(999, None, 1)], src)
    run_to_end(run())
    out = scoring.read_scores(spark, f"{scratch}/scores", "k", "p")
    assert out.count() == 201 and out.select("k").distinct().count() == 201
    assert out.where(F.col("k") == 999).first()["p"] is None


def test_scoring_stream_with_bounded_dedup_state(spark, scratch):
    schema = T.StructType(SCHEMA.fields + [T.StructField("t", T.TimestampNTZType())])
    day = datetime.datetime(2024, 1, 1)
    rows = [(i, float(i % 5), i % 2, day + datetime.timedelta(hours=i)) for i in range(100)]
    train = spark.createDataFrame([r[:3] for r in rows], SCHEMA)
    model = ML.fit_full(train, ["v"], "y", "logistic_regression")
    src = f"{scratch}/pending"
    spark.createDataFrame(rows[:60] + rows[50:55], schema).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(rows[60:] + rows[58:62], schema).coalesce(1).write.mode("append").parquet(src)
    query = scoring.scoring_stream(
        spark, src, schema, model, ["v"], T.IntegerType(), "k", "p", f"{scratch}/scores", f"{scratch}/ck", 1,
        event_time="t", copies_within="2 days",
    )
    run_to_end(query)
    out = scoring.read_scores(spark, f"{scratch}/scores", "k", "p")
    assert out.count() == 100 and out.select("k").distinct().count() == 100

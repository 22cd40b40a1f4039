"""The corpus pipeline on documents with known copies and benchmark passages."""

import os

import corpus_pipeline
from tablescope.session import shared_dir


def test_stages_keep_what_they_should(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = set(os.listdir(f"{shared_dir(spark)}/tablescope")) if os.path.isdir(f"{shared_dir(spark)}/tablescope") else set()
    out = corpus_pipeline.run(spark, folder)
    rows = out.collect()
    texts = [r.text.lower() for r in rows]
    assert out.columns[: len(docs.columns)] == docs.columns and 0 < len(rows) < docs.count()
    assert len(set(texts)) == len(texts) and all(r.restored for r in rows)
    (made,) = {n for n in os.listdir(f"{shared_dir(spark)}/tablescope") if n.startswith("corpus-")} - before
    stages = [n for n in os.listdir(f"{shared_dir(spark)}/tablescope/{made}") if not n.startswith(".")]
    assert stages == [str(len(corpus_pipeline.STAGES))]

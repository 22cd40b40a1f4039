"""Where jobs keep what they write: models, ingested tables, stream state.

Jobs write into the cluster's shared folder, the one named by
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it (a test or a laptop) gets a fresh temporary folder, and a
cluster session without it is an error, since an executor-local folder would
not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs, set up as its checkpoint folder."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="tablescope-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short, stable name for a data folder, so outputs of two datasets never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of a named output (table, model or stream state) derived from ``data_dir``."""
    return f"{shared_dir(spark)}/tablescope/{dataset_tag(data_dir)}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)

"""Finished outputs that reports can reuse: which state of the input they were made from.

A job notes the names, sizes and times of its input's files beside its
outputs, once all are written. A report then redoes the job only if there is
no such note or the input has changed since.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tablescope.session import path_exists
from tablescope.sources.tables import table_path

UNFINISHED = "unfinished"


def table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """The path of each file of a table, by its name, size and modification time."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    entries = {}
    while files.hasNext():
        status = files.next()
        entries[f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"] = status.getPath().toString()
    return entries


def _digest(entries: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the names, sizes and modification times of a table's files."""
    return _digest(table_files(spark, data_dir, name))


def _note(spark: SparkSession, output: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").text(f"{output}-source")


def run_noted(spark: SparkSession, output: str, data_dir: str, name: str, job: Callable):
    """Run ``job``, which writes ``output`` from table ``name``, and note the table's state; return its result."""
    state = table_state(spark, data_dir, name)
    _note(spark, output, UNFINISHED)
    result = job()
    _note(spark, output, state)
    return result


def is_current(spark: SparkSession, output: str, data_dir: str, name: str) -> bool:
    """Whether ``output`` was finished from table ``name`` as it is now."""
    note = f"{output}-source"
    if not path_exists(spark, note):
        return False
    return [row["value"] for row in spark.read.text(note).collect()] == [table_state(spark, data_dir, name)]


def summarised(spark: SparkSession, output: str, data_dir: str, name: str, write: Callable[[DataFrame, str], None]) -> DataFrame:
    """The summary of a table that grows by files, of which only the new ones are read.

    ``write`` summarises some files' rows and replaces a path with the result; the summary of
    the table is the union of these. Each run writes the summary of the files that came
    since the last one to a folder of its own below ``output``, and then notes which files
    it covers; a run that fails before that is repeated as a whole. If a file that was
    summarised has changed or is gone, all files are read again.
    """
    files, noted_path = table_files(spark, data_dir, name), f"{output}/files"
    files = {entry: path for entry, path in files.items() if not path.rsplit("/", 1)[-1].startswith(("_", "."))}
    noted = dict(spark.read.parquet(noted_path).select("entry", "part").collect()) if path_exists(spark, noted_path) else {}
    if not noted.keys() <= files.keys():
        noted = {}
    new = files.keys() - noted.keys()
    if new:
        part = _digest(new)
        rows = spark.read.parquet(*[files[entry] for entry in sorted(new)])
        write(rows, f"{output}/{part}")
        noted |= dict.fromkeys(new, part)
        spark.createDataFrame(list(noted.items()), "entry string, part string").coalesce(1).write.mode("overwrite").parquet(noted_path)
    return spark.read.parquet(*[f"{output}/{part}" for part in sorted(set(noted.values()))])

"""Path checks on the cluster's file system (HDFS, object stores, local).

Uses the Hadoop ``FileSystem`` of the session, so paths resolve exactly as
Spark's own readers and writers resolve them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller made itself; one that is not there is no error."""
    fs, hpath = _status(spark, path)
    fs.delete(hpath, True)


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` whose write was finished, marked by ``_SUCCESS``."""
    fs, hpath = _status(spark, path)
    if not fs.exists(hpath):
        return []
    folders = [s.getPath() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [f.toString() for f in folders if exists(spark, f"{f.toString()}/_SUCCESS")]

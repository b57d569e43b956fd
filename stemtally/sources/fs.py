"""File-system checks through Hadoop's FileSystem, so they work on any path the
cluster can read (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Spark table: a success marker, or (after a
    dynamic partition overwrite, which writes none at the root) at least one
    data file or partition folder."""
    if exists(spark, path.rstrip("/") + "/_SUCCESS"):
        return True
    return any(not n.startswith(("_", ".")) for n in list_names(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def raw_path(spark: SparkSession, path: str) -> str:
    """The path part of a path's full URI, with special characters escaped."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toUri().getRawPath()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; its new folder is made if need be."""
    fs, p = _fs_and_path(spark, source)
    _, to = _fs_and_path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"can't move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)

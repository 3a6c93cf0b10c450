"""Moving written folders into place, on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop path of ``path``, and its file system."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark._jsc.hadoopConfiguration())


def folders_in(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """The names of the folders directly in ``path`` that start with ``prefix``; none if it does not exist."""
    located, files = _located(spark, path)
    if not files.exists(located):
        return []
    return [f.getPath().getName() for f in files.listStatus(located) if f.isDirectory() and f.getPath().getName().startswith(prefix)]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not exist yet. Nothing is copied, so it takes no Spark job."""
    old, files = _located(spark, source)
    new, _ = _located(spark, target)
    if files.exists(new):
        raise FileExistsError(target)
    files.mkdirs(new.getParent())
    if not files.rename(old, new):
        raise OSError(f"could not move {source} to {target}")

"""File-system helpers through Hadoop's FileSystem API (local, HDFS or object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


#: Names of the folders that this process has written; each is unique.
_OWN: set[str] = set()


def filesystem(spark: SparkSession, path: str):
    """(FileSystem, Path) for a path, as the session's Hadoop configuration resolves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Visible sub-folders of a folder (names not starting with _ or .), sorted."""
    fs, p = filesystem(spark, root)
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (staging, a version that failed its gate)."""
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def note_own(path: str) -> str:
    """Remember a uniquely named folder as written by this process; returns the path."""
    _OWN.add(path.rstrip("/").rsplit("/", 1)[-1])
    return path


def remove_superseded(spark: SparkSession, root: str, current: str) -> list[str]:
    """Delete the folders below ``root`` that this process wrote, but for the current one.

    Folders written earlier are left alone and returned, for whoever looks after them.
    """
    left = []
    for path in subfolders(spark, root) if path_exists(spark, root) else []:
        name = path.rsplit("/", 1)[-1]
        if name == current.rstrip("/").rsplit("/", 1)[-1]:
            continue
        if name in _OWN:
            remove_own(spark, path)
        else:
            left.append(path)
    return left

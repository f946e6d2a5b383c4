"""Folders that hold complete versions of a table, one sub-folder each.

A writer adds a version and never touches the earlier ones, so readers always
find a complete table, also while the next version is being written.  The
sub-folders' names begin with an underscore: reading the folder as a whole finds
no table, instead of all versions mixed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _versions(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names of the version folders under ``path``, and whether each is complete."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith("_v")]
    return {f.getName(): fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")) for f in folders}


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, None before the first."""
    complete = [name for name, done in _versions(spark, path).items() if done]
    return f"{path}/{max(complete)}" if complete else None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for a new version, after all that were ever begun."""
    begun = [int(name.removeprefix("_v")) for name in _versions(spark, path)]
    return f"{path}/_v{max(begun, default=-1) + 1:012d}"

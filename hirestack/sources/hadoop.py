"""Small file-system questions answered through Hadoop's FileSystem API.

Unlike ``os.path`` these work on any storage the cluster can reach (HDFS, object stores,
local folders), because Spark's own Hadoop configuration resolves the path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, hidden ones aside; none if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [name for name in names if name[0] not in "._"]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that others see whole or not at all."""
    fs, target = _fs_and_path(spark, path)
    _, hidden = _fs_and_path(spark, f"{target.getParent()}/.{target.getName()}")
    out = fs.create(hidden, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(hidden, target):
        raise OSError(f"cannot write {path}")


def matches(spark: SparkSession, pattern: str, below: str = "") -> list[str]:
    """The paths that match a glob pattern, relative to ``below`` if that is given."""
    fs, jpath = _fs_and_path(spark, pattern)
    found = [status.getPath().toUri().getPath() for status in fs.globStatus(jpath) or []]
    start = len(_fs_and_path(spark, below)[1].toUri().getPath().rstrip("/")) + 1 if below else 0
    return [path[start:] for path in found]

"""File-system calls through Hadoop's FileSystem API.

These work on any store Spark is configured for (local disk, HDFS, S3, ABFS).
They touch metadata only: listing, renaming and removing paths, never rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_dir: bool
    length: int
    modification_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Direct children of a folder, hidden names (``_x``, ``.x``) left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append(FileEntry(st.getPath().toString(), bool(st.isDirectory()),
                             int(st.getLen()), int(st.getModificationTime())))
    return out


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """All files below a folder, hidden names left out."""
    found = []
    for entry in list_dir(spark, path):
        found += list_files(spark, entry.path) if entry.is_dir else [entry]
    return found


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes stored under the given folders."""
    total = 0
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove one folder or file the caller created itself."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))

"""File utilities for any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    return qualify_path(spark, path).startswith("file:")


def moves_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether directory renames are atomic at ``path``. Object stores copy file by file."""
    return qualify_path(spark, path).startswith(("file:", "hdfs:"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, sorted."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve(spark, source)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def set_increasing_mtimes(spark: SparkSession, files: Sequence[str]) -> None:
    """Give ``files`` increasing modification times. On object stores this renames each file."""
    now = int(time.time())
    for offset_seconds, path in enumerate(files, -len(files)):
        if moves_atomically(spark, path):
            fs, hadoop_path = resolve(spark, path)
            fs.setTimes(hadoop_path, 1000 * (now + offset_seconds), -1)
        else:
            move(spark, path, f"{path}.dated")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by renaming a hidden temp file, so readers never see a partial write."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    fs, hadoop_path = resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

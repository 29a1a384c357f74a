"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the names directly under `directory`, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()

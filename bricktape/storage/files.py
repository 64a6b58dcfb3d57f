"""Path and small-file utilities for any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    return posixpath.join(base_dir, *parts)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

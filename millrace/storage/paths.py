"""Path, listing and marker file utilities for any file system Spark can access (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return str(path).rstrip("/").rpartition("/")[2]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the entries of a folder; none if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode("utf-8"))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = join(hadoop_path.getParent().toString(), f".draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise FileExistsError(path)

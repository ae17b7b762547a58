"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves to the same location for every reader."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a folder that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder created by this application, if it still exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def move(spark: SparkSession, origin: str, target: str) -> None:
    """Move a file or folder to `target`, which must not exist yet."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, origin
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {origin} to {target}")


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches as paths relative to `folder`, or an empty list if the folder does not exist."""
    paths = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]


def get_last_matching_path(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the base name of the last `list_matching_paths` match, if any, without fetching the rest from the JVM."""
    matches = _glob_status(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def get_folder_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 text file. See `create_file`."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

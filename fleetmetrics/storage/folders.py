"""Directory listings and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority Spark would use."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since one Py4J call per entry is slow for large listings.
    statuses = file_system.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    names = (path.rpartition("/")[2] for path in listing.mkString("\n").splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def partition_values(spark: SparkSession, folder: str) -> list[str]:
    """Return the values of the ``column=value`` partition folders directly under ``folder``."""
    return [name.partition("=")[2] for name in list_names(spark, folder) if "=" in name]


def describe(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the size in bytes, file count and modification time of a file or folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return summary.getLength(), summary.getFileCount(), modified_at


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{folder}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path.toString(), f"{folder}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"could not create {target}")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/transient-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def interim_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` that is deleted when the context exits."""
    path = create_temp_folder(spark, parent)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)

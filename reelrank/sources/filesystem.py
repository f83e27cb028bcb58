"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_contains(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether `path` is a folder that contains `name`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path) and fs.exists(
        _locate(spark, f"{path}/{name}")[1]
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted, non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Thousands of Py4J calls take seconds, so join the paths in the JVM; no path can contain NUL.
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of the non-hidden files in a folder."""
    for name in list_names(spark, folder):
        fs, hadoop_path = _locate(spark, f"{folder}/{name}")
        if fs.getFileStatus(hadoop_path).isDirectory():
            yield from (
                f"{name}/{subpath}" for subpath in list_files(spark, f"{folder}/{name}")
            )
        else:
            yield name


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, source_path = _locate(spark, source)
    if not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file atomically by renaming a temporary file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_json`."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)

"""Helpers for small control files on any file system the session can access: local, HDFS or an object store."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_json(
    spark: SparkSession, path: str, content: dict[str, Any], indent: int | None = 1
) -> None:
    """Write a JSON object, overwriting any existing file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, ensure_ascii=False, indent=indent).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object, or return None if the file is missing or only partially written.

    A truncated object fails to parse, so the file can serve as a commit marker without
    relying on an atomic rename, which object stores lack.
    """
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a folder that is deleted on application exit, and return a callback that deletes it earlier."""
    file_system, hadoop_path = locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    return cleanup

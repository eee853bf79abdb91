"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def signature(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the size in bytes, file count and modification time, used to detect a rewritten input."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    # Folders on object stores have no modification time, so use that of Spark's _SUCCESS marker.
    success_marker = _get_fs_and_path(spark, f"{path}/_SUCCESS")[1]
    mtime_path = (
        success_marker
        if summary.getDirectoryCount() and fs.exists(success_marker)
        else hadoop_path
    )
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(mtime_path).getModificationTime(),
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def atomic_replace(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a fully written file, overwriting the destination if it exists."""
    fs, dest_path = _get_fs_and_path(spark, destination)
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(_get_fs_and_path(spark, source)[1], dest_path, options)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    fs, dest_path = _get_fs_and_path(spark, destination)
    if fs.exists(dest_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], dest_path
    ):
        raise OSError(f"cannot move {source} to {destination}")


class TemporaryFolder:
    """A uniquely named folder created by this run, and so safe to delete. Deleted on exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = qualify_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._system, self._target = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)

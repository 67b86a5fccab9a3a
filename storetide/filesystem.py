"""File and directory operations missing from the DataFrame API, for any Hadoop file system."""

import uuid
from collections.abc import Callable

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name avoids a Py4J call for each package level.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_filesystem_factory(
    spark: SparkSession, path: str
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a factory that tasks call to get the PyArrow file system and the path within it."""
    uri = qualify_path(spark, path)

    def create_filesystem() -> tuple[FileSystem, str]:
        if uri.startswith("file:"):
            return LocalFileSystem(), uri.removeprefix("file:")
        return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

    return create_filesystem


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


class ScratchDirectory:
    """A temporary directory under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map top-level Parquet file names to sizes in bytes; empty if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    named_statuses = ((status.getPath().getName(), status) for status in statuses)
    return {
        name: status.getLen()
        for name, status in named_statuses
        if name.endswith(".parquet")
    }


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the Parquet files in ``source`` to ``target``, prepending ``prefix`` to each name."""
    for name in file_sizes(spark, source):
        move(spark, f"{source}/{name}", f"{target}/{prefix}{name}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's immediate children; empty if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the partition values from ``COLUMN=VALUE`` directory names, sorted lexicographically."""
    prefix = f"{column}="
    names = list_child_names(spark, path)
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a progress marker, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{text}\n".encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the text written by :func:`write_marker`; empty if the file is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else ""

"""File system helpers that work on any Hadoop-compatible storage available to Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so the catalog and readers resolve the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst_path.getParent())
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"can't move {source} to {target}")


def escape_glob_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete it recursively on exit."""
    location = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    try:
        yield location
    finally:
        file_system.delete(path, True)


class CommitLog:
    """An ordered log of completed steps, stored as empty, sequentially numbered marker files.

    Creating an empty file is atomic on every storage system, including object stores, so a step is
    never partially committed. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._entries: list[str] = []

    def entries(self) -> list[str]:
        """Return all committed entries, oldest first."""
        file_system, pattern = _resolve_hadoop_path(
            self._spark, f"{self._folder}/[0-9]*"
        )
        files = file_system.globStatus(pattern) or []
        # The listing is sorted by name and the log is append-only, so only new files need parsing.
        for index in range(len(self._entries), len(files)):
            self._entries.append(files[index].getPath().getName().partition("-")[2])
        return list(self._entries)

    def record(self, entry: str) -> None:
        """Append an entry, which must be valid as part of a file name."""
        file_name = f"{len(self.entries()) + 1:010d}-{entry}"
        file_system, path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{file_name}"
        )
        file_system.create(path, False).close()

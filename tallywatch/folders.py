"""File system helpers for stores and scratch space, on any file system that Spark can write to."""

import re

import pyarrow.fs
from pyspark.sql import SparkSession


def is_local_path(path: str) -> bool:
    """Return whether a path is on the local file system rather than in remote storage."""
    return path.startswith(("/", "file:"))


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path, for use in Python code on executors."""
    if is_local_path(path):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in any session."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path(path))

    def has_entries(self, directory: str) -> bool:
        """Return whether a directory exists and is not empty."""
        return (
            self.exists(directory)
            and self._files.listStatusIterator(self._path(directory)).hasNext()
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )

    def make(self, directory: str) -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._path(directory))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. If the file already exists, raise without overwriting it."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only for directories the caller created in this run."""
        self._files.delete(self._path(directory), True)
